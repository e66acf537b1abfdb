"""Token stream representation of pages, with suffix array search for repeated n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.llm.hashing import content_hashes, pair_hashes, window_hashes
from termweave.llm.ragged import RaggedArray, coverage_mask, run_start_mask
from termweave.llm.segments import split_words


@dataclass(frozen=True)
class PageStream:
    """Concatenated tokens of a batch of pages. Each block is a start tag, words and an end tag.

    ``pages`` and ``blocks`` are two segmentations of the same tokens. Each token is a hash of its
    text and its page's host, so n-grams never match across hosts.
    """

    pages: RaggedArray
    blocks: RaggedArray

    @classmethod
    def of(cls, host_hashes: np.ndarray, page_blocks: pa.ListArray) -> PageStream:
        """Build a stream from each page's host hash and list of blocks."""
        blocks = page_blocks.flatten()
        tag = blocks.field("tag")
        text = blocks.field("text")
        delims = [pa.scalar(delim, text.type) for delim in ("<", "> ", " </>", "")]
        serialized = pc.binary_join_element_wise(
            delims[0], tag, delims[1], text, *delims[2:]
        )
        words = split_words(RaggedArray.of_binary(serialized))
        n_blocks = pc.list_value_length(page_blocks).to_numpy()
        offsets = words.codes.offsets[np.append(0, np.cumsum(n_blocks))]
        token_hosts = np.repeat(host_hashes.view(np.uint64), np.diff(offsets))
        tokens = pair_hashes(
            token_hosts, content_hashes(words.distinct)[words.codes.values]
        )
        return cls(RaggedArray(tokens, offsets), words.codes.with_values(tokens))

    def repeats(
        self, width: int, min_pages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and one page index of each n-gram found on at least ``min_pages`` pages.

        N-grams are ``width`` tokens long. ``min_pages`` is per page and must be constant per host.
        """
        order, buckets = build_suffix_array(self.pages, width)
        pages = self.pages.owners()[order]
        valid = order + width <= self.pages.offsets[pages + 1]
        order = order[valid]
        pages = pages[valid]
        is_start = run_start_mask(buckets[valid])
        bucket_starts = np.flatnonzero(is_start)
        n_pages = np.add.reduceat(
            is_start | run_start_mask(pages), bucket_starts, dtype=np.int64
        )
        frequent = bucket_starts[n_pages >= min_pages[pages[bucket_starts]]]
        hashes = window_hashes(self.pages.values, width).view(np.int64)
        return hashes[order[frequent]], pages[frequent]

    def occurrences(self, width: int, ngram_hashes: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the token offset, page index and index into ``ngram_hashes`` of every match."""
        hashes = pa.array(window_hashes(self.pages.values, width).view(np.int64))
        ngram_indices = pc.index_in(hashes, ngram_hashes).fill_null(-1).to_numpy()
        starts = np.flatnonzero(ngram_indices >= 0)
        pages = np.searchsorted(self.pages.offsets, starts, "right") - 1
        valid = starts + width <= self.pages.offsets[pages + 1]
        return (
            starts[valid],
            pages[valid],
            ngram_indices[starts[valid]].astype(np.int64),
        )

    def cover(self, width: int, starts: np.ndarray) -> np.ndarray:
        """Return the fraction of each block's words covered by the n-grams at ``starts``."""
        covered = coverage_mask(starts, starts + width, len(self.blocks.values)).astype(
            np.int64
        )
        covered[self.blocks.offsets[:-1]] = covered[self.blocks.offsets[1:] - 1] = 0
        return self.blocks.with_values(covered).sums() / (self.blocks.lengths - 2)


def build_suffix_array(texts: RaggedArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens and return their positions and buckets.

    Suffixes stop at the end of their text. Ties share a bucket and keep their stream order. Uses
    prefix doubling (Manber and Myers, 1993), refining only buckets with more than one suffix.
    """
    order = np.argsort(texts.values, kind="stable")
    ends = texts.offsets[1:][texts.owners()]
    # A suffix's rank is the index at which its bucket starts. The empty suffix sorts first.
    rank = np.full(len(order) + 1, -1)
    active = np.arange(len(order))
    keys = texts.values[order]
    prefix_len = 1
    while True:
        bucket_starts = np.flatnonzero(run_start_mask(keys))
        sizes = np.diff(bucket_starts, append=len(keys))
        rank[order[active]] = np.repeat(active[bucket_starts], sizes)
        if prefix_len >= depth:
            return order, rank[order]
        active = active[np.repeat(sizes > 1, sizes)]
        step = min(prefix_len, depth - prefix_len)
        suffixes = order[active]
        shifted = np.where(
            suffixes + step < ends[suffixes], suffixes + step, len(order)
        )
        keys = rank[suffixes] * len(rank) + rank[shifted]
        key_order = np.argsort(keys, kind="stable")
        order[active], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            prefix_len + step,
        )
