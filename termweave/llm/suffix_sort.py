"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram, and each stores a pointer to its bucket. A
bucket's depth is the length of the prefix its suffixes are known to share. Sorting them by the
pointers at that offset splits the bucket. Pointers are updated immediately, so any later sort that
references a refined bucket advances by that bucket's full depth in one step.
"""

from __future__ import annotations

import numpy as np

from termweave.llm.ragged import run_start_mask, sliding_integer_view
from termweave.llm.tasks import iter_bounded_slices

# A q-gram of up to this many bytes, plus one length byte, fits in a 64-bit sort key.
_GRAM_BYTES = 7
_SUFFIXES_PER_SORT = 4096


class SuffixArray:
    """Suffix array of ``text``, with ``order`` sorted by at least the first ``depth`` symbols.

    Symbols are unsigned integers of up to four bytes.
    ``pointer[i]`` is the index in ``order`` where the bucket of suffix i starts, or -1 for the
    empty suffix. Suffixes in the same bucket share a prefix of at least ``depth`` symbols.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._bits = 8 * text.itemsize
        q = _GRAM_BYTES // text.itemsize
        big_endian = text.astype(text.dtype.newbyteorder(">")).view(np.uint8)
        self._words = sliding_integer_view(big_endian, ">u8")[:: text.itemsize].astype(
            np.uint64
        )
        lengths = np.minimum(np.arange(len(text), 0, -1), q).astype(np.uint64)
        qgram_keys = self._words >> (64 - q * self._bits) << 8 | lengths
        self.order = np.argsort(qgram_keys)
        starts = np.flatnonzero(run_start_mask(qgram_keys[self.order]))
        sizes = np.diff(starts, append=len(text))
        self.pointer = np.full(len(text) + 1, -1)
        self.pointer[self.order] = np.repeat(starts, sizes)
        self._bucket_depth = np.full(len(text) + 1, q)
        needs_refinement = (sizes > 1) & (depth > q)
        positions = np.flatnonzero(np.repeat(needs_refinement, sizes))
        bucket_offsets = np.concatenate([[0], np.cumsum(sizes[needs_refinement])])
        for start, end in iter_bounded_slices(
            sizes[needs_refinement], _SUFFIXES_PER_SORT
        ):
            self._refine(positions[bucket_offsets[start] : bucket_offsets[end]])

    def repeats(self, eligible: np.ndarray) -> np.ndarray:
        """Return a mask of eligible suffixes that share a ``depth``-symbol prefix with another.

        Only eligible suffixes are compared, and matches are adjacent in sorted order. Every
        eligible suffix must be at least ``depth`` symbols long.
        """
        suffixes = self.order[eligible[self.order]]
        left, right = suffixes[:-1], suffixes[1:]
        is_match = self.pointer[left] == self.pointer[right]
        # Refinement can exceed the requested depth and split suffixes whose prefixes still match.
        candidates = np.flatnonzero(~is_match)
        for offset in range(0, self._depth, 64 // self._bits):
            excess_bits = max(0, 64 - self._bits * (self._depth - offset))
            diff = (
                self._words[left[candidates] + offset]
                ^ self._words[right[candidates] + offset]
            )
            candidates = candidates[diff >> excess_bits == 0]
        is_match[candidates] = True
        is_repeated = np.zeros(len(eligible), bool)
        is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
        return is_repeated

    def _refine(self, positions: np.ndarray) -> None:
        """Split buckets until each holds a single suffix or reaches the target depth.

        ``positions`` indexes into ``order`` and must cover whole buckets.
        """
        while len(positions):
            suffixes = self.order[positions]
            bucket = self.pointer[suffixes]
            offset = self._bucket_depth[bucket]
            successor_bucket = self.pointer[suffixes + offset]
            keys = bucket * len(self.pointer) + successor_bucket
            key_order = np.argsort(keys)
            starts = np.flatnonzero(run_start_mask(keys[key_order]))
            sizes = np.diff(starts, append=len(positions))
            depths = (
                offset[starts] + self._bucket_depth[successor_bucket[key_order[starts]]]
            )
            self.order[positions] = suffixes = suffixes[key_order]
            self.pointer[suffixes] = np.repeat(positions[starts], sizes)
            self._bucket_depth[positions[starts]] = depths
            positions = positions[
                np.repeat((sizes > 1) & (depths < self._depth), sizes)
            ]
