"""Per-task data structures for ``termweave.operators.bulk``: document shards and query blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.functions.weights import COMPARISON_DECIMALS

# Number of query-document pairs processed per batch.
PAIRS_PER_BATCH = 2**17
# Two integers are packed into one 64-bit key for sorting and searching.
LOW_32_MASK = 2**32 - 1
_TABLE_CELLS = 2**25
_NUMBER_BITS = 33


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning the range id and the index of each."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def split_by_cost(items: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into contiguous batches whose ``costs`` sum to about ``PAIRS_PER_BATCH``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // PAIRS_PER_BATCH)) + 1
    return np.split(items, split_points) if len(items) else []


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Flatten a list column, returning its values and each list's start offset and length."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten(), np.cumsum(lengths) - lengths, lengths


def lookup_indices(values: pa.DictionaryArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return _index_in(values.dictionary, value_set)[values.indices.to_numpy()]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


class PostingLists:
    """Posting lists indexed by id, each with sorted ``docs`` and ``counts``. List -1 is empty."""

    def __init__(
        self, lengths: np.ndarray, docs: np.ndarray, counts: np.ndarray, n_docs: int
    ):
        self.lengths = np.append(lengths, 0)
        self.docs = docs
        self.counts = counts
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.n_docs = n_docs

    @classmethod
    def of(cls, keys: np.ndarray, n_lists: int, n_docs: int) -> PostingLists:
        """Build posting lists from sorted occurrence keys, packed as ``list_id << 32 | doc``."""
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        docs = (keys[starts] & LOW_32_MASK).astype(np.min_scalar_type(-n_docs))
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(
            np.bincount(keys[starts] >> 32, minlength=n_lists), docs, counts, n_docs
        )

    def count(self, list_ids: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Return the count of each ``doc`` in the corresponding posting list, or 0 if absent."""
        offsets, table, keys = self._directory
        offset = offsets[list_ids]
        counts = table[offset + doc]
        sparse_idx = np.flatnonzero(offset == 0)
        search_keys = list_ids[sparse_idx] << 32 | doc[sparse_idx]
        idx = np.searchsorted(keys, search_keys)
        hit = keys[idx] == search_keys
        counts[sparse_idx[hit]] = self.counts[idx[hit]]
        return counts

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A dense table for the longest lists, which get most lookups; others use binary search."""
        longest = np.flatnonzero(self.lengths > self.n_docs / 256)
        longest = longest[
            np.argsort(-self.lengths[longest])[: _TABLE_CELLS // self.n_docs]
        ]
        offsets = np.zeros_like(self.lengths)
        offsets[longest] = np.arange(1, len(longest) + 1) * self.n_docs
        table = np.zeros((len(longest) + 1) * self.n_docs, self.counts.dtype)
        table[np.repeat(offsets, self.lengths) + self.docs] = self.counts
        table[: self.n_docs] = 0
        keys = np.repeat(np.arange(len(offsets)) << 32, self.lengths) | self.docs
        return offsets, table, np.append(keys, 2**62)


class Shard:
    """A shard of documents, given as ordered ``terms`` or as ``terms`` with ``positions``."""

    def __init__(self, table: pa.Table):
        words, _, self._sizes = flat(table["terms"])
        words = words.dictionary_encode()
        self.n_docs = len(table)
        self._vocabulary = words.dictionary
        self._term = words.indices.to_numpy()
        self._place = None
        doc = np.repeat(np.arange(self.n_docs), self._sizes)
        if "positions" in table.column_names:
            positions, _, tf = flat(flat(table["positions"])[0])
            doc = np.repeat(doc, tf)
            positions = positions.to_numpy()
            order = np.argsort((doc << 33) + positions)
            self._term = np.repeat(self._term, tf)[order]
            self._place = positions[order]
            self._sizes = np.bincount(doc, minlength=self.n_docs)
        keys = np.sort(self._term.astype(np.int64) << 32 | doc)
        self.postings = PostingLists.of(keys, len(self._vocabulary), self.n_docs)
        extra_cols = set(table.column_names) - {"terms", "positions"}
        self.columns = {name: table[name].to_numpy() for name in extra_cols}

    def numbers(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's list id in ``postings``."""
        return lookup_indices(words, self._vocabulary)

    def stretches(
        self, words: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, PostingLists]]:
        """Grow n-grams of ``words`` from ``starts``, up to ``max_lengths``, while documents match.

        For each length, yields the length, the indices of the starts that still match, their list
        ids, and the posting lists for that length. Identical n-grams share a posting list, so each
        token is read once per length.
        """
        doc = np.repeat(np.arange(self.n_docs), self._sizes)
        successor, n_successors = self._followers(doc)
        token = np.arange(len(doc))
        ngram_ids = self._term.astype(np.int64)
        postings = self.postings
        active = np.flatnonzero(max_lengths > 0)
        list_ids = words[starts[active]]
        for length in count(1):
            found = postings.lengths[list_ids] > 0
            yield length, active[found], list_ids[found], postings
            found &= max_lengths[active] > length
            active, list_ids = active[found], list_ids[found]
            if not len(active):
                return
            extended = pa.array(
                (list_ids << 32) + words[starts[active] + length]
            ).dictionary_encode()
            is_queried = np.bincount(list_ids, minlength=len(postings.lengths)).astype(
                bool
            )[ngram_ids]
            token = token[is_queried]
            ngram_ids = ngram_ids[is_queried]
            prev_idx, token = spread(successor[token], n_successors[token])
            ngram_ids = _index_in(
                ngram_ids[prev_idx] << 32 | self._term[token], extended.dictionary
            )
            keys = np.sort((ngram_ids << 32 | token)[ngram_ids >= 0])
            keys = keys[run_starts(keys)]
            ngram_ids, token = keys >> 32, keys & LOW_32_MASK
            postings = PostingLists.of(
                ngram_ids << 32 | doc[token], len(extended.dictionary), self.n_docs
            )
            list_ids = extended.indices.to_numpy().astype(np.int64)

    def _followers(self, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the tokens at each token's next position.

        Loaded postings may have zero or several tokens at a position.
        """
        if self._place is None:
            return np.arange(1, len(doc) + 1), (np.diff(doc, append=-1) == 0).astype(
                np.int8
            )
        position_keys = (doc << 33) + self._place
        starts = np.searchsorted(position_keys, position_keys + 1)
        return starts, np.searchsorted(position_keys, position_keys + 2) - starts


class QueryBlock:
    """A block of queries as ``steps``: ``array<struct<negated, terms>>``, negated steps last."""

    def __init__(self, table: pa.Table):
        self.table = table.drop_columns("steps")
        steps, self.first, self.n_steps = flat(table["steps"])
        self._negated = steps.field("negated").to_numpy(zero_copy_only=False)
        words, self._starts, self._n_words = flat(steps.field("terms"))
        self._words = words.dictionary_encode()

    def matches(
        self,
        shard: Shard,
        query_mask: np.ndarray | bool = True,
        remaining_counts: np.ndarray | None = None,
        in_order: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (query, document) matches for ``query_mask``, grouped by query.

        The number of documents left after each step is added to ``remaining_counts``. The first
        step is counted even for queries outside the mask. Unless ``in_order`` is set, the rarest
        phrase is evaluated first.
        """
        needed = np.broadcast_to(
            query_mask | (remaining_counts is not None), len(self.first)
        )
        list_ids, postings = self._phrases(shard, np.repeat(needed, self.n_steps))
        if not in_order:
            step_costs = np.where(
                self._negated, LOW_32_MASK, postings.lengths[list_ids]
            )
            step_query = np.repeat(np.arange(len(self.first)), self.n_steps)
            list_ids = list_ids[
                np.argsort(step_query << 32 | step_costs, kind="stable")
            ]
        first_list = list_ids[self.first]
        if remaining_counts is not None:
            remaining_counts[self.first] += postings.lengths[first_list]
        active_queries = np.flatnonzero(query_mask & (postings.lengths[first_list] > 0))
        for batch in split_by_cost(
            active_queries, postings.lengths[first_list[active_queries]]
        ):
            query, idx = spread(
                postings.starts[first_list[batch]], postings.lengths[first_list[batch]]
            )
            doc = postings.docs[idx].astype(np.int64)
            for n_applied in count(1):
                has_next_step = self.n_steps[batch] > n_applied
                pending = has_next_step[query]
                yield batch[query[~pending]], doc[~pending]
                query, doc = query[pending], doc[pending]
                if not len(query):
                    break
                step = self.first[batch] + n_applied * has_next_step
                is_match = (
                    postings.count(list_ids[step][query], doc) > 0
                ) != self._negated[step][query]
                query, doc = query[is_match], doc[is_match]
                if remaining_counts is not None:
                    remaining_counts[step] += np.bincount(query, minlength=len(batch))

    def _phrases(
        self, shard: Shard, step_mask: np.ndarray
    ) -> tuple[np.ndarray, PostingLists]:
        """Return the list id of each step in ``step_mask``, and the phrase posting lists."""
        list_ids = np.full(len(self._starts), -1)
        parts = []
        n_lists = 0
        ngrams = shard.stretches(
            shard.numbers(self._words), self._starts, self._n_words * step_mask
        )
        for length, steps, ngram_ids, postings in ngrams:
            is_complete = self._n_words[steps] == length
            list_ids[steps[is_complete]] = n_lists + ngram_ids[is_complete]
            parts.append(
                (postings.lengths, postings.docs, np.ones(len(postings.docs), bool))
            )
            n_lists += len(postings.lengths)
        return list_ids, PostingLists(*map(np.concatenate, zip(*parts)), shard.n_docs)


class TopK:
    """The running top ``limit`` cosine scores per query; ties go to the lower document number."""

    def __init__(self, n_queries: int, limit: int):
        self._keys = np.full((n_queries, limit), -1)
        self.scores = np.zeros((n_queries, limit))

    def offer(self, query: np.ndarray, doc_no: np.ndarray, score: np.ndarray) -> None:
        """Merge scored pairs into the top k, deduplicating pairs repeated across calls."""
        limit = self._keys.shape[1]
        key = (
            np.rint(score * 10.0**COMPARISON_DECIMALS).astype(np.int64) + 1
            << _NUMBER_BITS
        )
        key -= doc_no
        new_idx = np.flatnonzero(key > self._keys[query, -1])
        new_idx = new_idx[np.argsort(-key[new_idx])]
        new_idx = new_idx[
            np.sort(query[new_idx] << 32 | np.arange(len(new_idx))) & LOW_32_MASK
        ]
        starts = run_starts(query[new_idx])
        updated = query[new_idx[starts]]
        row, idx = spread(starts, np.diff(starts, append=len(new_idx)).clip(max=limit))
        col = limit + idx - starts[row]
        new_idx = new_idx[idx]
        keys = np.full((len(updated), 2 * limit), -1)
        scores = np.zeros((len(updated), 2 * limit))
        keys[:, :limit], scores[:, :limit] = self._keys[updated], self.scores[updated]
        keys[row, col], scores[row, col] = key[new_idx], score[new_idx]
        order = np.argsort(-keys, axis=1, kind="stable")
        keys = np.take_along_axis(keys, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        is_duplicate = np.diff(keys, axis=1, prepend=-1) == 0
        keys[is_duplicate], scores[is_duplicate] = -1, 0
        order = np.argsort(is_duplicate, axis=1, kind="stable")[:, :limit]
        self._keys[updated] = np.take_along_axis(keys, order, 1)
        self.scores[updated] = np.take_along_axis(scores, order, 1)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, document number and score of each top-k pair, best first per query."""
        valid = self._keys >= 0
        return (
            np.nonzero(valid)[0],
            -self._keys[valid] % 2**_NUMBER_BITS,
            self.scores[valid],
        )


def _index_in(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
