"""Detect and collapse periodic runs (tandem repeats) in text using string synchronising sets.

At scale t, a position is synchronising if the minimum hash among the next t + 1 windows of t words
belongs to the first or last window (Kempa and Kociumaka, 2019). This depends only on the next 2t
words, the position's context, so the same positions are selected in every repetition of a run. Two
such positions with equal contexts, more than t and at most 2t words apart, give their distance as
a candidate period. The scale doubles each round, so n words take O(n log n) time for any input.

Highly periodic windows would all tie, so they are excluded from selection. The smallest periods
are found separately by comparing the text with a shifted copy, and each scale uses the runs found
so far to exclude windows. Hashes only generate candidates: every run is verified against the words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termweave.llm.hashing import pair_hashes, window_hashes
from termweave.llm.ragged import (
    RaggedArray,
    ragged_arange,
    coverage_mask,
    run_start_mask,
    find_true_runs,
)
from termweave.llm.segments import split_words
from termweave.llm.tasks import Columns, map_column

# Periods up to the first scale are found without synchronising positions.
_FIRST_SCALE = 4
# A run with this many repetitions is guaranteed to contain two full contexts one period apart.
_SURE_TURNS = 4
_LEFT_OUT = np.iinfo(np.uint64).max
_POSITION_BITS = np.uint64(2**32 - 1)
_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class Runs(NamedTuple):
    """Symbol ranges that each repeat with the given ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @classmethod
    def join(cls, *parts: Runs) -> Runs:
        """Concatenate runs, sort by start and period, and keep the smallest period per range."""
        runs = cls(*map(np.concatenate, zip(*parts)))
        runs = runs.take(np.lexsort((runs.period, runs.end, runs.start)))
        # If two runs have the same start, the longer one has the longer period.
        return runs.take(run_start_mask(runs.start) | run_start_mask(runs.end))

    def take(self, indexer: np.ndarray) -> Runs:
        return Runs(*(column[indexer] for column in self))

    def at_least(self, min_turns: int, min_length: int = 0) -> Runs:
        return self.take(
            self.end - self.start >= np.maximum(min_turns * self.period, min_length)
        )


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_turns: int = 4,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_words``, periodic ``runs`` and ``collapsed`` text.

    ``text`` is split on ASCII whitespace into words, which are compared exactly and indexed from
    0. A run is a maximal range in which words one ``period`` apart are equal, reported with its
    smallest period. It needs at least ``min_words`` words and ``min_turns`` repetitions, where
    ``min_turns`` must be four or more. ``runs`` lists each ``start``, ``length`` and ``period``,
    sorted by start and period; runs may overlap and nest. ``collapsed`` drops the words after the
    first period of each run and joins the rest with single spaces.

    Null, empty or blank text has no words, no runs and an empty ``collapsed``. Rows are processed
    independently without a shuffle, so ids may be null and duplicate rows each produce a result.
    Very long texts are processed whole, using about 150 bytes of memory per word. Output columns
    replace ``keep`` columns of the same name. Other columns are ignored, and empty input produces
    empty output.
    """
    if min_turns < _SURE_TURNS:
        raise ValueError(f"min_turns must be at least {_SURE_TURNS}")
    result = map_column(
        docs, "text", partial(_collapse_runs, min_words, min_turns), _SCHEMA, keep
    )
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def find_runs(symbols: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find all runs with at least four repetitions in the texts delimited by ``offsets``.

    Texts must be sorted longest first and each end in a unique sentinel so no run crosses texts.
    """
    runs = Runs.join(
        *(_find_runs_with_period(symbols, period + 1) for period in range(_FIRST_SCALE))
    )
    lengths, scale = np.diff(offsets), _FIRST_SCALE
    hashes = window_hashes(symbols, scale)
    while n_texts := np.count_nonzero(lengths > _SURE_TURNS * (scale + 1)):
        hashes = hashes[: offsets[n_texts]]
        contexts = pair_hashes(hashes[:-scale], hashes[scale:])
        positions = synchronising_positions(hashes, scale, runs)
        runs = Runs.join(
            runs,
            _measure(
                symbols, *_find_candidate_periods(positions, contexts, scale), scale
            ),
        )
        hashes, scale = contexts, 2 * scale
    return runs


def synchronising_positions(
    hashes: np.ndarray, scale: int, known_runs: Runs
) -> np.ndarray:
    """Compute the synchronising set from the hashes of all windows of ``scale`` symbols.

    ``known_runs`` must include all runs with a period of at most ``scale / 4``.
    """
    runs = known_runs.take(_SURE_TURNS * known_runs.period <= scale).at_least(
        _SURE_TURNS, scale
    )
    is_periodic = coverage_mask(runs.start, runs.end - scale + 1, len(hashes))
    ranks = np.where(is_periodic, _LEFT_OUT, hashes >> np.uint64(1))
    min_ranks = _sliding_minimum(ranks, scale + 1)
    min_at_boundary = (min_ranks == ranks[:-scale]) | (min_ranks == ranks[scale:])
    return np.flatnonzero(min_at_boundary & (min_ranks != _LEFT_OUT))


def _find_runs_with_period(symbols: np.ndarray, period: int) -> Runs:
    start, end = find_true_runs(symbols[period:] == symbols[:-period])
    return Runs(start, end + period, np.full(len(start), period)).at_least(_SURE_TURNS)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each ``width``-value window using block prefix and suffix minima."""
    blocks = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )


def _find_candidate_periods(
    positions: np.ndarray, contexts: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and distance of equal-context pairs with a distance in (scale, 2 * scale].

    Equal contexts are more than ``scale / 4`` apart, so the loop ends within eight iterations.
    """
    keys = np.sort(contexts[positions] & ~_POSITION_BITS | positions.astype(np.uint64))
    starts, periods = [], []
    for step in count(1):
        distance = keys[step:] - keys[:-step]
        nearby = np.flatnonzero(distance <= 2 * scale)
        candidates = nearby[distance[nearby] > scale]
        starts.append(keys[candidates] & _POSITION_BITS)
        periods.append(distance[candidates])
        if not len(nearby):
            return np.concatenate(starts).astype(np.int64), np.concatenate(
                periods
            ).astype(np.int64)


def _measure(
    symbols: np.ndarray, candidates: np.ndarray, periods: np.ndarray, scale: int
) -> Runs:
    """Verify candidate positions and periods against the symbols and return the enclosing runs.

    A run yields a candidate in every repetition, so the search ranges around its candidates merge
    into one range containing the run. Each merged range is compared with its shifted copy once.
    """
    order = np.lexsort((candidates, periods))
    candidates = candidates[order]
    periods = periods[order]
    lower = np.maximum(candidates - periods, 0)
    upper = np.minimum(candidates + periods + 2 * scale + 1, len(symbols) - periods)
    is_start = run_start_mask(periods) | (lower > np.roll(upper, 1))
    ranges = ragged_arange(upper[np.roll(is_start, -1)] - lower[is_start])
    range_ids = ranges.owners()
    positions = lower[is_start][range_ids] + ranges.values
    shifts = periods[is_start][range_ids]
    matches = symbols[positions] == symbols[positions + shifts]
    # The last position of a range is past its runs and separates them from the next range's runs.
    matches[ranges.offsets[1:] - 1] = False
    start, end = find_true_runs(matches)
    runs = Runs(positions[start], positions[end] + shifts[start], shifts[start])
    return runs.at_least(_SURE_TURNS)


def _collapse_runs(min_words: int, min_turns: int, texts: pa.Array) -> Columns:
    words = split_words(RaggedArray.of_binary(texts))
    longest_first = np.argsort(-words.codes.lengths)
    codes = RaggedArray.of_binary(
        words.codes.to_binary().take(longest_first), words.codes.values.dtype
    )
    symbols = np.insert(codes.values, codes.offsets[1:], -1 - np.arange(len(codes)))
    offsets = codes.offsets + np.arange(len(codes) + 1)

    runs = find_runs(symbols, offsets).at_least(min_turns, min_words)
    runs_by_text = RaggedArray(runs.start, np.searchsorted(runs.start, offsets))
    fields = (
        runs.start - offsets[runs_by_text.owners()],
        runs.end - runs.start,
        runs.period,
    )
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    drop_mask = coverage_mask(runs.start + runs.period, runs.end, len(symbols))
    retained_positions = np.flatnonzero(~drop_mask & (symbols >= 0))
    retained_words = pa.ListArray.from_arrays(
        np.searchsorted(retained_positions, offsets),
        words.distinct.take(symbols[retained_positions]),
    )
    input_order = np.argsort(longest_first)
    return (
        words.codes.lengths,
        pa.ListArray.from_arrays(runs_by_text.offsets, run_structs).take(input_order),
        pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary())).take(
            input_order
        ),
    )
