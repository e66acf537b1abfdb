"""Split texts into spans such that identical windows of symbols always get the same anchor.

The anchor of a window is its minimizer: the smallest hash among its n-grams. It depends only on the
window's symbols and rarely changes between consecutive windows. A span is a run of windows with the
same anchor, so partitioning spans by anchor co-locates all identical windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from termweave.llm.ragged import RaggedArray, run_start_mask

# The hashes of this many windows fit in the CPU cache. This is also the maximum span length.
_WINDOWS_PER_STEP = 2**15
# The 64-bit golden ratio constant, used as a multiplier for bit mixing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class AnchorSpans:
    """Per-span arrays: the source text's ``row``, the first window's ``start``, and ``n_windows``.

    ``may_repeat`` is false for spans that cannot contain two identical windows.
    """

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    may_repeat: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, window_size: int, ngram_size: int) -> AnchorSpans:
        """Build spans that cover every window of every text exactly once."""
        empty_columns = (*(np.empty(0, np.int64),) * 4, np.empty(0, bool))
        return cls(
            *map(
                np.concatenate,
                zip(empty_columns, *_iter_anchor_spans(texts, window_size, ngram_size)),
            )
        )


def _iter_anchor_spans(
    texts: RaggedArray, window_size: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of spans over the concatenated texts, dropping windows that cross two texts."""
    window_ends = texts.offsets[1:] - window_size + 1
    boundaries = np.sort(np.concatenate([texts.offsets, window_ends]))
    for batch_start in range(0, len(texts.values) - window_size + 1, _WINDOWS_PER_STEP):
        data = texts.values[
            batch_start : batch_start + _WINDOWS_PER_STEP + window_size - 1
        ]
        hashes = _sliding_reduce(
            data.astype(np.uint64), ngram_size, _combine_hashes
        ) * np.uint64(_HASH_MULTIPLIER)
        anchors = _sliding_reduce(
            hashes, window_size - ngram_size + 1, lambda a, b, _: np.minimum(a, b)
        )
        is_start = run_start_mask(anchors)
        in_batch = slice(
            *np.searchsorted(boundaries, [batch_start, batch_start + len(anchors)])
        )
        is_start[boundaries[in_batch] - batch_start] = True
        starts = np.flatnonzero(is_start)
        # If the minimizer leaves the window but the anchor is unchanged, that n-gram occurs again.
        anchor_repeats = (hashes[: len(anchors)] == anchors) & ~np.append(
            is_start[1:], True
        )
        rows = np.searchsorted(texts.offsets, batch_start + starts, "right") - 1
        within_text = batch_start + starts < window_ends[rows]
        columns = (
            rows,
            batch_start + starts - texts.offsets[rows],
            np.diff(starts, append=len(anchors)),
            anchors[starts].view(np.int64),
            np.logical_or.reduceat(anchor_repeats, starts),
        )
        yield tuple(column[within_text] for column in columns)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(head: np.ndarray, tail: np.ndarray, length: int) -> np.ndarray:
    """Combine the polynomial hashes of two ``length``-byte runs into that of their concatenation."""
    combined = head * np.uint64(pow(_HASH_MULTIPLIER, length, 2**64))
    combined += tail
    return combined
