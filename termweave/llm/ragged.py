"""Variable-length rows backed by a flat NumPy array, used for texts and ids within tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import numpy.typing as npt
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: npt.ArrayLike) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(
        cls, rows: Sequence[Sequence[int]], dtype: npt.DTypeLike
    ) -> RaggedArray:
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return cls.of_lengths(values, np.fromiter(map(len, rows), np.int64))

    @classmethod
    def of_binary(
        cls, column: pa.Array, dtype: npt.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Return a read-only view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        offsets = self.offsets.astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def astype(self, dtype: npt.DTypeLike) -> RaggedArray:
        return self.with_values(self.values.astype(dtype))

    def cut_out(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Return the ``[start, end)`` slice of each selected row. Values must be bytes."""
        data = self.values.tobytes()
        base = self.offsets[row_indices]
        return [
            data[a:b] for a, b in zip((base + starts).tolist(), (base + ends).tolist())
        ]

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(self), self.values.dtype)
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals


def ragged_arange(lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` is ``arange(lengths[i])``."""
    starts = np.cumsum(lengths) - lengths
    return RaggedArray.of_lengths(
        np.arange(lengths.sum()) - np.repeat(starts, lengths), lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given ranges, which may overlap."""
    n_starts, n_ends = (
        np.bincount(bounds, minlength=size)[:size] for bounds in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends) > 0


def sliding_integer_view(data: np.ndarray, dtype: npt.DTypeLike) -> np.ndarray:
    """Return the integer starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)
