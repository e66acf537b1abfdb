"""64-bit hashes of words and sliding windows that are deterministic across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers for bit mixing: the 64-bit golden ratio and a SplitMix64 constant.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def content_hashes(values: pa.Array) -> np.ndarray:
    """Hash each value of a binary column. The column must not contain nulls."""
    contents = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(values))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIXER
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
