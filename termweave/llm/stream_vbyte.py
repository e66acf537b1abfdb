"""Stream VByte (Lemire, Kurz and Rupp, 2018): 1-4 byte integers with lengths stored separately.

Four values share a control byte, whose two-bit fields, lowest first, store their lengths minus one.
The values' little-endian bytes form a second stream. Every value's offset can be computed from
the control bytes alone, so decoding takes only a few branchless table lookups.
"""

from __future__ import annotations

import numpy as np

from termweave.llm.ragged import sliding_integer_view

GROUP_SIZE = 4

_FIELD_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables by control byte: each value's length, offset and bit mask, and the group's length.
_LENGTHS = (np.arange(256)[:, None] >> _FIELD_SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype(np.uint32)
GROUP_BYTES = _LENGTHS.sum(axis=1)
_USED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, -1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes. ``len(values)`` must be a multiple of four."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = sum((values >= 256**n_bytes).view(np.uint8) for n_bytes in (1, 2, 3))
    control = sum(
        length_codes[slot::GROUP_SIZE] << shift
        for slot, shift in enumerate(_FIELD_SHIFTS)
    )
    return control, values.view(np.uint8).compress(
        _USED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the control and data bytes produced by ``encode``."""
    sizes = GROUP_BYTES[control]
    if sizes.sum() != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    starts = _STARTS.take(control, axis=0)
    starts += (np.cumsum(sizes) - sizes)[:, None]
    return (
        sliding_integer_view(data, "<u4")[starts] & _MASKS.take(control, axis=0)
    ).ravel()
