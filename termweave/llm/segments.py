"""Split texts into words or similar segments, so expensive work runs once per distinct segment."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc

from termweave.llm.ragged import RaggedArray

_CACHE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments: each text's ``codes`` index into the ``distinct`` segments."""

    distinct: pa.Array
    codes: RaggedArray

    @classmethod
    def cut(
        cls,
        texts: RaggedArray,
        split_mask: np.ndarray,
        drop_mask: np.ndarray | None = None,
    ) -> Segments:
        """Split before each byte in ``split_mask``, and drop ``drop_mask`` bytes as delimiters."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        if drop_mask is not None:
            is_boundary[1:-1] |= drop_mask[1:] != drop_mask[:-1]
        bounds = np.flatnonzero(is_boundary)
        parts = RaggedArray(texts.values, bounds).to_binary()
        starts = bounds[:-1]
        if drop_mask is not None:
            keep_indices = np.flatnonzero(~drop_mask[starts])
            parts = parts.take(keep_indices)
            starts = starts[keep_indices]
        encoded = parts.dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return cls(encoded.dictionary, codes)


def split_words(texts: RaggedArray) -> Segments:
    """Split texts on ASCII whitespace."""
    return Segments.cut(
        texts, np.zeros(len(texts.values), bool), is_whitespace(texts.values)
    )


def split_lowercase_words(texts: pa.Array) -> Segments:
    """Lowercase A-Z and split texts on ASCII whitespace."""
    raw = RaggedArray.of_binary(texts)
    return split_words(
        raw.with_values(lowercase_masked(raw.values, is_between(raw.values, "A", "Z")))
    )


def decode_segments(segments: pa.Array) -> list[str]:
    """Decode binary segments as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        segment.decode(errors="replace")
        for segment in segments.to_numpy(zero_copy_only=False)
    ]


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def lowercase_masked(data: np.ndarray, uppercase_mask: np.ndarray) -> np.ndarray:
    return data | (uppercase_mask.view(np.uint8) << 5)


class SegmentCache:
    """Encodes texts segment by segment, using a size-bounded cache of encoded segments.

    ``encode`` returns the token ids of each binary segment in a batch of at most ``batch_size``.
    Words repeat so often that only a few percent of a corpus is passed to it.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], RaggedArray],
        dtype: npt.DTypeLike,
        batch_size: int,
    ):
        self._encode = encode
        self._dtype = dtype
        self._per_call = batch_size
        self._forget()

    def ids(self, segments: Segments) -> RaggedArray:
        """Return the concatenated token ids of each text's segments."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        codes = pc.index_in(self._known, segments.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments.distinct), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(segments.distinct.take(misses))
        ids_by_code = self._known_ids.take(cache_indices)
        ids = RaggedArray.of_binary(
            ids_by_code.take(segments.codes.values), self._dtype
        )
        return RaggedArray(ids.values, ids.offsets[segments.codes.offsets])

    def _learn(self, new_segments: pa.Array) -> None:
        id_batches = [self._known_ids]
        for start in range(0, len(new_segments), self._per_call):
            id_batches.append(
                self._encode(new_segments.slice(start, self._per_call)).to_binary()
            )
        self._known = pa.concat_arrays([self._known, new_segments])
        self._known_ids = pa.concat_arrays(id_batches)

    def _forget(self) -> None:
        self._known = self._known_ids = pa.array([], pa.large_binary())
