"""Byte and word windows used to detect repeated strings during passage deduplication."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termweave.llm.hashing import content_hashes
from termweave.llm.ragged import RaggedArray
from termweave.llm.segments import is_whitespace, split_words


class Bytes:
    """Texts as byte units. Equal units have equal ``symbols``; ``hashes`` agree across tasks."""

    def __init__(self, texts: RaggedArray):
        self.symbols = self.hashes = texts

    def byte_ranges(
        self, row: np.ndarray, start: np.ndarray, count: np.ndarray
    ) -> tuple:
        """Return the start and end byte offsets in a text of ``count`` units from ``start``."""
        return start, start + count


class Words:
    """Like ``Bytes``, but each unit is a word delimited by ASCII whitespace."""

    def __init__(self, texts: RaggedArray):
        self._texts = texts
        self._words = split_words(texts)
        self.symbols = self._words.codes.astype(
            np.min_scalar_type(len(self._words.distinct))
        )

    @property
    def hashes(self) -> RaggedArray:
        return self.symbols.with_values(
            content_hashes(self._words.distinct)[self.symbols.values]
        )

    def byte_ranges(
        self, row: np.ndarray, start: np.ndarray, count: np.ndarray
    ) -> tuple:
        is_space = is_whitespace(self._texts.values)
        is_boundary = np.append(True, is_space)
        is_boundary[self._texts.offsets] = True
        word_starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        first_word = self.symbols.offsets[row] + start
        last_word = first_word + count - 1
        last_word_bytes = RaggedArray.of_binary(self._words.distinct).lengths[
            self.symbols.values[last_word]
        ]
        text_offset = self._texts.offsets[row]
        return (
            word_starts[first_word] - text_offset,
            word_starts[last_word] + last_word_bytes - text_offset,
        )


@dataclass(frozen=True)
class Window:
    """A window of ``size`` consecutive bytes or words."""

    size: int
    units: type[Bytes] | type[Words]

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a window must have a positive size")

    @property
    def grams(self) -> tuple[int, ...]:
        """Ascending n-gram sizes. Longer n-grams are more selective but create many short spans."""
        size = self.size
        return max(1, size // 6), size - size // 8, size - size // 64, size, size
