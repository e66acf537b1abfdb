"""Subword tokenization using a tokenizer file from the ``tokenizers`` library.

Every binary ``ids`` column returned by this package holds little-endian unsigned 32-bit integers,
which can be read with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from termweave.llm.ragged import RaggedArray
from termweave.llm.segments import (
    SegmentCache,
    Segments,
    decode_segments,
    is_between,
    is_whitespace,
    lowercase_masked,
)
from termweave.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_column,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")

# The first code point after the Latin, Greek and Cyrillic letters.
_LETTER_CODE_POINT_LIMIT = 0x530
_WORDS_PER_CALL = 2048
# Synthetic text covering every way in which word splitting alters the input.
_PROBE_TEXT = " The Cat's hat, it's\tnew.\nA b.c,d  USA.,'s\r\n\x0b\x0cend. 12 x34 - - Über größe é. x\n"


class SubwordEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    A tokenizer that ignores whitespace and case produces the same ids word by word, which is much
    faster because repeated words are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = smallest_id_dtype(self._tokenizer.get_vocab_size())
        self._plain = _FastPathEncoder(self._tokenizer, self.dtype)
        self._cache = SegmentCache(self._word_ids, self.dtype, _WORDS_PER_CALL)
        probe = _PROBE_TEXT + " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        per_word_ids = self._cache.ids(_words(pa.array([probe])))
        self.goes_by_words = np.array_equal(
            per_word_ids.values, self._library_ids([probe]).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``; null counts as empty."""
        if self.goes_by_words:
            ids = self._cache.ids(_words(texts))
        else:
            ids = self._library_ids(texts.fill_null("").to_pylist())
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _word_ids(self, words: pa.Array) -> RaggedArray:
        is_fast_path, fast_ids = self._plain.encode(words)
        fallback_ids = self._library_ids(decode_segments(words.filter(~is_fast_path)))
        indices = (
            np.where(
                is_fast_path,
                np.cumsum(is_fast_path),
                len(fast_ids) + np.cumsum(~is_fast_path),
            )
            - 1
        )
        combined_ids = pa.concat_arrays(
            [fast_ids.to_binary(), fallback_ids.to_binary()]
        )
        return RaggedArray.of_binary(combined_ids.take(indices), self.dtype)

    def _library_ids(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of_lists(
            [encoding.ids for encoding in encodings], self.dtype
        )


class _FastPathEncoder:
    """Batch-encodes words of supported letters by calling the tokenizer's model directly.

    The ids are split back into words at end-of-word tokens, so a letter is supported only if it is
    itself such a token. If the model has no end-of-word suffix, no word takes the fast path.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        word_end_tokens = {
            token: i
            for token, i in vocabulary.items()
            if suffix and token.endswith(suffix)
        }
        self._closes = np.isin(
            np.arange(max(vocabulary.values()) + 1), list(word_end_tokens.values())
        )
        normalised_chars = [""] * (_LETTER_CODE_POINT_LIMIT + 1)
        for code_point, normalised in _build_letter_normalization_map(
            tokenizer
        ).items():
            if f"{normalised[-1:]}{suffix}" in word_end_tokens:
                normalised_chars[code_point] = normalised
        normalised_chars[ord(" ")] = " "
        self._spellings = pa.array(normalised_chars, pa.large_binary())
        self._is_rare = np.array(normalised_chars) == ""
        self._dtype = dtype
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, words: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the fast-path words and their ids. Expects binary words without spaces."""
        raw = RaggedArray.of_binary(words)
        text = (
            np.insert(raw.values, raw.offsets[1:], ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").clip(
            max=_LETTER_CODE_POINT_LIMIT
        )
        unsupported = RaggedArray(
            self._is_rare.take(code_points),
            _offsets_from_end_mask(code_points == ord(" ")),
        )
        is_fast_path = ~unsupported.sums()
        normalised_chars = self._spellings.take(
            code_points[np.repeat(is_fast_path, unsupported.lengths)]
        )
        normalised_text = (
            RaggedArray.of_binary(normalised_chars).values.tobytes().decode()
        )
        (encoding,) = self._bare.encode_batch_fast(
            [normalised_text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._dtype)
        return is_fast_path, RaggedArray(
            ids, _offsets_from_end_mask(self._closes.take(ids))
        )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer broadcast to a Spark session's tasks. Only the driver needs the tokenizer file."""

    n_ids: int
    encoder: Callable[[], SubwordEncoder]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        vocab_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        return cls(
            vocab_size, cache_per_worker(spark, partial(SubwordEncoder, tokenizer_json))
        )

    @property
    def dtype(self) -> np.dtype:
        """The dtype used for token ids in shuffles and intermediate storage."""
        return smallest_id_dtype(self.n_ids)

    def tokenize(self, docs: DataFrame, end_id: int, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``n_tokens``, and binary ``tokens`` holding ``dtype`` ids."""

        def encode(texts: pa.Array) -> Columns:
            ids = self.encoder().encode(texts, end_id)
            return ids.lengths, ids.to_binary()

        return map_column(docs, "text", encode, "n_tokens long, tokens binary", keep)

    def count_ids(self, tokenized: DataFrame) -> np.ndarray:
        """Count the occurrences of each id, including ``n_ids``, in the output of ``tokenize``."""
        dtype, n_bins = self.dtype, self.n_ids + 1

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(n_bins, np.int64)
            for chunk in chunks(batches, "tokens"):
                counts += np.bincount(
                    RaggedArray.of_binary(chunk["tokens"], dtype).values, None, n_bins
                )
            yield np.flatnonzero(counts), counts[counts > 0]

        partial_counts = map_batches(
            tokenized.select("tokens"), count_partition, "id long, n long"
        )
        totals = np.zeros(n_bins, np.int64)
        for token_id, count in partial_counts.groupBy("id").sum("n").collect():
            totals[token_id] = count
        return totals


def smallest_id_dtype(vocab_size: int) -> np.dtype:
    """Return uint16 if it fits all token ids plus an end-of-text id, otherwise uint32."""
    return np.dtype("<u2") if vocab_size < 2**16 else ID_TYPE


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin, Greek or Cyrillic letter's code point to its normalised form inside a word."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    letters = {}
    for code_point in range(_LETTER_CODE_POINT_LIMIT):
        if unicodedata.category(chr(code_point)) in ("Ll", "Lu"):
            normalised = tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
            parts = [
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            ]
            if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a":
                letters[code_point] = parts[0][1:-1]
    return letters


def _offsets_from_end_mask(is_last: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(is_last) + 1)


def _words(texts: pa.Array) -> Segments:
    """Split into words, lowercasing first letters and separating trailing punctuation or digits."""
    raw = RaggedArray.of_binary(texts)
    data = raw.values
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    # In UTF-8, the letters from ß to ö are C3 9F to C3 B6.
    follows_accented = (np.roll(data, 2) == 0xC3) & is_between(
        prev_bytes, "\x9f", "\xb6"
    )
    split_mask = is_between(data, "!", "?") & (
        is_between(prev_bytes, "a", "z") | follows_accented
    )
    # Preserve case before a combining mark, since it determines whether the two characters compose.
    uppercase_mask = (
        is_between(data, "A", "Z") & is_whitespace(prev_bytes) & (next_bytes < 0x80)
    )
    return Segments.cut(
        raw.with_values(lowercase_masked(data, uppercase_mask)),
        split_mask,
        is_whitespace(data),
    )
