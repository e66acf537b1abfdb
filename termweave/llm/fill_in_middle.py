"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using cached content-defined chunks.

A rolling hash over the last few bytes picks the chunk boundaries, so text shared between documents
produces the same chunks regardless of its offset. Each distinct chunk is summarised once and cached
by its full contents. A summary records the code point count, whether the chunk contains a sentinel,
and any partial sentinels at either end. The summaries give a document's length and whether it
contains a sentinel, and their cumulative counts locate the one chunk to scan for each split point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    left,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from termweave.llm.ragged import RaggedArray
from termweave.llm.segments import SegmentCache, Segments
from termweave.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    quote_identifiers,
    exclude_column_names,
)

_RESULT = "n long, form string, prefix_chars long, middle_chars long, output binary"
_DRAWS = 4
_HASHED_BYTES = 16
# Base of the rolling hash: the 32-bit golden ratio constant.
_BASE = 0x9E3779B1
_CHUNKS_PER_SUMMARY = 2**16
# Bit k of ``opens`` and ``closes`` corresponds to the k-th entry of ``Sentinels.splits``.
_SUMMARY = np.dtype(
    [(name, np.int64) for name in ("n_bytes", "n_chars", "marked", "opens", "closes")]
)
_MAX_SPLITS = 63


@dataclass(frozen=True)
class Sentinels:
    """Markers that precede the three parts. They must not overlap, or the output is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        nested = any(a in b for a, b in permutations(self.encoded, 2))
        if nested or any(
            m.startswith(tail) for m in self.encoded for _, tail in self.splits
        ):
            raise ValueError(
                "sentinels must not be empty, and must not hold or overlap each other"
            )
        if len(self.splits) > _MAX_SPLITS:
            raise ValueError(f"sentinels may take {_MAX_SPLITS + 3} bytes together")

    @property
    def encoded(self) -> list[bytes]:
        return [marker.encode() for marker in astuple(self)]

    @property
    def splits(self) -> list[tuple[bytes, bytes]]:
        return [
            (marker[:i], marker[i:])
            for marker in self.encoded
            for i in range(1, len(marker))
        ]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    fim_percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = 256,
) -> DataFrame:
    """Apply the fill-in-the-middle transformation to each document.

    Returns the ``keep`` columns, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.

    The ``n`` code points of ``text`` are split into prefix, middle and suffix. The ``psm`` form
    emits prefix, suffix and middle, each preceded by its sentinel; ``spm`` puts the suffix first.
    ``fim_percent`` of the texts are transformed, and ``spm_percent`` of those use ``spm``. The
    rest, and any text containing a sentinel, are ``plain``: the output is the original text and
    both lengths are null. The split points and form come from the first four 32-bit words of the
    SHA-256 of ``seed:doc_id``, so task retries are deterministic. ``chunk_bytes`` is the average
    chunk size and does not affect the result.

    Null text is treated as empty, and empty text is plain. Equal split points give an empty middle.
    A null id is treated as the empty string, and duplicate rows get identical results. Each text is
    processed whole, using about 12 bytes of memory per input byte. Result columns replace ``keep``
    columns of the same name, other columns are ignored, and empty input gives empty output. No
    shuffle is required.
    """
    if not (0 <= fim_percent <= 100 and 0 <= spm_percent <= 100 and chunk_bytes > 1):
        raise ValueError(
            "the shares must lie between 0 and 100, and chunk_bytes above 1"
        )
    result_schema = StructType.fromDDL(_RESULT)
    keep_cols = exclude_column_names(keep, result_schema.names)
    digest = sha2(concat(lit(f"{seed}:"), expr("coalesce(string(doc_id), '')")), 256)
    # Reuse result names for the two temporary columns so they cannot collide with ``keep_cols``.
    input_df = docs.select(
        *quote_identifiers(keep_cols),
        unhex(left(digest, lit(8 * _DRAWS))).alias("form"),
        col("text").alias("output"),
    )

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cache = ChunkCache(sentinels, chunk_bytes)
        for batch in chunks(batches, "output"):
            *passthrough, digests, texts = batch.columns
            draws = (
                RaggedArray.of_binary(digests, ">u4")
                .values.astype(np.int64)
                .reshape(-1, _DRAWS)
            )
            chunked = cache.chunked(RaggedArray.of_binary(texts))
            yield *passthrough, *_apply_fim(
                chunked, draws, fim_percent, spm_percent, sentinels
            )

    schema = StructType([*input_df.schema.fields[:-2], *result_schema.fields])
    return map_batches(input_df, transform_batches, schema).withColumn(
        "output", col("output").cast("string")
    )


def restore_text(
    output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the input text of ``fill_in_middle`` from its output and form columns."""
    head = substring_index(output, sentinels.middle, 1)
    middle = substring_index(output, sentinels.middle, -1)

    def extract_part(start_marker: str, end_marker: str) -> Column:
        return substring_index(substring_index(head, start_marker, -1), end_marker, 1)

    prefix = extract_part(sentinels.prefix, sentinels.suffix)
    suffix = extract_part(sentinels.suffix, sentinels.prefix)
    return when(col(form) == "plain", col(output)).otherwise(
        concat(prefix, middle, suffix)
    )


@dataclass(frozen=True)
class ChunkedTexts:
    """Texts and their chunk ``summaries``, with one row of summaries per text."""

    texts: RaggedArray
    summaries: RaggedArray

    def n_chars(self) -> np.ndarray:
        return self.summaries.with_values(self.summaries.values["n_chars"]).sums()

    def hold_a_sentinel(self) -> np.ndarray:
        """Return a mask of texts with a sentinel inside a chunk or across two adjacent chunks."""
        chunk_stats = self.summaries.values
        text_indices = self.summaries.owners()
        spans_boundary = (
            chunk_stats["opens"][:-1] & chunk_stats["closes"][1:] != 0
        ) & (text_indices[:-1] == text_indices[1:])
        has_sentinel = np.zeros(len(self.texts), bool)
        has_sentinel[text_indices[chunk_stats["marked"] != 0]] = has_sentinel[
            text_indices[1:][spans_boundary]
        ] = True
        return has_sentinel

    def byte_offsets(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert one code point offset per text to a byte offset in the concatenated buffer."""
        chunk_stats = self.summaries.values
        cumulative_chars = np.append(0, np.cumsum(chunk_stats["n_chars"]))
        contents = RaggedArray.of_lengths(self.texts.values, chunk_stats["n_bytes"])
        in_bounds = np.flatnonzero(char_offsets < self.n_chars())
        global_char_offsets = (
            cumulative_chars[self.summaries.offsets[in_bounds]]
            + char_offsets[in_bounds]
        )
        chunk_indices = (
            np.searchsorted(cumulative_chars, global_char_offsets, "right") - 1
        )

        target_chunks = RaggedArray.of_binary(contents.to_binary().take(chunk_indices))
        char_starts = np.flatnonzero(_starts_code_point(target_chunks.values))
        char_indices = (
            np.searchsorted(char_starts, target_chunks.offsets[:-1])
            + global_char_offsets
            - cumulative_chars[chunk_indices]
        )
        offsets = self.texts.offsets[1:].copy()
        offsets[in_bounds] = (
            contents.offsets[chunk_indices]
            + char_starts[char_indices]
            - target_chunks.offsets[:-1]
        )
        return offsets


class ChunkCache:
    """Splits texts into content-defined chunks and keeps their summaries in a bounded cache."""

    def __init__(self, sentinels: Sentinels, chunk_bytes: int):
        self._chunk_bytes = chunk_bytes
        # With this minimum chunk size, a sentinel spans at most two chunks.
        self._least_bytes = max(map(len, sentinels.encoded))
        self._cache = SegmentCache(
            partial(summarise, sentinels), np.int64, _CHUNKS_PER_SUMMARY
        )

    def chunked(self, texts: RaggedArray) -> ChunkedTexts:
        flat_summaries = self._cache.ids(Segments.cut(texts, self._cuts(texts.values)))
        summaries = RaggedArray(
            flat_summaries.values.view(_SUMMARY),
            flat_summaries.offsets // len(_SUMMARY),
        )
        return ChunkedTexts(texts, summaries)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a chunk boundary mask: code points after a window with a low polynomial hash."""
        hashes = (data + np.uint32(1)) * np.uint32(_BASE)
        width = 1
        while width < _HASHED_BYTES:
            hashes = (
                hashes[:-width] * np.uint32(pow(_BASE, width, 2**32)) + hashes[width:]
            )
            width *= 2
        candidates = np.flatnonzero(hashes[:-1] < 2**32 // self._chunk_bytes) + width
        candidates = candidates[_starts_code_point(data[candidates])]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[candidates[np.diff(candidates, prepend=0) >= self._least_bytes]] = (
            True
        )
        return is_boundary


def summarise(sentinels: Sentinels, contents: pa.Array) -> RaggedArray:
    """Compute the ``_SUMMARY`` fields of each chunk as a row of int64 values."""

    def to_int_flags(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False).astype(np.int64)

    raw = RaggedArray.of_binary(contents)
    summaries = np.zeros(len(raw), _SUMMARY)
    summaries["n_bytes"] = raw.lengths
    is_start = _starts_code_point(raw.values)
    summaries["n_chars"] = np.add.reduceat(is_start, raw.offsets[:-1], dtype=np.int64)
    for marker in sentinels.encoded:
        summaries["marked"] |= to_int_flags(pc.match_substring(contents, marker))
    for bit, (head, tail) in enumerate(sentinels.splits):
        summaries["opens"] |= to_int_flags(pc.ends_with(contents, head)) << bit
        summaries["closes"] |= to_int_flags(pc.starts_with(contents, tail)) << bit
    return RaggedArray.of_lengths(
        summaries.view(np.int64), np.full(len(raw), len(_SUMMARY))
    )


def _starts_code_point(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _apply_fim(
    chunked: ChunkedTexts,
    draws: np.ndarray,
    fim_percent: int,
    spm_percent: int,
    sentinels: Sentinels,
) -> Columns:
    n = chunked.n_chars()
    middle_start, middle_end = np.sort(draws[:, :2] % (n[:, None] + 1)).T
    is_plain = (n == 0) | chunked.hold_a_sentinel() | (draws[:, 2] % 100 >= fim_percent)
    forms = np.select(
        [is_plain, draws[:, 3] % 100 < spm_percent], ["plain", "spm"], "psm"
    ).tolist()

    data = memoryview(chunked.texts.values)
    offsets = chunked.texts.offsets
    boundaries = (
        offsets[:-1],
        chunked.byte_offsets(middle_start),
        chunked.byte_offsets(middle_end),
        offsets[1:],
    )
    prefix_marker, suffix_marker, middle_marker = sentinels.encoded
    outputs = []
    for form, (start, prefix_end, suffix_start, end) in zip(
        forms, np.column_stack(boundaries).tolist()
    ):
        prefix = (prefix_marker, data[start:prefix_end])
        suffix = (suffix_marker, data[suffix_start:end])
        head = prefix + suffix if form == "psm" else suffix + prefix
        parts = (
            [data[start:end]]
            if form == "plain"
            else [*head, middle_marker, data[prefix_end:suffix_start]]
        )
        outputs.append(b"".join(parts))
    return (
        n,
        forms,
        pa.array(middle_start, mask=is_plain),
        pa.array(middle_end - middle_start, mask=is_plain),
        outputs,
    )
