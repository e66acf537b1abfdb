"""Read and write a corpus as compact binary files of token ids, sorted by ascending ``doc_id``.

Token ids are remapped to their corpus frequency rank, so most fit in one byte, and are encoded
with ``stream_vbyte``. All integers are little-endian. The directory layout is:

``ranking.bin``
    The token id for each rank, as unsigned 32-bit integers. Written last, as a completion marker.
``shards/shard=N/part-*``
    One file per shard: a ``_SHARD_HEADER``, then for each document a ``_DOCUMENT_HEADER``, control
    bytes and data bytes. Ranks are zero-padded to a multiple of four. A line feed terminates the
    shard header and each document.

Shards are written with Spark's text writer, which passes bytes through unchanged. This determines
their file extension and provides atomic commits on every file system that Spark can write to.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from termweave.errors import MissingInputError
from termweave.llm import stream_vbyte
from termweave.llm.ragged import RaggedArray, ragged_arange
from termweave.llm.stream_vbyte import GROUP_SIZE
from termweave.llm.subwords import ID_TYPE, BroadcastTokenizer
from termweave.llm.tasks import Columns, chunks, map_batches, iter_bounded_slices
from termweave.scaling import running_sums, scratch_table, sized
from termweave.scaling.settings import task_count
from termweave.sources.filesystem import SharedPath

_MAGIC = b"TWVB0001"
# Fields: magic bytes, token count of all preceding shards, document count.
_SHARD_HEADER = struct.Struct("<8sQQ")
# Fields: whether doc_id is non-null, doc_id, token count, data length in bytes.
_DOCUMENT_HEADER = struct.Struct("<?qII")

_RANKING, _SHARDS = "ranking.bin", "shards"
_SORT_COLUMNS = ("has_id", "id", "checksum", "row_number")
_SHARDS_PER_TASK = 4
_IDS_PER_DECODE_BATCH = 2**19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to shards in a new directory.

    Texts are tokenized once, and only their encoded form is shuffled. Shard n holds the documents
    that start within the n-th range of ``shard_tokens`` tokens. Documents are never split, so at
    any scale a shard exceeds that size by less than its last document, and a very long document
    leaves gaps in the shard numbering.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, and rows
    with a duplicate ``doc_id`` are all written, ordered by a checksum of their token ids. Other
    columns are ignored. Empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_path)
    tokenized = tokenizer.tokenize(docs, end_id, ["doc_id"]).selectExpr(
        "doc_id IS NOT NULL AS has_id",
        "coalesce(bigint(doc_id), 0) AS id",
        "crc32(tokens) AS checksum",
        "monotonically_increasing_id() AS row_number",
        "n_tokens",
        "tokens",
    )
    with scratch_table(tokenized) as table:
        counts = tokenizer.count_ids(table)
        ranking = np.argsort(-counts, kind="stable")
        offsets = sized(_starts(table))
        shard = expr(f"start DIV {shard_tokens}")
        encode = partial(
            _encode_document_records,
            tokenizer.dtype,
            np.argsort(ranking).astype(ID_TYPE),
        )
        records = map_batches(table, encode, "row_number long, record binary")
        n_tasks = max(
            task_count(spark), int(counts.sum()) // (_SHARDS_PER_TASK * shard_tokens)
        )
        (
            records.join(offsets.join_side(), "row_number")
            .select(shard.alias("shard"), "start", "record")
            .unionByName(
                _build_shard_headers(offsets.frame, shard), allowMissingColumns=True
            )
            .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
            .sortWithinPartitions("shard", "start")
            .selectExpr("shard", "string(record)")
            .write.partitionBy("shard")
            .text(f"{path}/{_SHARDS}", compression="none", lineSep="\n")
        )
    used_ids = ranking[: np.count_nonzero(counts)]
    (SharedPath(spark, path) / _RANKING).write_bytes(used_ids.astype(ID_TYPE).tobytes())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``.
    """
    ranking_file = SharedPath(spark, path) / _RANKING
    if not ranking_file.exists():
        raise MissingInputError(f"there are no finished token files at {path}")
    ranking = np.frombuffer(ranking_file.read_bytes(), ID_TYPE)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for content in batch["content"]:
                for doc_ids, start, ids in read_shard(content.as_buffer(), ranking):
                    yield doc_ids, start + ids.offsets[
                        :-1
                    ], ids.lengths, ids.to_binary()

    files = spark.read.format("binaryFile").load(f"{path}/{_SHARDS}").select("content")
    return map_batches(
        files, decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_shard(
    content: bytes | pa.Buffer, ranking: np.ndarray
) -> Iterator[tuple[list[int | None], int, RaggedArray]]:
    """Decode one shard without Spark, yielding batches of (doc ids, start offset, token ids)."""
    data = np.frombuffer(content, np.uint8)
    magic, start, n_docs = _SHARD_HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("this is not a shard of token ids")
    doc_ids = []
    lengths = []
    controls = []
    values = []
    position = _SHARD_HEADER.size + 1
    while position + _DOCUMENT_HEADER.size <= len(data):
        has_id, doc_id, n_tokens, n_bytes = _DOCUMENT_HEADER.unpack_from(data, position)
        control_offset = position + _DOCUMENT_HEADER.size
        values_offset = control_offset + -(-n_tokens // GROUP_SIZE)
        position = values_offset + n_bytes + 1
        doc_ids.append(doc_id if has_id else None)
        lengths.append(n_tokens)
        controls.append(data[control_offset:values_offset])
        values.append(data[values_offset : position - 1])
    if position != len(data) or len(doc_ids) != n_docs:
        raise ValueError("this shard of token ids is cut off or damaged")
    lengths = np.array(lengths)
    for first, last in iter_bounded_slices(lengths, _IDS_PER_DECODE_BATCH):
        padded_ranks = stream_vbyte.decode(
            np.concatenate(controls[first:last]), np.concatenate(values[first:last])
        )
        ranks = np.delete(padded_ranks, _padding_indices(lengths[first:last]))
        yield doc_ids[first:last], start, RaggedArray.of_lengths(
            ranking[ranks], lengths[first:last]
        )
        start += len(ranks)


def _starts(table: DataFrame) -> DataFrame:
    """Return each document's ``row_number`` and ``start`` offset, using only the token counts."""
    lengths = table.selectExpr(*_SORT_COLUMNS, "n_tokens", "bigint(n_tokens) AS reach")
    cumulative = running_sums(lengths, [], _SORT_COLUMNS, ["reach"])
    return cumulative.selectExpr("row_number", "reach - n_tokens AS start")


def _build_shard_headers(offsets: DataFrame, shard: Column) -> DataFrame:
    """Build one header record per shard. Headers have no ``start``, so they sort first."""
    shard_stats = offsets.groupBy(shard.alias("shard")).agg(
        expr("min(start) AS start"), expr("count(1) AS n_docs")
    )
    return map_batches(shard_stats, _encode_shard_headers, "shard long, record binary")


def _encode_shard_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        fields = zip(batch["start"].to_pylist(), batch["n_docs"].to_pylist())
        yield batch["shard"], [
            _SHARD_HEADER.pack(_MAGIC, start, n_docs) for start, n_docs in fields
        ]


def _encode_document_records(
    dtype: np.dtype, rank_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in chunks(batches, "tokens"):
        ids = RaggedArray.of_binary(chunk["tokens"], dtype)
        ranks = np.insert(
            rank_of[ids.values],
            np.repeat(ids.offsets[1:], -ids.lengths % GROUP_SIZE),
            0,
        )
        control, data = stream_vbyte.encode(ranks)
        controls = RaggedArray.of_lengths(control, -(-ids.lengths // GROUP_SIZE))
        n_bytes = controls.with_values(stream_vbyte.GROUP_BYTES[control]).sums()
        headers = map(
            _DOCUMENT_HEADER.pack,
            chunk["has_id"].to_pylist(),
            chunk["id"].to_pylist(),
            ids.lengths.tolist(),
            n_bytes.tolist(),
        )
        records = list(
            map(b"".join, zip(headers, controls, RaggedArray.of_lengths(data, n_bytes)))
        )
        yield chunk["row_number"], records


def _padding_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the padding indices when each document is padded to a multiple of ``GROUP_SIZE``."""
    padding = ragged_arange(-lengths % GROUP_SIZE)
    end_offsets = np.cumsum(lengths + padding.lengths)
    return end_offsets[padding.owners()] - 1 - padding.values
