"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Hashable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, desc, expr, lit

from termweave.llm.ragged import RaggedArray, ragged_arange
from termweave.llm.subwords import ID_TYPE, BroadcastTokenizer
from termweave.llm.tasks import CHUNK_BYTES, Columns, chunks, map_batches

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_MAX_TRACKED_ROWS = 2**13
# Use smaller text chunks because each worker also holds the tokenizer and its word cache.
_TEXT_BYTES = CHUNK_BYTES // 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    group_docs: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than a sequence
    are split, into full-length pieces and a remainder. A seeded hash assigns pieces to groups, with
    one group per ``group_docs`` documents. Each group is packed independently: pieces are taken
    longest first and placed in the first sequence they fit. Unless there are duplicate rows, the
    result does not depend on how ``docs`` is partitioned.

    Columns: ``doc_id``, ``start`` (the piece's token offset in its document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` in that sequence, and
    the binary ``ids``.

    Null or empty text produces just ``end_id``. Rows with a null or duplicate id are packed like
    any other. Ties in length are broken by id and start. Other columns are ignored, and empty input
    gives empty output.
    """
    if capacity < 1 or group_docs < 1:
        raise ValueError("capacity and group_docs must be positive")
    subwords = BroadcastTokenizer.load(docs.sparkSession, tokenizer_path)
    n_groups = max(1, math.ceil(docs.count() / group_docs))
    pieces_df = map_batches(
        docs.select("doc_id", "text"),
        partial(_split_documents, subwords, end_id, capacity),
        f"{_PIECE_SCHEMA}, variant long, tokens binary",
    )
    sorted_df = (
        pieces_df.selectExpr(
            "*", f"pmod(xxhash64({seed}, doc_id, start, variant), {n_groups}) group"
        )
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "start", "variant")
    )
    return map_batches(
        sorted_df,
        partial(_place, subwords.dtype, capacity),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``piece_offsets`` and the binary ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can
    be batched with others of the same length. ``piece_offsets`` tells the trainer where to reset
    the attention mask.

    ``pieces`` must come from ``pack_documents``, which guarantees no nulls, no duplicate offsets
    and at most ``capacity`` ids per sequence. Other columns are ignored, and empty input gives
    empty output.
    """
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    n_bytes = expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {ID_TYPE.itemsize})"
    )
    concatenated_ids = expr(
        "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("piece_offsets"),
            call_function("rpad", concatenated_ids, n_bytes, padding).alias("ids"),
        )
    )


class FirstFitPacker:
    """First-fit bin packer backed by a tournament tree.

    Each node stores the maximum free space of any bin in its subtree, so one traversal from the
    root finds the first bin that fits. The tree doubles in size when no bin fits.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_bins = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item no larger than the capacity and return its bin index and offset."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._n_bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._n_bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._n_bins :] + [self._capacity] * self._n_bins
        self._n_bins = len(bins)
        self._room = free_space = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


class RepeatCounter:
    """Counts occurrences of each key in bounded memory by evicting the least frequent keys."""

    def __init__(self, n_remembered: int):
        self._n_remembered = n_remembered
        self.counts: Counter[Hashable] = Counter()

    def number(self, key: Hashable) -> int:
        """Increment the key's count and return the previous one, which is 0 if new or evicted."""
        if len(self.counts) >= 2 * self._n_remembered:
            self.counts = Counter(dict(self.counts.most_common(self._n_remembered)))
        self.counts[key] += 1
        return self.counts[key] - 1


def _split_documents(
    subwords: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize and split documents. ``variant`` salts rows that share an id, to avoid skew."""
    duplicate_counter = RepeatCounter(_MAX_TRACKED_ROWS)
    for chunk in chunks(batches, "text", _TEXT_BYTES):
        ids = subwords.encoder().encode(chunk["text"], end_id)
        keys = zip(chunk["doc_id"].to_pylist(), map(zlib.crc32, ids))
        salts = [
            duplicate_counter.number((doc_id, crc)) << 32 | crc for doc_id, crc in keys
        ]
        piece_indices = ragged_arange(-(-ids.lengths // capacity))
        doc_indices = piece_indices.owners()
        starts = piece_indices.values * capacity
        pieces = RaggedArray(
            ids.values, np.append(ids.offsets[doc_indices] + starts, len(ids.values))
        )
        yield (
            chunk["doc_id"].take(doc_indices),
            starts,
            pieces.lengths,
            ids.lengths[doc_indices],
            np.array(salts)[doc_indices],
            pieces.to_binary(),
        )


def _place(
    dtype: np.dtype, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign sorted pieces to sequences, keeping only the current group's packer in memory."""
    current_group = None
    packer = FirstFitPacker(capacity)
    for chunk in chunks(batches, "tokens"):
        sequence_ids, offsets = [], []
        for group, length in zip(
            chunk["group"].to_pylist(), chunk["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_index, offset = packer.place(length)
            sequence_ids.append(group << 32 | bin_index)
            offsets.append(offset)
        ids = RaggedArray.of_binary(chunk["tokens"], dtype).astype(ID_TYPE)
        yield *chunk.columns[:4], sequence_ids, offsets, ids.to_binary()
