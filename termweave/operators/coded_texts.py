"""A corpus that is tokenized once and stored in dictionary-encoded packs.

Each pack has its own vocabulary. Statistics are aggregated over those vocabularies and joined back
to them, which takes one row per pack and term instead of one per posting. The global vocabulary
does not have to be small enough to broadcast, and each term has at most one row per pack.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    transform,
)
from pyspark.sql.types import StructType

from termweave.functions import weights as W
from termweave.functions.inversion import (
    MAX_CHUNK_BYTES,
    normalize_text,
    tokenize_texts,
)
from termweave.operators.shards import LOW_32_MASK, Shard, flat, run_starts
from termweave.scaling import Sized, sized
from termweave.scaling.packs import chunk_by_bytes, pack_bytes
from termweave.scaling.shipping import ship_package

_PACKS_SCHEMA = "pack binary, n_documents bigint, max_tf bigint, term array<string>, n_holders array<int>"
_TOTALS_SCHEMA = "_n_tokens bigint, _n_terms bigint, _squares double"
_VECTOR_SCHEMA = "_terms string, _tf array<int>, _df array<bigint>"


class EncodedTexts:
    """A corpus materialized as encoded packs. Columns other than ``text`` are passed through."""

    def __init__(self, corpus: DataFrame):
        max_bytes = pack_bytes(corpus.sparkSession)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_encode, chunk_by_bytes(batches, max_bytes))

        ship_package(corpus.sparkSession)
        packs = corpus.withColumn("text", normalize_text("text")).mapInArrow(
            encode_batches, _PACKS_SCHEMA
        )
        packs_with_id = packs.withColumn("pack_no", monotonically_increasing_id())
        self.packs = sized(packs_with_id, n_documents="coalesce(sum(n_documents), 0)")
        self.n_documents: int = self.packs.totals["n_documents"]
        self.carried = corpus.drop("text").schema

    def frequencies(self) -> DataFrame:
        """Return the document frequency ``df`` of each ``term``."""
        return self._vocabularies().groupBy("term").agg(expr("sum(n_holders) AS df"))

    def measured(self, terms: Sized, with_vectors: bool = False) -> DataFrame:
        """Compute ``_n_tokens``, ``_n_terms`` and ``_squares`` for each row that has a token.

        ``_squares`` is the sum of squared tf-idf weights, using the ``df`` in ``terms``.
        ``with_vectors`` adds the row's space-separated distinct ``_terms`` and their ``_tf`` and
        ``_df`` arrays.
        """

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pack, *arrays in zip(*batch.columns):
                    shared_ids, df, idf, log_tf = (
                        array.values.to_numpy() for array in arrays
                    )
                    stats_idx = np.arange(len(df) - len(shared_ids))
                    stats_idx[shared_ids] = np.arange(len(stats_idx), len(df))
                    pack = pickle.loads(pack.as_buffer())
                    yield from _measure(
                        pack, df[stats_idx], idf[stats_idx], log_tf, with_vectors
                    )

        stats_schema = StructType.fromDDL(
            f"{_TOTALS_SCHEMA}, {_VECTOR_SCHEMA}" if with_vectors else _TOTALS_SCHEMA
        )
        return self._with_shared(terms).mapInArrow(
            compute_stats, StructType([*self.carried, *stats_schema])
        )

    def _vocabularies(self) -> DataFrame:
        entries = posexplode(arrays_zip("term", "n_holders")).alias("nth", "entry")
        return self.packs.frame.select("pack_no", entries).select(
            "pack_no", "nth", "entry.*"
        )

    def _with_shared(self, terms: Sized) -> DataFrame:
        """Return each pack with ``shared``, the IDs of its terms that also occur in other packs.

        ``df`` and ``idf`` hold pack-local values for all terms, followed by corpus-wide values for
        the shared ones. Logarithms are computed in Spark because NumPy's differ in the last bit.
        """
        shared_terms = sized(
            self._vocabularies()
            .join(terms.where("df > 1").join_side(), "term")
            .where("df > n_holders")
            .groupBy("pack_no")
            .agg(expr("collect_list(struct(nth, df)) AS shared"))
        )
        packs = self.packs.frame
        if not shared_terms.joins_in_place:
            packs = packs.repartition(self.packs.n_rows or 1, "pack_no")
        joined = packs.join(shared_terms.join_side(), "pack_no", "left")
        df = expr("concat(n_holders, coalesce(shared.df, array()))")
        return joined.select(
            "pack",
            expr("coalesce(shared.nth, array()) AS shared"),
            df.alias("df"),
            transform(df, lambda count: W.idf(count, self.n_documents)).alias("idf"),
            transform(sequence(lit(1), "max_tf"), W.log_tf).alias("log_tf"),
        )


class Pack:
    """A compressed batch of corpus rows, with each ``text`` encoded as vocabulary indices."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        self._rows = _compress(rows)
        self._vocabulary = _compress(pa.table({"term": vocabulary}))

    def open(self) -> tuple[pa.Table, pa.Array]:
        """Decompress and return the rows and the vocabulary."""
        rows, terms = (
            pa.ipc.open_stream(s).read_all() for s in (self._rows, self._vocabulary)
        )
        return rows, terms["term"].combine_chunks()

    def as_shard(self) -> tuple[pa.ChunkedArray, Shard]:
        """Return the ``doc_id`` column and a searchable ``Shard`` of the texts."""
        rows, vocabulary = self.open()
        term_ids, _, doc_lengths = flat(rows["text"])
        terms = _to_list_array(
            doc_lengths, pa.DictionaryArray.from_arrays(term_ids, vocabulary)
        )
        return rows["doc_id"], Shard(pa.table({"terms": terms}))


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _encode(table: pa.Table) -> pa.RecordBatch:
    words, doc_lengths = [], []
    for batch in _iter_batches(table):
        tokens, doc_idx = tokenize_texts(batch["text"])
        words.append(tokens)
        doc_lengths.append(np.bincount(doc_idx, minlength=len(batch)))
    words = pa.concat_arrays(words).dictionary_encode()
    texts = _to_list_array(np.concatenate(doc_lengths), words.indices)
    rows = table.drop_columns("text").combine_chunks().append_column("text", texts)
    doc_freqs = np.zeros(len(words.dictionary), np.int32)
    max_tf = 1
    for _, term_ids, tf in map(_postings, _iter_batches(rows)):
        doc_freqs += np.bincount(term_ids, minlength=len(doc_freqs))
        max_tf = int(tf.max(initial=max_tf))
    return pa.record_batch(
        {
            "pack": [
                pickle.dumps(Pack(rows, words.dictionary), pickle.HIGHEST_PROTOCOL)
            ],
            "n_documents": [int(sum(map(np.count_nonzero, doc_lengths)))],
            "max_tf": [max_tf],
            "term": _to_list_array([len(doc_freqs)], words.dictionary),
            "n_holders": _to_list_array([len(doc_freqs)], doc_freqs),
        }
    )


def _measure(
    pack: Pack, df: np.ndarray, idf: np.ndarray, log_tf: np.ndarray, with_vectors: bool
) -> Iterator[pa.RecordBatch]:
    rows, vocabulary = pack.open()
    for batch in _iter_batches(rows):
        doc_idx, term_ids, tf = _postings(batch)
        n_terms = np.bincount(doc_idx, minlength=len(batch))
        squared_norms = np.bincount(
            doc_idx, (log_tf[tf - 1] * idf[term_ids]) ** 2, len(batch)
        ).astype(float)
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        columns |= {
            "_n_tokens": flat(batch["text"])[2],
            "_n_terms": n_terms,
            "_squares": squared_norms,
        }
        if with_vectors:
            columns["_terms"] = pc.binary_join(
                _to_list_array(n_terms, vocabulary.take(term_ids)), " "
            )
            columns["_tf"] = _to_list_array(n_terms, tf.astype(np.int32))
            columns["_df"] = _to_list_array(n_terms, df[term_ids])
        stats = pa.record_batch(columns)
        yield stats if n_terms.all() else stats.filter(n_terms > 0)


def _iter_batches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(rows.to_batches(), MAX_CHUNK_BYTES):
        yield from chunk.combine_chunks().to_batches()


def _postings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term ID and term frequency of each posting, ordered by row."""
    term_ids, _, doc_lengths = flat(rows["text"])
    keys = np.sort(
        np.repeat(np.arange(len(rows)) << 32, doc_lengths) | term_ids.to_numpy()
    )
    starts = run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & LOW_32_MASK,
        np.diff(starts, append=len(keys)),
    )


def _to_list_array(
    lengths: np.ndarray | list[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
