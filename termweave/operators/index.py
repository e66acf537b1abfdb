"""The inverted index: postings and their lazily computed statistics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    explode,
    expr,
    inline,
    size,
    split,
)

from termweave.functions import weights as W
from termweave.functions.text import has_token, terms, tokens
from termweave.operators.coded_texts import EncodedTexts
from termweave.operators.corpus import build_postings, count_terms, invert_documents
from termweave.operators.term_filter import TermFilter
from termweave.scaling import Sized, join_by_frequency, side_by_side, sized
from termweave.scaling.settings import sort_partition_count, task_count

_MEAN_TOKENS = "coalesce(avg(n_tokens), 1)"


class Index:
    """An index over a table of postings.

    The postings are read several times, so they should be stored or checkpointed. Statistics that
    are not passed in are computed once, on first use.
    """

    def __init__(
        self,
        postings: DataFrame,
        terms: Sized | None = None,
        documents: Sized | None = None,
    ):
        self.spark = postings.sparkSession
        self.postings = postings
        if terms:
            self.terms = terms
        if documents:
            self.documents = documents

    @cached_property
    def counts(self) -> DataFrame:
        """The postings without their positions."""
        return self.postings.drop("positions")

    @cached_property
    def terms(self) -> Sized:
        """Each ``term`` with its document frequency ``df`` and its ``idf``."""
        frequencies, n_documents = side_by_side(
            self.spark,
            lambda: sized(self._count_holders()),
            lambda: self.doc_ids.n_rows,
        )
        return _with_idf(frequencies, n_documents)

    @property
    def n_documents(self) -> int:
        """The number of documents with at least one token."""
        return self.terms.totals["n_documents"]

    @cached_property
    def n_parts(self) -> int:
        """The number of ``doc_id`` partitions to use for tables derived from ``weights``."""
        return task_count(self.spark)

    @cached_property
    def doc_ids(self) -> Sized:
        """The ``doc_id`` of each document with at least one token."""
        return sized(self.postings.select("doc_id").distinct())

    @cached_property
    def documents(self) -> Sized:
        """Each ``doc_id`` with ``n_tokens``, ``n_terms`` and its vector norm, ``doc_length``."""
        return self._measure(self.counts)

    @cached_property
    def sizes(self) -> Sized:
        """A cheaper ``documents`` with only ``n_tokens``. Both have ``mean_tokens`` in totals."""
        return sized(self._count_tokens(), mean_tokens=_MEAN_TOKENS)

    @cached_property
    def weights(self) -> DataFrame:
        """The sparse document vectors: ``counts`` with the columns that ``weigh`` adds."""
        return self.weigh(self.counts)

    def weigh(self, postings: DataFrame) -> DataFrame:
        """Add ``df``, ``idf``, ``log_tf``, ``tf_idf``, ``doc_length`` and ``weight``."""
        # Stored postings are partitioned by document, so join the lengths before shuffling by term.
        documents = self.documents
        lengths = (
            broadcast(documents.frame) if documents.is_small else documents.join_side()
        )
        weighted = self._tf_idf(postings.join(lengths, "doc_id"))
        return weighted.withColumn("weight", W.safe_divide("tf_idf", "doc_length"))

    def counts_with(self, term_stats: Sized) -> DataFrame:
        """Join ``counts`` to a table that has one row per ``term`` and a ``df`` column."""
        return join_by_frequency(self.counts, term_stats, ["term"], "df")

    def postings_for(self, term_filter: TermFilter) -> DataFrame:
        """Return a superset of the postings for the terms in ``term_filter``."""
        return term_filter.apply(self.postings)

    def counts_for(self, term_filter: TermFilter) -> DataFrame:
        """Return the result of ``postings_for`` without positions."""
        return self.postings_for(term_filter).drop("positions")

    def entries_for(
        self, term_filter: TermFilter, anchors: TermFilter | None
    ) -> DataFrame:
        """Group the filtered postings by document as ``entries: array<struct<term, positions>>``.

        If ``anchors``, a subset of the terms, is given, only documents containing an anchor term
        are needed. The rest are pruned early, so a common term combined with a rare one is cheap.
        """
        filtered = (
            self._postings_near(term_filter, anchors)
            if anchors
            else term_filter.apply(self.postings)
        )
        return filtered.groupBy("doc_id").agg(
            expr("collect_list(struct(term, positions)) entries")
        )

    def term_lists(self, details: Sized | None = None) -> DataFrame:
        """Return each ``doc_id`` with its ``terms``, their ``positions`` and its ``details`` row.

        If the ``positions`` column is absent, the terms are the document's tokens in order.
        """
        entries = expr("collect_list(struct(term, positions)) AS entries")
        documents = _with_details(self.postings.groupBy("doc_id").agg(entries), details)
        return documents.selectExpr(
            "* EXCEPT (entries)", "entries.term terms", "entries.positions"
        )

    def terms_for(self, term_filter: TermFilter) -> Sized:
        """Return a superset of the ``terms`` rows for the terms in ``term_filter``."""
        filtered = term_filter.apply(self.terms.frame)
        return self.terms.narrowed(filtered) if self.terms.is_small else sized(filtered)

    def documents_for(self, doc_ids: Sized) -> Sized:
        """Return a superset of the ``documents`` rows for each ``doc_id`` in ``doc_ids``."""
        if self.documents.is_small or not doc_ids.is_small:
            return self.documents
        return sized(_filter_by_documents(self.documents.frame, doc_ids))

    def _postings_near(self, term_filter: TermFilter, anchors: TermFilter) -> DataFrame:
        candidates = sized(self.counts_for(anchors).select("doc_id").distinct())
        return self.postings_for(term_filter).join(
            candidates.join_side(), "doc_id", "left_semi"
        )

    def _count_holders(self) -> DataFrame:
        return self.postings.groupBy("term").agg(expr("count(1) AS df"))

    def _count_tokens(self) -> DataFrame:
        return self.postings.groupBy("doc_id").agg(expr("sum(tf) AS n_tokens"))

    def _tf_idf(self, counts: DataFrame) -> DataFrame:
        return _with_tf_idf(join_by_frequency(counts, self.terms, ["term"], "df"))

    def _measure(self, counts: DataFrame) -> Sized:
        return sized(
            self._tf_idf(counts)
            .groupBy("doc_id")
            .agg(
                expr("sum(tf) AS n_tokens"),
                expr("count(1) AS n_terms"),
                expr("sqrt(sum(tf_idf * tf_idf)) AS doc_length"),
            ),
            mean_tokens=_MEAN_TOKENS,
        )


class TextIndex(Index):
    """An index computed directly from a corpus, for one-off jobs.

    Postings are larger than their source text, so they are never materialized here. Each step
    derives only what it needs from the texts, or from their smaller encoded copy, ``coded``.
    Additional corpus columns are passed through.
    """

    def __init__(self, corpus: DataFrame, frequencies: DataFrame | None = None):
        """``frequencies`` optionally supplies the corpus's precomputed ``document_frequencies``."""
        self.spark = corpus.sparkSession
        self.corpus = corpus
        self._frequencies = frequencies

    @cached_property
    def coded(self) -> EncodedTexts:
        """Each ``doc_id`` with its text, tokenized once and reused for all statistics."""
        return EncodedTexts(self.corpus.select("doc_id", "text"))

    @cached_property
    def postings(self) -> DataFrame:
        """One row per document and term, with its positions."""
        return build_postings(self.corpus)

    @cached_property
    def counts(self) -> DataFrame:
        return count_terms(self.corpus)

    @cached_property
    def terms(self) -> Sized:
        if self._frequencies is None:
            return _with_idf(sized(self.coded.frequencies()), self.coded.n_documents)
        frequencies = sized(self._frequencies, n_documents="sum(n_opened)")
        return _with_idf(frequencies, frequencies.totals["n_documents"] or 0)

    @cached_property
    def doc_ids(self) -> Sized:
        return sized(self.corpus.where(has_token("text")).select("doc_id"))

    @cached_property
    def n_parts(self) -> int:
        return sort_partition_count(
            self.spark, self.terms.frame.agg(F.sum("df")).first()[0] or 0
        )

    @cached_property
    def documents(self) -> Sized:
        return sized(
            self.coded.measured(self.terms)
            .groupBy("doc_id")
            .agg(
                expr("sum(_n_tokens) AS n_tokens"),
                expr("sum(_n_terms) AS n_terms"),
                expr("sqrt(sum(_squares)) AS doc_length"),
            ),
            mean_tokens=_MEAN_TOKENS,
        )

    @cached_property
    def weights(self) -> DataFrame:
        """The vectors in ``n_parts`` partitions by document, exploded after the last shuffle."""
        passthrough_cols = self.corpus.drop("text").columns
        encoded = (
            self.coded if passthrough_cols == ["doc_id"] else EncodedTexts(self.corpus)
        )
        quoted_cols = [f"`{name}`" for name in passthrough_cols]
        entries = arrays_zip(
            split("_terms", " "), col("_tf").cast("array<bigint>"), "_df"
        )
        counts = (
            encoded.measured(self.terms, with_vectors=True)
            .repartition(self.n_parts, "doc_id")
            # The window is bounded: a document is one corpus row, or a few with a duplicate id.
            .withColumn(
                "doc_length", expr("sqrt(sum(_squares) OVER (PARTITION BY doc_id))")
            )
            .select(
                *quoted_cols, "doc_length", inline(entries).alias("term", "tf", "df")
            )
            .withColumn("idf", W.idf("df", self.n_documents))
        )
        weight = W.safe_divide("tf_idf", "doc_length").alias("weight")
        return _with_tf_idf(counts).select(
            "term",
            *quoted_cols,
            "tf",
            "df",
            "idf",
            "log_tf",
            "tf_idf",
            "doc_length",
            weight,
        )

    def counts_with(self, term_stats: Sized) -> DataFrame:
        """Join in ``n_parts`` partitions by document. Only rare terms shuffle as separate rows."""
        n_partitions = self.n_parts

        def repartition_by_doc(df: DataFrame) -> DataFrame:
            return df.repartition(n_partitions, "doc_id")

        counts = count_terms(self.corpus, n_partitions)
        return join_by_frequency(
            counts, term_stats, ["term"], "df", put_back=repartition_by_doc
        )

    def postings_for(self, term_filter: TermFilter) -> DataFrame:
        return build_postings(self.corpus, term_filter)

    def entries_for(
        self, term_filter: TermFilter, anchors: TermFilter | None
    ) -> DataFrame:
        return invert_documents(self.corpus, term_filter, anchors)

    def term_lists(self, details: Sized | None = None) -> DataFrame:
        documents = _with_details(self.corpus.select("doc_id", "text"), details)
        return documents.withColumn("terms", terms("text")).drop("text")

    def documents_for(self, doc_ids: Sized) -> Sized:
        if not doc_ids.is_small:
            return self.documents
        return self._measure(count_terms(_filter_by_documents(self.corpus, doc_ids)))

    def _count_tokens(self) -> DataFrame:
        # Use explode because filtering on the count would make Spark tokenize twice.
        n_tokens = array_remove(array(size(tokens("text")).cast("long")), 0)
        return self.corpus.select("doc_id", explode(n_tokens).alias("n_tokens"))


def _with_idf(frequencies: Sized, n_documents: int) -> Sized:
    term_stats = frequencies.frame.select(
        "term", "df", W.idf("df", n_documents).alias("idf")
    )
    n_bytes = frequencies.n_bytes + 8 * frequencies.n_rows
    return Sized(term_stats, frequencies.n_rows, n_bytes, {"n_documents": n_documents})


def _with_tf_idf(counts: DataFrame) -> DataFrame:
    log_tf = W.log_tf("tf")
    return counts.withColumns({"log_tf": log_tf, "tf_idf": log_tf * col("idf")})


def _with_details(documents: DataFrame, details: Sized | None) -> DataFrame:
    return documents.join(details.join_side(), "doc_id") if details else documents


def _filter_by_documents(df: DataFrame, doc_ids: Sized) -> DataFrame:
    return df.join(broadcast(doc_ids.frame.select("doc_id")), "doc_id", "left_semi")
