"""Convert files to documents, and documents to tokens and postings.

Tokenization and inversion run within each document's row, so they need no shuffle and frequent
terms cannot cause skew. Corpus columns other than ``text`` are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    inline,
    posexplode,
    size,
    unix_micros,
    when,
)

from termweave.functions.arrays import term_counts, term_positions
from termweave.functions.index_format import breaks_index_line
from termweave.functions.inversion import extract_term_counts, extract_term_positions
from termweave.functions.names import has_document_ending, is_document, is_hidden
from termweave.functions.text import terms, tokens
from termweave.operators.term_filter import TermFilter
from termweave.scaling import checkpoint, sized, top_rows

# Approximate bytes of input text per posting.
BYTES_PER_POSTING = 8


def select_documents(files: DataFrame) -> DataFrame:
    """Build a corpus from the ``file_name`` and ``content`` of non-hidden ``.txt`` files."""
    column_mapping = {"file_name": "doc_id", "content": "text"}
    return files.where(is_document("file_name")).withColumnsRenamed(column_mapping)


def intake_report(files: DataFrame) -> DataFrame:
    """Report each file's size and the first reason, if any, that it cannot be indexed as is."""
    n_tokens = col("n_tokens")
    status = (
        when(~has_document_ending("file_name"), "other_ending")
        .when(is_hidden("file_name"), "hidden")
        .when(n_tokens == 0, "blank")
        .when(breaks_index_line("file_name"), "unsafe_name")
        .otherwise("ok")
    )
    return files.select(
        "file_name",
        expr("bigint(coalesce(octet_length(content), 0)) AS n_bytes"),
        size(tokens("content")).cast("long").alias("n_tokens"),
    ).select("file_name", status.alias("status"), "n_bytes", n_tokens)


def split_into_words(corpus: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, the array of its terms."""
    return corpus.withColumn("words", terms("text")).drop("text")


def tokenize(corpus: DataFrame) -> DataFrame:
    """Return one row per token, with its ``term`` and 1-based ``position``."""
    exploded = corpus.select("*", posexplode(terms("text")).alias("position", "term"))
    return exploded.drop("text").withColumn("position", expr("position + 1"))


def count_terms(corpus: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return the frequency ``tf`` per document and ``term``, partitioned like ``all_postings``."""
    return _explode_entries(
        corpus, extract_term_counts(corpus.sparkSession, "text"), n_partitions
    )


def build_postings(
    corpus: DataFrame, term_filter: TermFilter | None = None
) -> DataFrame:
    """Return one row per document and ``term``, with sorted ``positions`` and their count ``tf``.

    If ``term_filter`` is given, most other terms are dropped before a document's words are sorted.
    """
    documents = split_into_words(corpus)
    predicate = None
    if term_filter:
        documents, predicate = term_filter.within_words(documents)
    postings = documents.select("*", inline(term_positions("words", predicate))).drop(
        "words"
    )
    return postings.withColumn("tf", expr("bigint(size(positions))"))


def all_postings(corpus: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Return the same rows as an unfiltered ``build_postings``, processing texts in batches.

    If ``n_partitions`` is given, repartition by ``doc_id``, shuffling each document as one row.
    """
    postings = _explode_entries(
        corpus, extract_term_positions(corpus.sparkSession, "text"), n_partitions
    )
    return postings.withColumn("tf", expr("bigint(size(positions))"))


def invert_documents(
    corpus: DataFrame, term_filter: TermFilter, anchors: TermFilter | None
) -> DataFrame:
    """Return the postings of ``build_postings`` as one ``entries`` array per ``doc_id``.

    ``anchors``, an optional subset of ``term_filter``, drops most documents with no anchor term.
    """
    documents, predicate = term_filter.within_words(
        split_into_words(corpus.select("doc_id", "text"))
    )
    if anchors:
        documents = anchors.holders(documents)
    return documents.select(
        "doc_id", term_positions("words", predicate).alias("entries")
    )


def document_frequencies(corpus: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``df`` and ``n_opened``, grouped by ``group_cols`` and term.

    ``n_opened`` counts each document under just one of its terms, so it sums to the number of
    indexed documents and avoids a second pass over the corpus.
    """
    distinct_terms = extract_term_counts(corpus.sparkSession, "text")["term"]
    return (
        corpus.select(*group_cols, posexplode(distinct_terms).alias("nth", "term"))
        .groupBy(*group_cols, "term")
        .agg(expr("count(1) AS df"), expr("count_if(nth = 0) AS n_opened"))
    )


def term_tallies(
    corpus: DataFrame, *group_cols: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``document_frequencies`` plus each term's occurrence count, ``n_tokens``.

    ``also`` lists extra aggregates over the corpus rows containing the term. Supports streaming.
    """
    return (
        _select_from_words(
            corpus, posexplode(term_counts("words")).alias("nth", "counted")
        )
        .groupBy(*group_cols, "counted.term")
        .agg(
            expr("count(1) AS df"),
            expr("sum(counted.tf) AS n_tokens"),
            expr("count_if(nth = 0) AS n_opened"),
            *also,
        )
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each file's latest ``put`` or ``delete``, by ``changed_at`` and then ``change_id``."""
    valid_changes = changes.where("action IN ('put', 'delete')")
    newest_first = [-unix_micros("changed_at"), bitwise_not("change_id")]
    return top_rows(valid_changes, ["file_name"], newest_first, 1, "_age").drop("_age")


def apply_file_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``changes``, returning ``file_name`` and ``content``."""
    latest = checkpoint(latest_changes(changes))
    changed_names = sized(latest.select("file_name")).join_side()
    unchanged = files.select("file_name", "content").join(
        changed_names, "file_name", "left_anti"
    )
    return unchanged.unionByName(
        latest.where("action = 'put'").select("file_name", "content")
    )


def _select_from_words(corpus: DataFrame, words_expr: Column) -> DataFrame:
    return split_into_words(corpus).select("*", words_expr).drop("words")


def _explode_entries(
    corpus: DataFrame, entries: Column, n_partitions: int | None
) -> DataFrame:
    documents = corpus.withColumn("_entries", entries).drop("text")
    documents = (
        documents.repartition(n_partitions, "doc_id") if n_partitions else documents
    )
    # Without coalesce, Spark infers a filter on the exploded column that inverts the texts again.
    return documents.selectExpr(
        "* EXCEPT (_entries)", "inline(coalesce(_entries, array()))"
    )
