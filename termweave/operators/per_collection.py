"""Search multiple collections in one run, using per-collection statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from termweave.functions import weights as W
from termweave.operators.corpus import document_frequencies
from termweave.operators.index import TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries
from termweave.operators.ranking import rank_documents
from termweave.scaling import (
    Sized,
    checkpoint,
    join_by_frequency,
    lookup,
    side_by_side,
    sized,
)


def search_collections(
    corpus: DataFrame, collection_col: str, queries: Queries, limit: int | None = None
) -> DataFrame:
    """Like ``search``, but treat each value of ``collection_col`` (non-null) as a separate corpus.

    Matching is independent of the collection, so it runs once. Only the statistics, and therefore
    the scores and ranks, are computed per collection. No step is keyed by collection alone, so a
    collection that contains most of the documents does not cause skew.
    """
    doc_freqs = checkpoint(document_frequencies(corpus, collection_col))
    global_freqs = doc_freqs.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("df", "n_opened"))
    )
    index = TextIndex(corpus, global_freqs)
    (terms, lengths), matched_terms = side_by_side(
        index.spark,
        lambda: _collection_statistics(index.counts, doc_freqs, collection_col),
        lambda: _matched_term_counts(Matcher(index, queries)),
    )
    query_weight = col("query_log_tf") * col("idf")
    doc_weight = W.log_tf("tf") * col("idf")
    norm_product = sqrt(F.sum(query_weight * query_weight)) * col("doc_length")
    scores = (
        join_by_frequency(
            lookup(matched_terms, lengths, ["doc_id"]),
            terms,
            [collection_col, "term"],
            "df",
        )
        .groupBy(collection_col, "query_key", "doc_id", "doc_length")
        .agg(
            W.safe_divide(F.sum(query_weight * doc_weight), norm_product).alias("score")
        )
        .drop("doc_length")
    )
    return queries.for_requests(
        rank_documents(scores, [collection_col, "query_key"], limit)
    )


def _collection_statistics(
    counts: DataFrame, doc_freqs: DataFrame, collection_col: str
) -> tuple[Sized, Sized]:
    """Compute each term's ``df`` and ``idf`` per collection, and each document's ``doc_length``."""
    sizes = sized(
        doc_freqs.groupBy(collection_col).agg(expr("sum(n_opened) AS n_documents"))
    )
    idf = W.idf("df", col("n_documents")).alias("idf")
    terms = sized(
        lookup(doc_freqs, sizes, [collection_col]).select(
            collection_col, "term", "df", idf
        )
    )
    tf_idf = W.log_tf("tf") * col("idf")
    lengths = sized(
        join_by_frequency(counts, terms, [collection_col, "term"], "df")
        .groupBy(collection_col, "doc_id")
        .agg(sqrt(F.sum(tf_idf * tf_idf)).alias("doc_length"))
    )
    return terms, lengths


def _matched_term_counts(matcher: Matcher) -> DataFrame:
    """Return one row per match and query term, with its query and document term frequencies."""
    counts = "struct(t.term, t.log_tf AS query_log_tf, size(positions[t.term]) AS tf)"
    per_term = f"inline(transform(vector, t -> {counts}))"
    return checkpoint(matcher.matches().selectExpr("query_key", "doc_id", per_term))
