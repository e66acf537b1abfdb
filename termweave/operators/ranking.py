"""Score and rank the matches of Boolean phrase queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, min_by, size, struct, transform
from pyspark.sql.types import StringType

from termweave.functions import weights as W
from termweave.functions.names import natural_sort_key
from termweave.operators.bulk import best_matches, match_products
from termweave.operators.index import Index, TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries, weigh_queries
from termweave.scaling import (
    checkpoint,
    lookup,
    number_rows,
    side_by_side,
    sized,
    top_rows,
)


def search(index: Index, queries: Queries, limit: int | None = None) -> DataFrame:
    """Return each request with the ``doc_id``, cosine ``score`` and ``rank`` of its matches.

    If ``limit`` is set, keep only the top ``limit`` matches per request.
    """
    return queries.for_requests(ranked_matches(Matcher(index, queries), limit))


def search_one(index: Index, query: str, limit: int | None = None) -> DataFrame:
    """Return the ``doc_id``, cosine ``score`` and ``rank`` of a single query's matches."""
    return search(index, Queries.single(index.spark, query), limit).drop("query")


def search_bm25(
    index: Index,
    queries: Queries,
    k1: float = 1.2,
    b: float = 0.75,
    limit: int | None = None,
) -> DataFrame:
    """Like ``search``, but score the matches with BM25."""
    scores = bm25_inputs(Matcher(index, queries)).select(
        "query_key", "doc_id", bm25_score(k1, b).alias("score")
    )
    return queries.for_requests(rank_documents(scores, limit=limit))


def ranked_matches(
    matcher: Matcher, limit: int | None = None, *extra_cols: Column
) -> DataFrame:
    """Return ``cosine_scores`` with a ``rank``. With a ``limit``, tasks keep only their top k."""
    if limit is not None and not extra_cols and matcher.queries.are_many:
        return bulk_ranked_matches(matcher.index, matcher.queries, limit).drop(
            "n_matches"
        )
    scores = cosine_scores(matcher, *extra_cols, read_once=limit is not None)
    return rank_documents(scores.drop("doc_length"), limit=limit)


def bulk_ranked_matches(index: Index, queries: Queries, limit: int) -> DataFrame:
    """Return the ``ranked_matches`` of a large batch, each with its query's ``n_matches``."""
    weighted_queries = weigh_queries(index, queries)
    order = natural_order(index.documents.frame)
    return best_matches(index, weighted_queries, limit, order)


def cosine_scores(
    matcher: Matcher, *extra_cols: Column, read_once: bool = False
) -> DataFrame:
    """Return ``query_key``, ``doc_id``, ``doc_length`` and cosine ``score`` for every match.

    ``extra_cols`` are additional columns computed from the matcher's rows. The number of matches
    scales with queries times documents. Set ``read_once`` if the result is reduced in a single
    pass; matches are then materialized only if they cannot outnumber the documents.
    """
    dot_product = _sum_over_vector(
        lambda t: t["weight"] * t["idf"] * W.log_tf(size(col("positions")[t["term"]]))
    ).alias("score")
    index = matcher.index
    # Selective queries need lengths only for matched documents; broad ones need them all anyway.
    if matcher.weighed.totals["n_candidates"] < index.n_documents:
        matches = sized(
            matcher.matches().select("query_key", "doc_id", dot_product, *extra_cols)
        )
        documents = index.documents_for(matches)
        lengths = documents.narrowed(documents.frame.select("doc_id", "doc_length"))
        raw_scores = lookup(matches.frame, lengths, ["doc_id"])
        raw_scores = raw_scores.select(*matches.frame.columns, "doc_length")
    else:
        if isinstance(index, TextIndex) and not extra_cols and not read_once:
            raw_scores = _match_encoded_texts(index, matcher.weighed.frame)
        else:
            match_rows = matcher.matches(matcher.candidates(with_lengths=True))
            raw_scores = match_rows.select(
                "query_key", "doc_id", dot_product, *extra_cols, "doc_length"
            )
        raw_scores = raw_scores if read_once else checkpoint(raw_scores)
    return raw_scores.withColumn("score", W.safe_divide("score", "doc_length"))


def bm25_inputs(matcher: Matcher) -> DataFrame:
    """Return every match with the columns ``bm25_score`` needs, independent of ``k1`` and ``b``."""
    index = matcher.index
    vector = transform(
        "vector",
        lambda t: struct(
            (t["tf"] * W.bm25_idf(t["df"], index.n_documents)).alias("weight"),
            size(col("positions")[t["term"]]).alias("tf"),
        ),
    )
    match_rows = matcher.matches().select("query_key", "doc_id", vector.alias("vector"))
    matches, sizes = side_by_side(
        index.spark, lambda: checkpoint(match_rows), lambda: index.sizes
    )
    relative_size = col("n_tokens") / sizes.totals["mean_tokens"]
    return lookup(matches, sizes, ["doc_id"]).withColumn("relative_size", relative_size)


def bm25_score(k1: Column | float, b: Column | float) -> Column:
    """Compute the BM25 score for a row of ``bm25_inputs``."""
    relative_size = col("relative_size")
    return _sum_over_vector(
        lambda t: t["weight"] * W.bm25_tf(t["tf"], relative_size, k1, b)
    )


def rank_documents(
    scores: DataFrame,
    group_cols: Sequence[str] = ("query_key",),
    limit: int | None = None,
    score_col: str = "score",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, by descending score and then natural order."""
    order = [-W.round_for_comparison(score_col), *natural_order(scores, id_col)]
    if limit is None:
        return number_rows(scores, group_cols, order, "rank")
    return top_rows(scores, group_cols, order, limit)


def best_document(scores: DataFrame) -> Column:
    """Return an aggregate that selects a group's top-ranked ``struct<doc_id, score>``."""
    order = struct(-W.round_for_comparison("score"), *natural_order(scores))
    return min_by(struct("doc_id", "score"), order)


def natural_order(documents: DataFrame, id_col: str = "doc_id") -> list[Column]:
    """Return document sort keys: natural order for string ids, plain order for numeric ids."""
    if isinstance(documents.schema[id_col].dataType, StringType):
        return [natural_sort_key(id_col), col(id_col)]
    return [col(id_col)]


def _match_encoded_texts(index: TextIndex, weighted_queries: DataFrame) -> DataFrame:
    """Compute ``match_products`` over the index's tokenized texts and add ``doc_length``."""
    lengths = index.documents.narrowed(
        index.documents.frame.select("doc_id", "doc_length")
    )
    matches = match_products(index.coded, weighted_queries).join(
        lengths.join_side(), "doc_id"
    )
    return matches.select("query_key", "doc_id", "score", "doc_length")


def _sum_over_vector(score_term: Callable[[Column], Column]) -> Column:
    return aggregate("vector", lit(0.0), lambda acc, term: acc + score_term(term))
