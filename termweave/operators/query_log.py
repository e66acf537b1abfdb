"""Query log analytics for searches, sessions and documents.

A log has ``query_id``, ``session_id``, ``typed_at`` and ``query``, and may contain duplicate rows.
A scripted session can account for much of the log, so sessions are never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from termweave.functions.clauses import is_exit_command, format_query
from termweave.functions.positions import has_all_phrases, is_excluded
from termweave.operators.index import Index
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries, logged_queries
from termweave.operators.ranking import (
    best_document,
    bulk_ranked_matches,
    cosine_scores,
    ranked_matches,
)
from termweave.scaling import checkpoint, lookup, number_rows, sized

_LOG_ORDER = ["typed_at", "query_id"]


def replay_sessions(index: Index, log: DataFrame) -> DataFrame:
    """Return each log entry before its session's first ``exit``, with its ``turn`` and results.

    The results are ``n_matches``, plus ``best_doc_id`` and ``best_score`` (null if none match).
    """
    entries = checkpoint(log.select("session_id", *_LOG_ORDER, "query").distinct())
    sort_key = struct(*_LOG_ORDER)
    exits = sized(
        entries.where(is_exit_command("query"))
        .groupBy("session_id")
        .agg(F.min(sort_key).alias("exit"))
    )
    before_exit = lookup(entries, exits, ["session_id"], "left").where(
        isnull("exit") | (sort_key < col("exit"))
    )
    queries = Queries.parse(
        number_rows(before_exit.drop("exit"), ["session_id"], _LOG_ORDER, "turn")
    )
    if queries.are_many:
        results = bulk_ranked_matches(index, queries, 1).selectExpr(
            "query_key", "n_matches", "struct(doc_id, score) AS best"
        )
    else:
        scores = cosine_scores(Matcher(index, queries), read_once=True)
        results = scores.groupBy("query_key").agg(
            expr("count(1) AS n_matches"), best_document(scores).alias("best")
        )
    return queries.for_requests(results, keep_unanswered=True).selectExpr(
        "query_id",
        "session_id",
        "turn",
        "coalesce(n_matches, 0) AS n_matches",
        "best.doc_id AS best_doc_id",
        "best.score AS best_score",
    )


def document_exposure(index: Index, queries: Queries, page_size: int) -> DataFrame:
    """Return first-page impression counts and the best rank for every indexed document."""
    first_pages = ranked_matches(Matcher(index, queries), page_size)
    request_counts = sized(
        queries.requests.groupBy("query_key").agg(expr("count(1) AS n_requests"))
    )
    impressions = (
        first_pages.join(request_counts.join_side(), "query_key")
        .groupBy("doc_id")
        .agg(
            expr("sum(n_requests) AS n_shown"),
            expr("sum(if(rank = 1, n_requests, 0)) AS n_first"),
            expr("min(rank) AS best_rank"),
        )
    )
    doc_ids = index.doc_ids.frame
    return doc_ids.join(impressions.hint("merge"), "doc_id", "left").fillna(
        0, ["n_shown", "n_first"]
    )


def _funnel_counts(matcher: Matcher) -> DataFrame:
    """Count ``n_adjacent`` and ``n_matches`` for each query whose terms co-occur in a document."""
    return (
        matcher.with_all_terms()
        .select("query_key", when(has_all_phrases(), is_excluded()).alias("excluded"))
        .groupBy("query_key")
        .agg(
            expr("count(excluded) AS n_adjacent"),
            expr("count_if(NOT excluded) AS n_matches"),
        )
    )
