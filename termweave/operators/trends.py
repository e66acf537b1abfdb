"""Detect trending search phrases and count their matches in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, unix_date

from termweave.functions.clauses import parse_query
from termweave.functions.times import utc_day
from termweave.functions.weights import round_for_comparison
from termweave.operators.index import Index
from termweave.operators.queries import Queries, logged_queries
from termweave.operators.query_log import with_match_counts
from termweave.scaling import checkpoint, lookup, sized, top_rows


def trending_phrases(
    index: Index, log: DataFrame, n_days: int, min_sessions: int, limit: int
) -> DataFrame:
    """Rank the top trending phrases per UTC ``day`` against the preceding ``n_days``.

    Counts sessions rather than queries, so a script repeating a query cannot create a trend.
    ``expected`` is the day's session count times the phrase's smoothed share of the lookback
    window. ``surge`` is the number of standard deviations by which ``n_sessions`` exceeds that.
    ``df`` is the document frequency of ``phrase``. Days with no searches in their lookback window
    are omitted.
    """
    searches = checkpoint(
        logged_queries(
            log.select("query_id", "session_id", "typed_at", "query")
        ).select(utc_day("typed_at").alias("day"), "session_id", "query")
    )
    session_count = expr("count(DISTINCT session_id) AS n_sessions")
    daily_totals = sized(
        searches.groupBy("day")
        .agg(session_count)
        .selectExpr("*", f"explode(sequence(0, {n_days})) AS later")
        .groupBy(expr("date_add(day, later) AS day"))
        .agg(
            expr("sum(n_sessions) FILTER (WHERE later = 0) AS all_now"),
            expr("sum(n_sessions) FILTER (WHERE later > 0) AS all_before"),
        )
        .dropna()
    )
    positive_phrases = (
        "filter(clauses, clause -> NOT clause.negated AND size(clause.terms) > 0).terms"
    )
    # Each phrase has one row per day here, which bounds the window partition size.
    lookback = (
        Window.partitionBy("phrase").orderBy(unix_date("day")).rangeBetween(-n_days, -1)
    )
    phrase_counts = checkpoint(
        searches.withColumn("clauses", parse_query("query"))
        .selectExpr("day", "session_id", f"explode({positive_phrases}) AS terms")
        .groupBy("day", expr("array_join(terms, ' ') AS phrase"))
        .agg(session_count)
        .withColumn("n_before", coalesce(F.sum("n_sessions").over(lookback), lit(0)))
        .where(f"n_sessions >= {min_sessions}")
    )
    trending = (
        lookup(phrase_counts, daily_totals, ["day"])
        .withColumn(
            "expected", expr("double(all_now) * (n_before + 1) / (all_before + 1)")
        )
        .withColumn("surge", expr("(n_sessions - expected) / sqrt(expected)"))
        .where(round_for_comparison("surge") > 0)
    )
    top_phrases = top_rows(
        trending, ["day"], [-round_for_comparison("surge"), "phrase"], limit
    )
    return with_match_counts(index, Queries.phrases(top_phrases, "phrase")).selectExpr(
        "day", "rank", "phrase", "n_sessions", "expected", "surge", "n_matches AS df"
    )
