"""Sessionize each user's queries into visits, separated by an inactivity gap.

A visit has ``user_id``, ``started_at``, ``ended_at``, ``n_queries`` and ``n_unanswered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_MICROS_PER_MINUTE = 60_000_000


def partial_visits(searches: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate searches into partial visits per user and ``gap_minutes`` time bucket.

    ``searches`` must have ``is_answered``. No gap within a bucket can end a visit, so this is
    lossless and limits even the most active user to one row per bucket.
    """
    single_query_visits = searches.selectExpr(
        "user_id",
        "typed_at AS started_at",
        "typed_at AS ended_at",
        "1L AS n_queries",
        "bigint(NOT is_answered) AS n_unanswered",
    )
    return _aggregate_visits(
        single_query_visits,
        expr(f"floor(unix_seconds(started_at) / {60 * gap_minutes})"),
    )


def merge_visits(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a user's partial or full visits that overlap or are at most ``gap_minutes`` apart."""
    window_spec = "PARTITION BY user_id ORDER BY started_at, ended_at"
    last_active = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    idle_micros = f"unix_micros(started_at) - unix_micros({last_active})"
    numbered = visits.selectExpr(
        "*", f"{idle_micros} > {gap_minutes * _MICROS_PER_MINUTE} AS after_pause"
    ).selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS visit_no")
    return _aggregate_visits(numbered, col("visit_no"))


def _aggregate_visits(visits: DataFrame, group_key: Column) -> DataFrame:
    return (
        visits.groupBy("user_id", group_key.alias("_together"))
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(n_queries) AS n_queries"),
            expr("sum(n_unanswered) AS n_unanswered"),
        )
        .drop("_together")
    )
