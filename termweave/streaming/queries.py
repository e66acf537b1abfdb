"""Streaming jobs over the search query log, which may contain duplicate and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr
from pyspark.sql.streaming import StreamingQuery

from termweave.functions.clauses import positive_terms, parse_query
from termweave.functions.times import utc_hour
from termweave.operators.index import Index
from termweave.operators.queries import Queries, logged_queries
from termweave.operators.ranking import search
from termweave.operators.visits import merge_visits, partial_visits
from termweave.scaling import checkpoint, sized
from termweave.sources.store import Store
from termweave.streaming.sink import Trigger, stream_into_store


def answer_queries(
    log: DataFrame,
    index: Index,
    path: str,
    limit: int | None = 10,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Search ``index`` once for each incoming query and store the results."""

    def search_batch(store: Store, batch_df: DataFrame) -> None:
        results = search(index, Queries.parse(batch_df), limit)
        store.add("answers", results.select("query_id", "rank", "doc_id", "score"))

    return stream_into_store(
        logged_queries(log.select("query_id", "query")), path, search_batch, trigger
    )


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read ``answer_queries`` results as ``query_id``, ``rank``, ``doc_id`` and ``score``."""
    return Store.open(spark, path).read("answers")


def count_hourly_terms(
    log: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Count the queries that search for each term, per UTC hour of event time (``typed_at``)."""
    query_terms = array_distinct(positive_terms(parse_query("query")))
    counts = (
        logged_queries(log.select("query_id", "typed_at", "query"))
        .select(
            utc_hour("typed_at").alias("hour_start"), explode(query_terms).alias("term")
        )
        .groupBy("hour_start", "term")
        .agg(expr("count(1) AS n_queries"))
    )

    def upsert_counts(store: Store, batch_df: DataFrame) -> None:
        store.add(
            "hourly_terms", batch_df, replacing=batch_df.select("hour_start", "term")
        )

    return stream_into_store(counts, path, upsert_counts, trigger)


def read_hourly_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read ``count_hourly_terms`` results as ``hour_start``, ``term`` and ``n_queries``."""
    return Store.open(spark, path).read("hourly_terms")


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the visits written by ``track_visits``; see ``termweave.operators.visits``."""
    return Store.open(spark, path).read("visits")


def _find_nearby_visits(
    visits: DataFrame, new_visits: DataFrame, gap_minutes: int
) -> DataFrame:
    gap = f"INTERVAL {gap_minutes} MINUTES"
    time_bounds = sized(
        new_visits.groupBy("user_id").agg(
            expr(f"min(started_at) - {gap} AS reach_from"),
            expr(f"max(ended_at) + {gap} AS reach_to"),
        )
    )
    return checkpoint(
        visits.join(time_bounds.join_side(), "user_id")
        .where("ended_at >= reach_from AND started_at <= reach_to")
        .select(*visits.columns)
    )
