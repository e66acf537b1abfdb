"""Streaming jobs that process new files and file change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from termweave.functions.names import is_document
from termweave.functions.weights import idf
from termweave.operators.corpus import select_documents, term_tallies
from termweave.operators.index import TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries
from termweave.scaling import lookup, sized
from termweave.sources.store import Store
from termweave.sources.stored_index import merge_changes
from termweave.streaming.sink import Trigger, stream_into_store


def maintain_index(
    changes: DataFrame, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Merge incoming file changes into the index saved at ``path``; read it with ``open_index``."""
    Store.open(changes.sparkSession, path)
    return stream_into_store(changes, path, merge_changes, trigger)


def count_terms(files: DataFrame, path: str, trigger: Trigger = None) -> StreamingQuery:
    """Update each term's document frequency, token count and first-seen time as files arrive."""
    first_seen = expr("min(modified_at) AS first_seen")
    term_counts = term_tallies(select_documents(files), also=[first_seen])

    def upsert_counts(store: Store, batch_df: DataFrame) -> None:
        store.add("term_tallies", batch_df, replacing=batch_df.select("term"))

    return stream_into_store(term_counts, path, upsert_counts, trigger)


def read_term_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read ``count_terms`` results as ``term``, ``df``, ``n_tokens``, ``idf`` and ``first_seen``.

    Each new document changes every term's IDF, so it is computed on read rather than stored.
    """
    term_counts = Store.open(spark, path).read("term_tallies")
    n_documents = term_counts.agg(F.sum("n_opened")).scalar()
    return term_counts.select(
        "term", "df", "n_tokens", idf("df", n_documents).alias("idf"), "first_seen"
    )


def raise_alerts(
    changes: DataFrame, queries: Queries, path: str, trigger: Trigger = None
) -> StreamingQuery:
    """Write one alert per incoming document ``put`` and matching saved query (``saved_id``)."""

    def append_alerts(store: Store, batch_df: DataFrame) -> None:
        index = TextIndex(batch_df.selectExpr("change_id AS doc_id", "content AS text"))
        matches = (
            Matcher(index, queries)
            .matches()
            .selectExpr("query_key", "doc_id AS change_id")
        )
        alerts = lookup(batch_df, sized(queries.for_requests(matches)), ["change_id"])
        store.add(
            "alerts", alerts.select("change_id", "saved_id", "file_name", "changed_at")
        )

    puts = changes.where(expr("action = 'put'") & is_document("file_name"))
    return stream_into_store(
        puts.dropDuplicates(["change_id"]), path, append_alerts, trigger
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read all alerts as ``change_id``, ``saved_id``, ``file_name`` and ``changed_at``."""
    return Store.open(spark, path).read("alerts")
