"""Corpus history: document versions, postings with validity periods, and point-in-time search.

A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
Changes may be heavily skewed toward one file, so a document's versions are processed in a single
task only if they are small.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bitwise_not, col, expr, isnull, lit, row_number

from termweave.operators.bulk_history import counts_as_of
from termweave.operators.corpus import (
    BYTES_PER_POSTING,
    build_postings,
    select_documents,
)
from termweave.operators.index import TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries
from termweave.scaling import (
    checkpoint,
    lookup,
    number_rows,
    running_sums,
    sized,
    top_rows,
)
from termweave.scaling.settings import sort_partition_count, rows_per_task

_POSTING_EVENT_COLUMNS = ["term", "doc_id", "opens"]


def document_versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per document version: ``doc_id``, 0-based ``state``, ``text`` and period.

    State 0 is the text in ``files``. Changes with the same timestamp are deduplicated by keeping
    the highest ``change_id``.
    """
    valid_changes = select_documents(changes).where("action IN ('put', 'delete')")
    updates = checkpoint(
        top_rows(
            valid_changes, ["doc_id", "changed_at"], [bitwise_not("change_id")], 1
        ).selectExpr(
            "doc_id",
            "changed_at AS valid_from",
            "if(action = 'put', text, NULL) AS text",
        )
    )
    numbered = sized(
        number_rows(updates.drop("text"), ["doc_id"], ["valid_from"], "state")
    )
    end_times = numbered.frame.selectExpr(
        "doc_id", "state - 1 AS state", "valid_from AS valid_to"
    )
    initial_versions = select_documents(files).selectExpr(
        "doc_id", "text", "0L AS state"
    )
    return (
        updates.join(numbered.join_side(), ["doc_id", "valid_from"])
        .unionByName(initial_versions, allowMissingColumns=True)
        .join(numbered.narrowed(end_times).join_side(), ["doc_id", "state"], "left")
    )


def posting_history(versions: DataFrame) -> DataFrame:
    """Return one row per document, ``term`` and maximal period with unchanged ``positions``.

    ``version_no`` numbers these periods from 1.
    """
    spark = versions.sparkSession
    is_unchanged = "state = 0 AND valid_to IS NULL"
    states = sized(
        versions, n_changing=f"sum(if({is_unchanged}, 0, octet_length(text)))"
    )
    n_partitions = sort_partition_count(spark, states.n_bytes // BYTES_PER_POSTING)
    unchanged = build_postings(
        states.frame.where(is_unchanged).repartition(n_partitions, "doc_id")
    )
    changed = states.frame.where(f"NOT ({is_unchanged})")
    skewed_ids = sized(
        changed.groupBy("doc_id")
        .agg(expr(f"sum(octet_length(text)) / {BYTES_PER_POSTING} AS n_postings"))
        .where(f"n_postings > {rows_per_task(spark)}")
        .select("doc_id")
    )
    # Repartition the non-skewed texts by document, so their postings need no further shuffle.
    non_skewed = lookup(changed, skewed_ids, ["doc_id"], "left_anti")
    n_events = 2 * (states.totals["n_changing"] or 0) // BYTES_PER_POSTING
    row_num = (
        row_number()
        .over(Window.partitionBy(*_POSTING_EVENT_COLUMNS).orderBy("state"))
        .cast("long")
    )
    periods = _validity_periods(
        build_postings(
            non_skewed.repartition(sort_partition_count(spark, n_events), "doc_id")
        ),
        lambda events: events.withColumn("version_no", row_num),
    )
    if skewed_ids.n_rows:
        skewed_periods = _validity_periods(
            build_postings(lookup(changed, skewed_ids, ["doc_id"], "left_semi")),
            lambda events: number_rows(
                checkpoint(events), _POSTING_EVENT_COLUMNS, ["state"], "version_no"
            ),
        )
        periods = periods.union(skewed_periods)
    return periods.union(
        unchanged.selectExpr("*", "1L AS version_no").select(*periods.columns)
    )


def postings_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the postings of a ``posting_history`` valid at ``as_of``, ready for an ``Index``."""
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return history.where(has_started & not_expired).selectExpr(
        "term", "doc_id", "positions", "bigint(size(positions)) AS tf"
    )


def search_as_of(versions: DataFrame, queries: Queries) -> DataFrame:
    """Compute each request's ``n_matches`` against the corpus as of its ``typed_at``.

    ``n_missed`` counts the matches whose initial version did not match, and ``n_stale`` the
    documents that matched initially but no longer do. Each distinct query is matched once against
    all versions. Validity periods are converted to count deltas over time, and each request reads
    their running sums, which avoids joining requests to their matches.
    """
    counts = (counts_as_of if queries.are_many else _count_matches_small_batch)(
        versions, queries
    )
    return counts.selectExpr(
        "*", "n_matches - n_kept AS n_missed", "n_at_first - n_kept AS n_stale"
    ).drop("query_key", "n_kept", "n_at_first")


def _validity_periods(
    postings: DataFrame, add_version_no: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    # Each posting emits an open event at its version and a close event at the next. Events with the
    # same version and positions cancel out; the n-th remaining open pairs with the n-th close.
    events_sql = "stack(2, true, state, valid_from, false, state + 1, valid_to) AS (opens, state, at)"
    events = (
        postings.selectExpr("term", "doc_id", "positions", events_sql)
        .where("opens OR at IS NOT NULL")
        .groupBy("term", "doc_id", "state", "positions")
        .agg(expr("count(1) AS n"), expr("max(opens) AS opens"), expr("max(at) AS at"))
        .where("n = 1")
    )
    return (
        add_version_no(events)
        .groupBy("term", "doc_id", "version_no", "positions")
        .agg(
            expr("max(if(opens, at, NULL)) AS valid_from"),
            expr("max(if(opens, NULL, at)) AS valid_to"),
        )
    )


def _count_matches_small_batch(versions: DataFrame, queries: Queries) -> DataFrame:
    corpus = versions.selectExpr(
        "struct(doc_id AS name, valid_from, valid_to) AS doc_id", "text"
    )
    # Matches in unchanged documents only need an aggregate count.
    matches = sized(
        Matcher(TextIndex(corpus), queries)
        .matches()
        .selectExpr("query_key", "doc_id.*")
        .withColumn(
            "name", expr("if(coalesce(valid_from, valid_to) IS NULL, NULL, name)")
        )
        .groupBy("query_key", "name", "valid_from", "valid_to")
        .count()
    )
    initial = matches.frame.where("valid_from IS NULL AND name IS NOT NULL")
    flagged = matches.narrowed(
        initial.selectExpr("query_key", "name", "true AS matched_at_first")
    )
    deltas = (
        lookup(matches.frame, flagged, ["query_key", "name"], "left")
        .selectExpr(
            "*", "stack(2, valid_from, count, valid_to, -count) AS (typed_at, step)"
        )
        .where("step > 0 OR typed_at IS NOT NULL")
        .groupBy("query_key", "typed_at")
        .agg(
            expr("sum(step) AS n_matches"),
            expr("sum(if(valid_from IS NULL OR matched_at_first, step, 0)) AS n_kept"),
            expr("sum(if(typed_at IS NULL, step, 0)) AS n_at_first"),
        )
    )
    timeline = deltas.withColumn("is_request", lit(False)).unionByName(
        queries.requests.withColumn("is_request", lit(True)), allowMissingColumns=True
    )
    count_cols = ["n_matches", "n_kept", "n_at_first"]
    return (
        running_sums(
            checkpoint(timeline), ["query_key"], ["typed_at", "is_request"], count_cols
        )
        .where("is_request")
        .drop("is_request")
    )
