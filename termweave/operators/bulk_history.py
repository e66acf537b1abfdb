"""Point-in-time search for large query batches, using running sums of match deltas per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termweave.functions.text import terms
from termweave.operators.bulk import as_steps
from termweave.operators.queries import Queries
from termweave.operators.shards import QueryBlock, Shard, flat
from termweave.scaling import checkpoint, lookup, sized
from termweave.scaling.packs import pack_rows, cross_reduce_packs
from termweave.scaling.settings import rows_per_task

States = tuple[Shard, np.ndarray, np.ndarray]

# Sentinel in epoch microseconds, beyond any real timestamp.
_MAX_TIMESTAMP = 2**63 - 1
_COUNT_COLUMNS = ["n_matches", "n_kept", "n_at_first"]


def counts_as_of(versions: DataFrame, queries: Queries) -> DataFrame:
    """Count the documents that match each request.

    ``n_matches`` counts matches as of ``typed_at``, ``n_at_first`` counts matches in the initial
    corpus, and ``n_kept`` counts documents that match in both.
    """
    requests = queries.requests.selectExpr(
        "*", f"nvl(unix_micros(typed_at), -{_MAX_TIMESTAMP}L) AS _at"
    )
    timestamped = _query_timestamps(requests).join(
        queries.distinct.hint("merge"), "query_key"
    )
    query_steps = as_steps(timestamped, "query_key", "instants")
    packs = pack_rows(_with_first_state_terms(versions), _as_states)
    schema = ", ".join(
        ["query_key binary, _at bigint", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    counts = sized(
        cross_reduce_packs(query_steps, QueryBlock, packs, _count_block_matches, schema)
        .groupBy("query_key", "_at")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return (
        lookup(requests, counts, ["query_key", "_at"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .drop("_at")
    )


def _query_timestamps(requests: DataFrame) -> DataFrame:
    """Collect each query's sorted request times as ``instants``, splitting hot keys across rows."""
    request_times = checkpoint(requests.select("query_key", "_at").distinct())
    n_parts = expr(
        f"ceil(count(1) / {rows_per_task(requests.sparkSession)}) AS n_parts"
    )
    hot_keys = sized(
        request_times.groupBy("query_key").agg(n_parts).where("n_parts > 1")
    )
    return (
        lookup(request_times, hot_keys, ["query_key"], "left")
        .groupBy("query_key", expr("pmod(xxhash64(_at), n_parts) AS part"))
        .agg(expr("sort_array(collect_list(_at)) AS instants"))
    )


def _with_first_state_terms(versions: DataFrame) -> DataFrame:
    """Return each version's ``terms`` and validity interval.

    Later versions also get ``first_terms``, the terms of their document's initial version.
    """
    initial_versions = versions.where("valid_from IS NULL")
    superseded = initial_versions.where("valid_to IS NOT NULL").selectExpr(
        "doc_id", "text AS first_text"
    )
    later_versions = checkpoint(
        versions.where("valid_from IS NOT NULL AND text IS NOT NULL")
    )
    joined = lookup(
        later_versions, sized(superseded.dropDuplicates(["doc_id"])), ["doc_id"], "left"
    )
    return initial_versions.unionByName(joined, allowMissingColumns=True).select(
        terms("text").alias("terms"),
        terms("first_text").alias("first_terms"),
        expr(f"nvl(unix_micros(valid_from), -{_MAX_TIMESTAMP}L) AS since"),
        expr(f"nvl(unix_micros(valid_to), {_MAX_TIMESTAMP}L) AS until"),
    )


def _as_states(table: pa.Table) -> States:
    """Return a shard of versions followed by their initial versions, plus the validity bounds."""
    all_terms = pa.chunked_array(table["terms"].chunks + table["first_terms"].chunks)
    return (
        Shard(pa.table({"terms": all_terms})),
        table["since"].to_numpy(),
        table["until"].to_numpy(),
    )


def _count_block_matches(block: QueryBlock, packs: Iterator[States]) -> pa.Table:
    timestamps, _, n_timestamps = flat(block.table["instants"])
    query_idx = np.repeat(np.arange(len(n_timestamps)), n_timestamps)
    unique_times, time_idx = np.unique(timestamps.to_numpy(), return_inverse=True)
    timeline = query_idx << 32 | time_idx
    deltas = np.zeros((2, len(timestamps) + 1), np.int64)
    n_initial, n_unchanged = np.zeros((2, len(n_timestamps)), np.int64)
    for shard, valid_from, valid_to in packs:
        starts = np.searchsorted(unique_times, valid_from)
        ends = np.searchsorted(unique_times, valid_to)
        for query, doc in block.matches(shard):
            match_keys = query << 32 | doc
            is_version = doc < len(valid_from)
            query, doc = query[is_version], doc[is_version]
            is_initial = valid_from[doc] == -_MAX_TIMESTAMP
            is_unchanged = is_initial & (valid_to[doc] == _MAX_TIMESTAMP)
            np.add.at(n_initial, query[is_initial], 1)
            np.add.at(n_unchanged, query[is_unchanged], 1)
            query = query[~is_unchanged] << 32
            doc = doc[~is_unchanged]
            initial_keys = query | doc + len(valid_from)
            found_keys = match_keys.take(
                np.searchsorted(match_keys, initial_keys), mode="clip"
            )
            matched_initially = is_initial[~is_unchanged] | (found_keys == initial_keys)
            for bounds, delta in ((starts, 1), (ends, -1)):
                positions = np.searchsorted(timeline, query | bounds[doc])
                np.add.at(deltas[0], positions, delta)
                np.add.at(deltas[1], positions[matched_initially], delta)
    counts = [
        *(deltas.cumsum(axis=1)[:, :-1] + n_unchanged[query_idx]),
        n_initial[query_idx],
    ]
    keys = {"query_key": block.table["query_key"].take(query_idx), "_at": timestamps}
    return pa.table(keys | dict(zip(_COUNT_COLUMNS, counts))).filter(sum(counts) > 0)
