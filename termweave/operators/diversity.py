"""Diversify the first page of search results with maximal marginal relevance (MMR).

A match's redundancy never decreases, so its last computed MMR score is an upper bound on later
ones. Each query therefore selects from a pool of the candidates with the highest bounds, as long as
the selection beats every bound outside the pool. After that, redundancy is recomputed only for the
outside candidates whose bound is still competitive, and a new pool is built. Every pool yields at
least one selection, and most yield a full page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, when

from termweave.functions.weights import COMPARISON_DECIMALS, round_for_comparison
from termweave.operators.index import Index
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries
from termweave.operators.ranking import ranked_matches
from termweave.operators.similarity import document_vectors
from termweave.scaling import Sized, checkpoint, lookup, sized, top_rows
from termweave.scaling.scratch import checkpoint_by
from termweave.scaling.settings import task_count
from termweave.scaling.shipping import ship_package

POOL_SIZE = 256
_MATCH_COLUMNS = ("query_key", "doc_id", "rank", "score", "redundancy", "place")


@dataclass(frozen=True)
class _MmrRule:
    n_picks: int
    score_weight: float
    redundancy_weight: float
    pool_size: int

    def merit(self, score: Column | np.ndarray, redundancy: Column | np.ndarray):
        return self.score_weight * score - self.redundancy_weight * redundancy

    @property
    def bound(self) -> Column:
        return round_for_comparison(self.merit(col("score"), col("redundancy")))


def diversify(
    index: Index,
    queries: Queries,
    n_picks: int,
    score_weight: float,
    redundancy_weight: float,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Select from all matches by maximal marginal relevance (Carbonell and Goldstein, 1998).

    Each request gets up to ``n_picks`` rows of ``place``, ``doc_id``, ``rank``, ``score`` and
    ``redundancy``, the maximum cosine similarity to a previously selected document. ``pool_size``
    limits how many candidate vectors a task holds at a time and does not affect the result.
    """
    if redundancy_weight < 0 or pool_size < 1:
        raise ValueError(
            "redundancy_weight must not be negative, and pool_size must be positive"
        )
    rule = _MmrRule(n_picks, score_weight, redundancy_weight, pool_size)
    ranking = ranked_matches(Matcher(index, queries))
    matches = sized(
        ranking.selectExpr(*_MATCH_COLUMNS[:4], "0D AS redundancy", "0L AS place")
    )
    vectors = checkpoint_by(
        document_vectors(index.weights, matches).selectExpr(
            "doc_id", "map_keys(vector) AS terms", "map_values(vector) AS weights"
        ),
        "doc_id",
        n_parts=index.n_parts,
    )
    pages = []
    while True:
        unselected, selected = (
            matches.frame.where(cond) for cond in ("place = 0", "place > 0")
        )
        top = top_rows(
            unselected, ["query_key"], [-rule.bound, "rank"], pool_size, "standing"
        )
        pools = top.drop("standing").unionByName(selected).withColumn("part", lit(0))
        pools = sized(
            _compare(pools, vectors, rule, may_pick=True), n_open="count_if(is_open)"
        )
        pages.append(
            pools.frame.where("place > 0 AND NOT is_open").select(*_MATCH_COLUMNS)
        )
        if not pools.totals["n_open"]:
            return queries.for_requests(reduce(DataFrame.union, pages))
        matches = sized(
            _refresh_candidates(unselected, pools.where("is_open"), vectors, rule)
        )


def _refresh_candidates(
    unselected: DataFrame, pools: Sized, vectors: DataFrame, rule: _MmrRule
) -> DataFrame:
    """Return unfinished queries' matches, updating redundancy for any that may be selected next."""
    threshold = coalesce(F.max(when(col("place") == 0, rule.bound)), lit(float("-inf")))
    thresholds = sized(
        pools.frame.groupBy("query_key").agg(
            threshold.alias("bar"), collect_list("rank").alias("pooled")
        )
    )
    unpooled = lookup(unselected, thresholds, ["query_key"]).where(
        "NOT array_contains(pooled, rank)"
    )
    meets_threshold = rule.bound >= col("bar")
    candidates = unpooled.where(meets_threshold).select(*_MATCH_COLUMNS)
    selected = pools.narrowed(pools.frame.where("place > 0").select(*_MATCH_COLUMNS))
    updated = _update_redundancy(candidates, selected, vectors, rule).where("place = 0")
    dfs = pools.frame, updated, unpooled.where(~meets_threshold)
    combined = reduce(DataFrame.union, (df.select(*_MATCH_COLUMNS) for df in dfs))
    return combined.repartition("query_key", "rank")


def _update_redundancy(
    candidates: DataFrame, selected: Sized, vectors: DataFrame, rule: _MmrRule
) -> DataFrame:
    """Recompute the candidates' redundancy, broadcasting the selected vectors if small enough."""
    selected_vectors = sized(_with_vectors(selected, vectors))
    if not selected_vectors.is_small:
        chunked = candidates.selectExpr("*", f"rank DIV {rule.pool_size} AS part")
        replicated = lookup(
            chunked.select("query_key", "part").distinct(), selected, ["query_key"]
        )
        return _compare(chunked.unionByName(replicated), vectors, rule, may_pick=False)
    selected_bc = candidates.sparkSession.sparkContext.broadcast(
        selected_vectors.frame.toArrow()
    )

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_mask = pc.is_in(selected_bc.value["query_key"], batch["query_key"])
            tables = [
                pa.table(batch),
                selected_bc.value.filter(query_mask).cast(batch.schema),
            ]
            rows = pa.concat_tables(tables).sort_by("query_key")
            ends = pc.run_end_encode(
                rows["query_key"].combine_chunks()
            ).run_ends.to_pylist()
            for start, stop in zip([0, *ends], ends):
                yield from _advance_selection(
                    rows[start:stop], rule, may_pick=False
                ).to_batches()

    schema = candidates.selectExpr("*", "true AS is_open").schema.toNullable()
    return _with_vectors(sized(candidates), vectors).mapInArrow(update_batches, schema)


def _with_vectors(matches: Sized, vectors: DataFrame) -> DataFrame:
    """Add ``terms`` and ``weights``. The vectors are partitioned by document and not shuffled."""
    joined = vectors.join(matches.join_side(), "doc_id")
    return joined.select(*matches.frame.columns, "terms", "weights")


def _compare(
    matches: DataFrame, vectors: DataFrame, rule: _MmrRule, may_pick: bool
) -> DataFrame:
    """Update redundancy against the selected matches in each ``query_key`` and ``part`` group."""
    ship_package(matches.sparkSession)
    schema = matches.selectExpr(*_MATCH_COLUMNS, "true AS is_open").schema.toNullable()
    return (
        _with_vectors(sized(matches), vectors)
        .repartition(task_count(matches.sparkSession), "query_key", "part")
        .groupBy("query_key", "part")
        .applyInArrow(lambda group: _advance_selection(group, rule, may_pick), schema)
    )


def _advance_selection(group: pa.Table, rule: _MmrRule, may_pick: bool) -> pa.Table:
    rank, score, redundancy, place = (
        group[name].to_numpy().copy() for name in _MATCH_COLUMNS[2:]
    )
    terms = group["terms"].combine_chunks()
    row_ids = pc.list_parent_indices(terms).to_numpy()
    encoded = terms.flatten().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    weights = pc.list_flatten(group["weights"]).to_numpy()

    def get_sort_keys() -> list[tuple[float, int, int]]:
        unselected = np.flatnonzero(place == 0)
        mmr = np.rint(
            rule.merit(score[unselected], redundancy[unselected])
            * 10.0**COMPARISON_DECIMALS
        )
        return list(
            zip((-mmr).tolist(), rank[unselected].tolist(), unselected.tolist())
        )

    def update_redundancy_against(selected_row: int) -> None:
        dense = np.zeros(len(encoded.dictionary))
        dense[term_ids[row_ids == selected_row]] = weights[row_ids == selected_row]
        similarities = np.bincount(row_ids, weights * dense[term_ids], len(group))
        np.maximum(redundancy, similarities, out=redundancy, where=place == 0)

    # Every match outside a full pool sorts after the pool's lowest-ranked candidate.
    cutoff_key = (
        max(get_sort_keys()) if np.count_nonzero(place == 0) == rule.pool_size else None
    )
    for selected_row in np.flatnonzero(place):
        update_redundancy_against(selected_row)
    while may_pick and place.max() < rule.n_picks and not place.all():
        best_key = min(get_sort_keys())
        if cutoff_key and best_key > cutoff_key:
            break
        place[best_key[-1]] = place.max() + 1
        update_redundancy_against(best_key[-1])
    is_open = np.full(len(group), cutoff_key is not None and place.max() < rule.n_picks)
    columns = [*group.select(_MATCH_COLUMNS[:4]).columns, redundancy, place, is_open]
    return pa.table(columns, names=[*_MATCH_COLUMNS, "is_open"])
