"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Each vector shard is stored as one sorted list per dimension. A query scans each list from the end
that contributes most to its score. A vector's unseen components lie between each list's current
and last values, which gives lower and upper bounds on its score. Each scanned range tightens the
bounds, and vectors that can no longer reach the top k are pruned. The scan stops when exactly k
candidates remain, and exact scores are computed only for those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, expr

from termweave.llm.tasks import Columns
from termweave.llm.vector_tiles import FINITE, Block, map_tiles, pack_blocks
from termweave.scaling import top_rows

_BOUNDS_PER_STEP = 2**20
# Bounds below this limit are exact in float64. Larger ones use slower but exact Python integers.
_FLOAT64_EXACT_LIMIT = 2**51
# Vectors with larger components go in separate blocks, so they do not slow down the others.
_LARGE_COMPONENT = 2**14


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64,
    block_components: int = 2**19,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(scale * x), and the score is the integer inner product. Ranks start at 1, ties go to the
    smaller id, and a query never matches rows with its own id. Both inputs are hash-partitioned
    into blocks of about ``block_components`` values; each query block searches each vector shard,
    and the per-shard top k results are merged.

    Rows are dropped if the id or vector is null, or a component is null or non-finite. Scores are
    exact for components of any magnitude; the job fails if a returned score overflows a long, or
    if scale * x overflows a double. Vectors with different dimensions are not compared. Duplicate
    vectors are each returned, duplicate queries are deduplicated, and distinct queries with the
    same id are ranked separately. Other columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = (
        _scale_vectors(vectors, scale),
        _scale_vectors(queries, scale).distinct(),
    )
    shard_counts, block_counts = (
        _count_blocks(df, block_components) for df in (vectors, queries)
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_counts[0] = max(block_counts[0], math.ceil(n_cores / shard_counts[0]))
    n_shards = sum(shard_counts)
    n_blocks = sum(block_counts)
    # Keep at most k duplicates of a row, since no more can appear in the top k.
    vectors = top_rows(vectors, ["vec_id", "vector"], ["vec_id"], k).drop("rank")

    def assign_blocks(df: DataFrame, n_regular: int, n_large: int) -> DataFrame:
        block_id = f"if(is_large, {n_regular} + pmod(key, {n_large or 1}), pmod(key, {n_regular}))"
        keyed = df.selectExpr("*", "xxhash64(vec_id, vector) AS key")
        return keyed.selectExpr("*", f"{block_id} AS block")

    shards = pack_blocks(
        assign_blocks(vectors, *shard_counts), _prepare_shard
    ).selectExpr(
        "*",
        f"explode(sequence(block * {n_blocks}, (block + 1) * {n_blocks} - 1)) AS tile",
    )
    query_blocks = pack_blocks(
        assign_blocks(queries, *block_counts), _prepare_queries
    ).selectExpr(
        "*",
        f"explode(sequence(block, {n_shards * n_blocks - 1}L, {n_blocks}L)) AS tile",
    )
    schema = "query_id long, key long, vec_id long, score long, overflow int"
    candidates = map_tiles(query_blocks, shards, partial(_search_tile, k), schema)
    order = [-col("overflow"), bitwise_not("score"), "vec_id"]
    error = "raise_error(format_string('query %d scores %d beyond a long', query_id, vec_id))"
    return top_rows(candidates, ["query_id", "key"], order, k).selectExpr(
        "query_id",
        "int(rank) AS rank",
        "vec_id",
        f"if(overflow = 0, score, {error}) AS score",
    )


def build_sorted_lists(matrix: np.ndarray) -> Block:
    """Return each dimension's ``values`` sorted descending, with their row indices in ``rows``."""
    rows = np.argsort(-matrix.T, axis=1, kind="stable")
    values = np.take_along_axis(matrix.T, rows, axis=1)
    max_abs = _max_magnitude(values)
    dtype = (
        np.min_scalar_type(-1 - max_abs)
        if max_abs < _FLOAT64_EXACT_LIMIT
        else values.dtype
    )
    return {
        "rows": rows.astype(np.min_scalar_type(len(matrix))),
        "values": values.astype(dtype),
    }


class SortedListReader:
    """Scans sorted lists from both ends and reports bound updates for the tracked rows.

    A positive weight scans a list in descending order. A negative weight scans it in ascending
    order, which is equivalent to a descending scan of the negated list. Storing two lists per
    dimension therefore keeps all weights non-negative.
    """

    def __init__(self, lists: Block, dtype: type):
        values = _cast_values(lists["values"], dtype)
        self._rows = np.vstack([lists["rows"], lists["rows"][:, ::-1]])
        self._values = np.vstack([values, -values[:, ::-1]])
        self.first, self.last = self._values[:, :1], self._values[:, -1:]
        self.rewind()

    def rewind(self) -> None:
        self.depth, self.followed = 0, np.arange(self._values.shape[1])
        self._unseen = np.ones(self._values.shape, bool)

    def follow_only(self, keep_mask: np.ndarray) -> None:
        self.followed, self._unseen = (
            self.followed[keep_mask],
            self._unseen[:, keep_mask],
        )

    def read_to(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Advance the scan to ``depth``.

        Returns the lower-bound increase and upper-bound decrease per list and tracked row.
        """
        row_to_column = np.full(self._values.shape[1], -1)
        row_to_column[self.followed] = np.arange(len(self.followed))
        columns = row_to_column[self._rows[:, self.depth : depth]]
        is_tracked = columns >= 0
        list_ids = np.repeat(
            np.arange(len(columns)), np.count_nonzero(is_tracked, axis=1)
        )
        cells = list_ids, columns[is_tracked]
        values = self._values[:, self.depth : depth][is_tracked]

        upper = self._values[:, max(self.depth - 1, 0)]
        decrease = self._unseen * (upper - self._values[:, depth - 1])[:, None]
        increase = np.zeros_like(decrease)
        increase[cells], decrease[cells] = (
            values - self.last[list_ids, 0],
            upper[list_ids] - values,
        )
        self._unseen[cells], self.depth = False, depth
        return increase, decrease


def find_top_k_rows(
    lists: Block, queries: np.ndarray, excluded: np.ndarray, k: int
) -> Block:
    """Return each query's top k ``rows``, unordered, and the scan ``depth`` that determined them.

    ``excluded`` holds a row range to exclude for each query. Excluded rows rank below all others
    and are returned only when there are fewer than k other rows.
    """
    n_rows = lists["rows"].shape[1]
    k = min(k, n_rows)
    max_score = (
        _max_magnitude(queries) * _max_magnitude(lists["values"]) * queries.shape[1] + 2
    ) * n_rows
    dtype = np.float64 if max_score < _FLOAT64_EXACT_LIMIT else object
    # Scale scores by n_rows so the row index breaks ties without reordering distinct scores.
    weights = _cast_values(np.hstack([queries, -queries]).clip(min=0), dtype) * n_rows
    reader = SortedListReader(lists, dtype)
    rows = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    batch_size = max(1, _BOUNDS_PER_STEP // n_rows)
    for start in range(0, len(queries), batch_size):
        active = np.arange(start, min(start + batch_size, len(queries)))
        priority = np.tile(np.arange(n_rows)[::-1].astype(dtype), (len(active), 1))
        for query, (first, last) in enumerate(excluded[active]):
            priority[query, first:last] -= 2 * max_score
        lower, upper = (
            priority + weights[active] @ end for end in (reader.last, reader.first)
        )
        reader.rewind()
        for depth in _bound_check_depths(n_rows):
            increase, decrease = reader.read_to(depth)
            lower += weights[active] @ increase
            upper -= weights[active] @ decrease
            is_candidate = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            done = np.count_nonzero(is_candidate, axis=1) == k
            rows[active[done]] = reader.followed[
                is_candidate[done].nonzero()[1]
            ].reshape(-1, k)
            depths[active[done]] = depth
            if done.all():
                break
            keep_mask = is_candidate[~done].any(axis=0)
            if done.any() or not keep_mask.all():
                active = active[~done]
                lower, upper = (
                    bound[~done].compress(keep_mask, axis=1) for bound in (lower, upper)
                )
                reader.follow_only(keep_mask)
    return {"rows": rows, "depth": depths}


def _bound_check_depths(n_rows: int) -> list[int]:
    """Return the scan depths at which to compare bounds.

    Checks are more frequent near the end, where the bounds of dense vectors converge.
    """
    remaining_counts = {
        n_rows * 15 // 16,
        n_rows // 2,
        n_rows // 8,
        0,
        min(1, n_rows - 1),
    }
    remaining_counts |= {n_rows >> shift for shift in range(5, n_rows.bit_length())}
    return sorted(n_rows - n for n in remaining_counts)


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))


def _cast_values(values: np.ndarray, dtype: type) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values) if dtype is object else values.astype(dtype)


def _search_tile(k: int, queries: Block, shard: Block) -> Iterator[Columns]:
    ids = shard["ids"]
    self_ranges = np.stack(
        [np.searchsorted(ids, queries["ids"], side) for side in ("left", "right")], 1
    )
    top_k_rows = find_top_k_rows(shard, queries["vectors"], self_ranges, k)["rows"]
    max_score = (
        _max_magnitude(queries["vectors"])
        * _max_magnitude(shard["values"])
        * len(shard["values"])
    )
    dtype = np.int64 if max_score < 2**63 else object
    query_vectors = _cast_values(queries["vectors"], dtype)
    matrix = np.zeros(shard["rows"].T.shape, dtype)
    np.put_along_axis(
        matrix, shard["rows"].T, _cast_values(shard["values"].T, dtype), axis=0
    )
    for rows in top_k_rows.T:
        scores = (query_vectors * matrix[rows]).sum(axis=1)
        overflow = (scores >= 2**63).astype(np.int32) - (scores < -(2**63))
        scores = np.where(overflow, 0, scores).astype(np.int64)
        columns = queries["ids"], queries["keys"], ids[rows], scores, overflow
        yield [column[ids[rows] != queries["ids"]] for column in columns]


def _prepare_shard(rows: pa.Table, matrix: np.ndarray) -> Block:
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return {"ids": ids[order], **build_sorted_lists(_whole(matrix)[order])}


def _prepare_queries(rows: pa.Table, matrix: np.ndarray) -> Block:
    ids = rows["vec_id"].to_numpy()
    keys = rows["key"].to_numpy()
    return {"ids": ids, "keys": keys, "vectors": _whole(matrix)}


def _whole(matrix: np.ndarray) -> np.ndarray:
    """Floor the components as doubles, since Spark's ``floor`` would clamp to the long range."""
    if not np.isfinite(matrix).all():
        raise OverflowError("a component times the scale does not fit a double")
    return np.floor(matrix)


def _scale_vectors(rows: DataFrame, scale: float) -> DataFrame:
    scaled_expr = f"transform(embedding, x -> {float(scale)!r}D * double(x))"
    return (
        rows.where(f"vec_id IS NOT NULL AND {FINITE}")
        .selectExpr("bigint(vec_id) AS vec_id", f"{scaled_expr} AS vector")
        .selectExpr(
            "*", f"exists(vector, x -> abs(x) > {_LARGE_COMPONENT}) AS is_large"
        )
    )


def _count_blocks(rows: DataFrame, block_components: int) -> list[int]:
    """Return the number of blocks needed for regular vectors and for large-component vectors."""
    sizes = dict(rows.groupBy("is_large").agg(expr("sum(size(vector) + 1L)")).collect())
    return [
        math.ceil(n / block_components)
        for n in (sizes.get(False, 1), sizes.get(True, 0))
    ]
