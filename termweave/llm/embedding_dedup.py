"""Near-duplicate detection by cosine similarity, with an int8 prefilter and exact verification.

A unit vector u is quantised to 8-bit codes c and a scale s, with error e = |u - s c|. By the
Cauchy-Schwarz inequality, the cosine similarity of u and v is at most

    s_u s_v (c_u . c_v) + e_u + e_v + e_u e_v.

Only candidate pairs whose upper bound meets the threshold are recomputed in double precision, so
there are no false negatives or false positives. Only codes, scales and errors are replicated across
tiles (pairs of blocks); a full vector is sent only to tiles where it is part of a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termweave.llm.components import label_components, union_components
from termweave.llm.tasks import Columns
from termweave.llm.vector_tiles import FINITE, Block, map_blocks, map_tiles, pack_blocks
from termweave.scaling import checkpoint, lookup, sized

_MAX_QUANTIZED_VALUE = 127
# Safety margin well above any double-precision rounding error in the bound.
_ROUNDING_TOLERANCE = 1e-9
_PRODUCTS_PER_STEP = 2**20


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.9, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if the cosine similarity of their ``embedding`` is at least ``threshold``.
    ``n_links`` counts the other rows matched directly, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if the row has that id. Identical vectors are
    deduplicated before comparison. The distinct vectors are hash-partitioned into blocks of about
    ``block_bytes``, and each pair of blocks forms a tile, so compute cost is quadratic in their
    number. Each tile emits match counts and a spanning forest rather than all matching pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, never matches; nor
    do vectors of different dimensions. Duplicate rows each get an output row and match each other.
    ``component_id`` ignores null ids, and is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    rows = vectors.selectExpr(
        "vec_id",
        f"if({FINITE} AND exists(embedding, x -> x != 0), embedding, NULL) AS vector",
    ).selectExpr("*", "unhex(sha2(coalesce(string(vector), ''), 256)) AS digest")
    distinct_vectors = sized(
        rows.where("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            *map(
                expr,
                ["first(vector) vector", "min(vec_id) first_id", "count(1) copies"],
            )
        )
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(distinct_vectors.n_bytes / block_bytes, math.sqrt(2 * n_cores))
    )
    matches = checkpoint(_compare_blocks(distinct_vectors.frame, n_blocks, threshold))
    duplicates = sized(
        label_components(
            distinct_vectors.frame.drop("vector"),
            matches.selectExpr("node AS a", "root AS b"),
        )
        .where("component_size > 1")
        .join(
            matches.groupBy("node").agg(expr("sum(n_links) AS n_links")), "node", "left"
        )
        .selectExpr(
            "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    return (
        lookup(rows.drop("vector"), duplicates, ["digest"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0L) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def quantise(matrix: np.ndarray) -> Block:
    """L2-normalise and quantise the rows, returning int8 ``codes``, ``scales`` and ``errors``."""
    normalised = _rescale_rows(matrix)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / _MAX_QUANTIZED_VALUE
    codes = np.rint(normalised / scales[:, None])
    errors = np.linalg.norm(normalised - codes * scales[:, None], axis=1)
    return {"codes": codes.astype(np.int8), "scales": scales, "errors": errors}


def iter_candidate_pairs(
    left: Block, right: Block, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs whose upper bound meets ``threshold``, per chunk of left rows."""
    # Dot products of codes are integers, which floats represent exactly and compute much faster.
    dtype = (
        np.float32
        if left["codes"].shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    right_codes = right["codes"].astype(dtype).T
    right_scales = right["scales"].astype(dtype)
    chunk_size = max(1, _PRODUCTS_PER_STEP // len(right_scales))
    for start in range(0, len(left["codes"]), chunk_size):
        chunk = slice(start, start + chunk_size)
        products = left["codes"][chunk].astype(dtype) @ right_codes
        # Prefilter in one pass using the block's maximum error, plus a single-precision margin.
        margin = (
            _quantization_error_bound(left["errors"][chunk], right["errors"].max())
            + 1e-5
        )
        cutoffs = ((threshold - margin) / left["scales"][chunk]).astype(dtype)
        i, j = np.divmod(
            np.flatnonzero(products * right_scales >= cutoffs[:, None]),
            len(right_scales),
        )
        estimates = products[i, j] * left["scales"][start + i] * right["scales"][j]
        is_candidate = (
            estimates
            + _quantization_error_bound(left["errors"][start + i], right["errors"][j])
            >= threshold
        )
        yield start + i[is_candidate], j[is_candidate]


def _compare_blocks(
    distinct_vectors: DataFrame, n_blocks: int, threshold: float
) -> DataFrame:
    """Return the match count and tile-local ``root`` of each matched ``node`` in each tile."""
    blocks = checkpoint(
        pack_blocks(
            distinct_vectors.selectExpr(
                "node", "vector", f"pmod(xxhash64(digest), {n_blocks}) AS block"
            ),
            _prepare_block,
        )
    )
    # The tile id for blocks i >= j is i (i + 1) / 2 + j.
    block_pairs = blocks.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS other"
    )
    left = block_pairs.where("other <= block").selectExpr(
        "*", "block * (block + 1) div 2 + other tile"
    )
    right = block_pairs.where("other >= block").selectExpr(
        "*", "other * (other + 1) div 2 + block tile"
    )
    find_candidates = partial(_find_candidate_nodes, threshold)
    candidates = checkpoint(
        map_tiles(
            left, right, find_candidates, "node long, block long, is_left boolean"
        )
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("node", "copies", "vector").hint("merge"), "node"
    )
    return map_blocks(
        candidate_vectors,
        partial(_link_tile, threshold),
        "node long, n_links long, root long",
    )


def _prepare_block(rows: pa.Table, matrix: np.ndarray) -> Block:
    nodes = rows["node"].to_numpy()
    block_id = rows["block"][0].as_py()
    return {"nodes": nodes, "number": block_id, **quantise(matrix)}


def _find_candidate_nodes(
    threshold: float, left: Block, right: Block
) -> Iterator[Columns]:
    """Yield the nodes in a tile's candidate pairs, with the tile id and an ``is_left`` flag."""
    i, j = int(left["number"]), int(right["number"])
    left_mask, right_mask = (
        np.zeros(len(side["nodes"]), bool) for side in (left, right)
    )
    for rows, columns in iter_candidate_pairs(left, right, threshold):
        if i == j:
            left_mask[rows[rows != columns]] = left_mask[columns[rows != columns]] = (
                True
            )
        else:
            left_mask[rows] = right_mask[columns] = True
    nodes = np.concatenate([left["nodes"][left_mask], right["nodes"][right_mask]])
    yield nodes, np.full(len(nodes), i * (i + 1) // 2 + j), np.arange(
        len(nodes)
    ) < left_mask.sum()


def _link_tile(
    threshold: float, suspects: pa.Table, matrix: np.ndarray
) -> Iterator[Columns]:
    nodes, copies, is_left = (
        suspects[name].to_numpy() for name in ("node", "copies", "is_left")
    )
    # A diagonal tile compares a block with itself, so it only has a left side.
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    vectors = _rescale_rows(matrix)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    chunk_size = max(1, _PRODUCTS_PER_STEP // vectors.shape[1])
    for rows, columns in iter_candidate_pairs(
        quantise(matrix[left]), quantise(matrix[right]), threshold
    ):
        unique_pairs = rows < columns if right is left else slice(None)
        rows = left[rows[unique_pairs]]
        columns = right[columns[unique_pairs]]
        for start in range(0, len(rows), chunk_size):
            a = rows[start : start + chunk_size]
            b = columns[start : start + chunk_size]
            products = np.einsum("ij,ij->i", vectors[a], vectors[b])
            is_match = (
                products / np.sqrt(squared_norms[a] * squared_norms[b]) >= threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            union_components(roots, a, b)
    has_match = n_links > 0
    yield nodes[has_match], n_links[has_match], nodes[roots[has_match]]


def _quantization_error_bound(
    left_error: np.ndarray, right_error: np.ndarray
) -> np.ndarray:
    """Return an upper bound on how far a cosine similarity can exceed its quantised estimate."""
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so that squaring cannot overflow."""
    matrix = matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
