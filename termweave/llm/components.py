"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from termweave.llm.tasks import Columns, map_batches
from termweave.scaling import Sized, lookup, sized

_EDGES_PER_CONTRACTION = 1_000_000


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, ``component_id`` and ``component_size`` to groups of identical rows.

    ``nodes`` has one row per group: a unique long ``node``, its ``first_id`` and its row count
    ``copies``. ``edges`` has the endpoints ``a`` and ``b``. ``root`` is a component's smallest
    node, ``component_id`` its smallest non-null id, and ``component_size`` its total row count.
    """
    with_roots = nodes.join(find_roots(edges).join_side(), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_stats = sized(
        with_roots.groupBy("root")
        .agg(
            *map(
                expr,
                ["min(first_id) AS smallest", "sum(copies) AS size", "count(1) AS n"],
            )
        )
        .where("n > 1")
        .drop("n")
    )
    return lookup(with_roots, component_stats, ["root"], "left").selectExpr(
        *with_roots.columns,
        "coalesce(smallest, first_id) AS component_id",
        "coalesce(size, copies) AS component_size",
    )


def find_roots(input_edges: DataFrame) -> Sized:
    """Return ``node`` and ``root`` for each connected node except the smallest in its component.

    Each task first contracts its local edges to a forest. The large-star and small-star steps of
    Kiveris et al. (2014) then alternate until only stars remain, which takes a polylogarithmic
    number of iterations in the worst case. No step collects a node's adjacency list.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = sized(
        map_batches(edges.distinct(), _contract_partition, "high long, low long")
    )
    while edges.n_rows:
        parents = _find_parents(edges.frame)
        low_parents = parents.narrowed(
            parents.frame.selectExpr("high AS low", "parent")
        )
        large_star_edges = sized(
            lookup(edges.frame, low_parents, ["low"], "left").selectExpr(
                "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
            ),
            n_moved="count_if(moved)",
        )
        if not parents.totals["n_forks"] and not large_star_edges.totals["n_moved"]:
            break
        edges = sized(
            lookup(
                large_star_edges.frame, _find_parents(large_star_edges.frame), ["high"]
            )
            .selectExpr("if(low = parent, high, low) AS high", "parent AS low")
            .distinct()
        )
    return edges.narrowed(
        edges.frame.selectExpr("high AS node", "low AS root").distinct()
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union ``a[i]`` and ``b[i]`` in place; ``roots`` maps each node to its component's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_parents(edges: DataFrame) -> Sized:
    """Find each node's smallest lower-numbered neighbour, flagging nodes with more than one."""
    parents = edges.groupBy("high").agg(
        expr("min(low) AS parent"), expr("min(low) < max(low) AS fork")
    )
    return sized(parents, n_forks="count_if(fork)")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= _EDGES_PER_CONTRACTION:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *endpoints.reshape(2, -1))
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]
