"""Spherical k-means over the full vocabulary (Dhillon and Modha, 2001)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, greatest, lit, sqrt, transform, when

from termweave.errors import ConvergenceError
from termweave.functions.weights import safe_divide
from termweave.learning.matrix import (
    column_norms,
    one_hot,
    checkpoint_matrix,
    project_to_documents,
    project_to_terms,
)
from termweave.operators.similarity import fingerprint
from termweave.scaling import Sized, checkpoint, lookup, sized, top_rows

# Exploration stops after this many passes, or once the reassigned fraction is below the tolerance.
_EXPLORATION_PASSES = 6
_EXPLORATION_TOLERANCE = 0.15


def cluster_documents(
    weights: DataFrame, n_clusters: int, tolerance: float = 0.015, max_passes: int = 100
) -> DataFrame:
    """Return a 1-based ``cluster_no`` and centroid ``similarity`` for each document with a vector.

    Converges when the fraction of documents closer to another centroid is at most ``tolerance``.
    Raises ``ConvergenceError`` if that takes more than ``max_passes``. Identical vectors are
    clustered together, and empty clusters are reseeded if there are enough distinct vectors.
    """
    matrix = checkpoint_matrix(weights)
    documents = checkpoint(
        matrix.groupBy("doc_id").agg(fingerprint().alias("fingerprint"))
    )
    assignments = sized(
        documents.groupBy("fingerprint")
        .agg(expr("min(doc_id) AS doc_id"), expr("count(1) AS n_copies"))
        .selectExpr("*", f"int(pmod(xxhash64(fingerprint), {n_clusters})) AS cluster")
    )
    for _ in range(_EXPLORATION_PASSES):
        scored = _evaluate_assignments(matrix, assignments, n_clusters, exploring=True)
        assignments = _reassign_clusters(scored)
        if scored.totals["misplaced"] < _EXPLORATION_TOLERANCE:
            break
    for _ in range(max_passes):
        scored = _evaluate_assignments(matrix, assignments, n_clusters, exploring=False)
        if scored.totals["n_filled"] < min(n_clusters, scored.n_rows):
            assignments = _reseed_empty_clusters(scored, n_clusters)
        elif scored.totals["misplaced"] > tolerance:
            assignments = _reassign_clusters(scored)
        else:
            break
    else:
        raise ConvergenceError(f"clustering has not settled after {max_passes} passes")
    result = scored.frame.selectExpr(
        "fingerprint", "cluster + 1 AS cluster_no", "similarity"
    )
    return lookup(documents, scored.narrowed(result), ["fingerprint"]).drop(
        "fingerprint"
    )


def _evaluate_assignments(
    matrix: DataFrame, assignments: Sized, n_clusters: int, exploring: bool
) -> Sized:
    """Compute each vector's ``similarity`` to its assigned centroid and its ``nearest`` cluster.

    Sparse vectors are nearly orthogonal, so a vector's contribution to its own centroid would keep
    it in its random initial cluster. During exploration, that contribution is excluded and
    duplicates are counted once.
    """
    sample_weight = "1" if exploring else "n_copies"
    memberships = assignments.narrowed(
        assignments.frame.select("doc_id", "cluster", "n_copies")
    )
    centroids = project_to_terms(
        matrix, memberships, n_clusters, one_hot("cluster", n_clusters, sample_weight)
    )
    norms = lit(column_norms(centroids))

    def cosine_similarity(dot: Column, cluster: Column) -> Column:
        norm = get(norms, cluster)
        if not exploring:
            return safe_divide(dot, norm)
        leave_one_out = safe_divide(
            dot - 1, sqrt(greatest(norm**2 - 2 * dot + 1, lit(1e-9)))
        )
        return when(cluster == col("cluster"), leave_one_out).otherwise(
            safe_divide(dot, norm)
        )

    is_nearest = "cosines[cluster] >= array_max(cosines) - 1e-9"
    best_cluster = "int(array_position(cosines, array_max(cosines))) - 1"
    return sized(
        project_to_documents(matrix, centroids, n_clusters)
        .join(assignments.join_side(), "doc_id")
        .withColumn("cosines", transform("v", cosine_similarity))
        .selectExpr(
            "fingerprint",
            "doc_id",
            "n_copies",
            "cluster",
            "cosines[cluster] AS similarity",
            f"if({is_nearest}, cluster, {best_cluster}) AS nearest",
        ),
        misplaced=f"coalesce(sum(if(nearest = cluster, 0, {sample_weight})) / sum({sample_weight}), 0)",
        n_filled="size(collect_set(cluster))",
    )


def _reassign_clusters(scored: Sized) -> Sized:
    return scored.narrowed(scored.frame.withColumn("cluster", col("nearest")))


def _reseed_empty_clusters(scored: Sized, n_clusters: int) -> Sized:
    """Reseed empty clusters with the lowest-similarity vectors, excluding each cluster's best."""
    representatives = top_rows(
        scored.frame, ["cluster"], [-col("similarity"), "doc_id"], 1
    ).collect()
    empty_clusters = sorted(
        set(range(n_clusters)) - {row.cluster for row in representatives}
    )
    candidates = scored.frame.where(
        ~col("doc_id").isin([row.doc_id for row in representatives])
    )
    cluster = col("cluster")
    for cluster_id, row in zip(
        empty_clusters,
        candidates.orderBy("similarity", "doc_id").take(len(empty_clusters)),
    ):
        cluster = when(col("doc_id") == row.doc_id, cluster_id).otherwise(cluster)
    return scored.narrowed(scored.frame.withColumn("cluster", cluster))
