"""Multiply a sparse document-term matrix by tall-and-skinny dense matrices.

The sparse matrix is stored as (``doc_id``, ``term``, ``weight``) rows. A dense factor is a
DataFrame with one array ``v`` per document or per term. Both kinds grow with the corpus and stay
distributed. A matrix partitioned by document is not reshuffled; the factors are moved instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from termweave.scaling import Sized, join_by_frequency, sized
from termweave.scaling.scratch import checkpoint_by


def checkpoint_matrix(weights: DataFrame) -> DataFrame:
    """Checkpoint the positive entries, partitioned by document for repeated multiplication."""
    return checkpoint_by(
        weights.where("weight > 0").select("doc_id", "term", "weight"), "doc_id"
    )


def transpose_multiply(
    matrix: DataFrame, documents: Sized, n_cols: int, factor: Column
) -> DataFrame:
    """Multiply the transposed matrix by ``factor``, an array expression over ``documents``."""
    entries = matrix.join(documents.join_side(), "doc_id").withColumn("v", factor)
    if not documents.joins_in_place:
        # Each task emits a partial aggregate per term, so cap the task count at the core count.
        entries = entries.coalesce(matrix.sparkSession.sparkContext.defaultParallelism)
    return entries.groupBy("term").agg(
        _weighted_sums(n_cols), expr("count(1) AS n_entries")
    )


def project_to_terms(
    matrix: DataFrame, documents: Sized, n_cols: int, factor: Column
) -> Sized:
    """Materialise the result of ``transpose_multiply`` and compute its column norms."""
    norm_exprs = ", ".join(
        f"sqrt(coalesce(sum(v[{i}] * v[{i}]), 0))" for i in range(n_cols)
    )
    return sized(
        transpose_multiply(matrix, documents, n_cols, factor),
        lengths=f"concat_ws(' ', {norm_exprs})",
    )


def column_norms(term_factor: Sized) -> list[float]:
    """Return the L2 norm of each column of a ``project_to_terms`` result."""
    return [float(norm) for norm in term_factor.totals["lengths"].split()]


def project_to_documents(
    matrix: DataFrame, term_factor: Sized, n_cols: int
) -> DataFrame:
    """Multiply the matrix by a ``project_to_terms`` result, omitting unmatched documents."""
    entries = join_by_frequency(matrix, term_factor, ["term"], "n_entries")
    return entries.groupBy("doc_id").agg(_weighted_sums(n_cols))


def random_projection(matrix: DataFrame, n_cols: int) -> DataFrame:
    """Apply a deterministic random projection, derived from term hashes to avoid a join."""
    random_exprs = ", ".join(f"xxhash64(seed, {i}) / {2**63}D" for i in range(n_cols))
    return (
        matrix.selectExpr("*", "xxhash64(term) AS seed")
        .selectExpr("doc_id", "weight", f"array({random_exprs}) AS v")
        .groupBy("doc_id")
        .agg(_weighted_sums(n_cols))
    )


def one_hot(index: str, size: int, value: str = "1") -> Column:
    """Return an array column with ``value`` at ``index`` and 0 elsewhere."""
    element_exprs = ", ".join(
        f"if({index} = {i}, double({value}), 0D)" for i in range(size)
    )
    return expr(f"array({element_exprs})")


def _weighted_sums(n_cols: int) -> Column:
    # One built-in sum per column preserves whole-stage codegen and map-side aggregation.
    return expr(
        f"array({', '.join(f'sum(weight * v[{i}])' for i in range(n_cols))}) AS v"
    )
