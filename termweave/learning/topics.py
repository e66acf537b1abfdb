"""Topic modelling by non-negative matrix factorisation (NMF) of the weight matrix, A = W H.

W has a row per document and H a column per term. Both stay distributed, and every pass uses all
documents and terms. They are fitted by alternating least squares (ALS): with one factor fixed,
each row of the other needs only the fixed factor's Gram matrix and its product with A.

Random initialisation often merges two subjects into one topic. To avoid this, the first passes are
unconstrained and find the leading subspace. The topics are then initialised from the anchor
documents that best span it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, zip_with

from termweave.errors import ConvergenceError
from termweave.learning.matrix import (
    random_projection,
    transpose_multiply,
    project_to_documents,
)
from termweave.scaling import Sized, sized, top_rows
from termweave.scaling.scratch import checkpoint_by

RowTransform = Callable[[np.ndarray], np.ndarray]

_FREE_PASSES = 2
_SWEEPS = 15
# Directions with a squared norm below this fraction of the largest are treated as rounding noise.
_NOISE = 1e-10


def compute_topic_mixtures(
    weights: DataFrame,
    n_topics: int,
    n_main_terms: int = 10,
    tolerance: float = 0.001,
    max_passes: int = 100,
) -> DataFrame:
    """Return the topic's ``share`` and ``main_terms`` for each indexed document and ``topic_no``.

    A document's shares sum to 1, and are uniform if no topic contains any of its weighted terms.
    The fit converges once a pass reduces the squared residual by at most ``tolerance`` times the
    explained sum of squares. Raises ``ConvergenceError`` if this takes more than ``max_passes``.
    """
    matrix = checkpoint_by(weights.select("doc_id", "term", "weight"), "doc_id")

    def run_als_pass(
        documents: Sized, make_solver: Callable[[np.ndarray], RowTransform]
    ) -> tuple[Sized, Sized]:
        products = transpose_multiply(matrix, documents, n_topics, col("v"))
        terms = _with_gram(
            _map_rows(products, make_solver(_gram_matrix(documents, n_topics))),
            n_topics,
        )
        products = project_to_documents(matrix, terms, n_topics)
        return terms, _with_gram(
            _map_rows(products, make_solver(_gram_matrix(terms, n_topics))), n_topics
        )

    documents = _with_gram(random_projection(matrix, n_topics), n_topics)
    for _ in range(_FREE_PASSES):
        _, documents = run_als_pass(documents, _unconstrained_solver)
    documents = _project_onto_anchors(documents, n_topics)
    explained = 0.0
    for _ in range(max_passes):
        terms, documents = run_als_pass(documents, _non_negative_solver)
        prev_explained = explained
        explained = _explained(terms, documents, n_topics)
        if explained - prev_explained <= tolerance * explained:
            break
    else:
        raise ConvergenceError(f"the topics still change after {max_passes} passes")
    topic_norms = lit(np.sqrt(np.diag(_gram_matrix(terms, n_topics))).tolist())
    main_terms = lit(_get_top_terms(terms.frame, n_topics, n_main_terms))
    return (
        documents.frame.withColumn("v", zip_with("v", topic_norms, lambda a, b: a * b))
        .selectExpr(
            "doc_id", "v", "aggregate(v, 0D, (total, part) -> total + part) AS total"
        )
        .selectExpr("doc_id", "total", "posexplode(v) AS (nth, part)")
        .select(
            "doc_id",
            expr("nth + 1 AS topic_no"),
            expr(f"coalesce(try_divide(part, total), 1 / {n_topics}) AS share"),
            get(main_terms.cast("array<array<string>>"), "nth").alias("main_terms"),
        )
    )


def _with_gram(factor: DataFrame, n_topics: int) -> Sized:
    """Materialise a factor and compute its Gram matrix in the same job."""
    column_pairs = combinations_with_replacement(range(n_topics), 2)
    gram_exprs = ", ".join(
        f"coalesce(sum(v[{i}] * v[{j}]), 0)" for i, j in column_pairs
    )
    return sized(factor, gram=f"concat_ws(' ', {gram_exprs})")


def _gram_matrix(factor: Sized, n_topics: int) -> np.ndarray:
    upper = np.zeros((n_topics, n_topics))
    upper[np.triu_indices(n_topics)] = list(map(float, factor.totals["gram"].split()))
    return upper + np.triu(upper, 1).T


def _explained(terms: Sized, documents: Sized, n_topics: int) -> float:
    """Compute the squared Frobenius norm of W H using only the two Gram matrices.

    A least-squares fit is orthogonal to its residual, so any increase in this value is an equal
    decrease in the squared residual. The solver is approximate, so the value may also decrease
    slightly when topics are nearly collinear.
    """
    return float(
        (_gram_matrix(terms, n_topics) * _gram_matrix(documents, n_topics)).sum()
    )


def _project_onto_anchors(documents: Sized, n_topics: int) -> Sized:
    """Express each document as a mixture of anchor documents chosen by successive projection."""
    eigvals, eigvecs = np.linalg.eigh(_gram_matrix(documents, n_topics))
    whitening = eigvecs / np.sqrt(
        np.where(eigvals > _NOISE * eigvals.max(), eigvals, np.inf)
    )
    whitened = _map_rows(documents.frame, lambda rows: rows @ whitening)
    coords = whitened.selectExpr("doc_id", "v", "posexplode(v) AS (axis, x)")
    signed_coords = coords.selectExpr("*", "x > 0 AS up")
    extremes = (
        top_rows(signed_coords, ["axis", "up"], [-F.abs("x"), "doc_id"], 1)
        .select("v")
        .collect()
    )
    candidates = np.array(sorted(row.v for row in extremes)).reshape(-1, n_topics)
    anchors = np.zeros((n_topics, n_topics))
    residuals = candidates.copy()
    for topic in range(n_topics):
        squared_norms = (residuals**2).sum(axis=1)
        if squared_norms.max(initial=0) <= _NOISE * (candidates**2).sum():
            break
        pivot = squared_norms.argmax()
        anchors[topic] = candidates[pivot]
        residuals -= (
            np.outer(residuals @ residuals[pivot], residuals[pivot])
            / squared_norms[pivot]
        )
    anchors_pinv = np.linalg.pinv(anchors)
    return _with_gram(
        _map_rows(whitened, lambda rows: (rows @ anchors_pinv).clip(0)), n_topics
    )


def _unconstrained_solver(gram: np.ndarray) -> RowTransform:
    gram_pinv = np.linalg.pinv(gram, _NOISE, hermitian=True)
    return lambda products: products @ gram_pinv


def _non_negative_solver(gram: np.ndarray) -> RowTransform:
    """Return a coordinate descent solver minimising x G x - 2 x v over x >= 0 for each row v."""
    update_order = np.tile(np.flatnonzero(np.diag(gram) > _NOISE * gram.max()), _SWEEPS)

    def solve(products: np.ndarray) -> np.ndarray:
        targets = products.T.copy()
        solution = np.zeros_like(targets)
        for k in update_order:
            solution[k] = np.maximum(
                solution[k] + (targets[k] - gram[k] @ solution) / gram[k, k], 0
            )
        return solution.T

    return solve


def _map_rows(factor: DataFrame, transform: RowTransform) -> DataFrame:
    """Apply a shape-preserving ``transform`` to column ``v``, as one matrix per Arrow batch."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = transform(batch["v"].flatten().to_numpy().reshape(len(batch), -1))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * rows.shape[1]
            arrays = pa.ListArray.from_arrays(offsets, rows.ravel())
            yield batch.set_column(batch.schema.get_field_index("v"), "v", arrays)

    return factor.mapInArrow(transform_batches, factor.schema)


def _get_top_terms(terms: DataFrame, n_topics: int, limit: int) -> list[list[str]]:
    loadings = terms.selectExpr("term", "posexplode(v) AS (topic, part)").where(
        "part > 0"
    )
    top_terms = top_rows(loadings, ["topic"], [-col("part"), "term"], limit).collect()
    top_terms.sort(key=lambda row: row.rank)
    return [
        [row.term for row in top_terms if row.topic == topic]
        for topic in range(n_topics)
    ]
