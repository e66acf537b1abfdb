"""Latent semantic indexing (LSI) by truncated SVD of the weight matrix A.

The left singular vectors are the eigenvectors of G = A A^T, computed by block Lanczos with thick
restarts. G is never materialized. Each document stores its row of a few ``basis`` columns and of
their ``image`` under G. Only their small Gram matrices are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termweave.errors import ConvergenceError
from termweave.learning.matrix import (
    random_projection,
    project_to_documents,
    project_to_terms,
)
from termweave.scaling import Sized, checkpoint, sized
from termweave.scaling.scratch import checkpoint_by
from termweave.scaling.sizing import joins_in_place

_OVERSAMPLING_DIMENSIONS = 6
# Eigenvalues at or below this fraction of the largest are treated as numerical noise.
_RANK_TOLERANCE = 1e-10


def latent_coordinates(
    weights: DataFrame,
    n_dimensions: int,
    tolerance: float = 0.025,
    max_passes: int = 50,
    n_documents: int | None = None,
) -> DataFrame:
    """Compute each document's ``coordinate`` per 1-based ``dimension``, capped at the matrix rank.

    A dimension's coordinates are a left singular vector scaled by its singular value. Converges
    when every requested eigenvector of G has a relative residual of at most ``tolerance``, and
    raises ``ConvergenceError`` if that takes more than ``max_passes``. The matrix is partitioned by
    document to avoid reshuffling it, unless ``n_documents`` is small enough to broadcast a block
    of columns.
    """
    matrix = weights.select("doc_id", "term", "weight")
    block_size = n_new_vectors = n_dimensions + _OVERSAMPLING_DIMENSIONS
    can_broadcast = n_documents is not None and joins_in_place(
        matrix.sparkSession, 16 * block_size * n_documents
    )
    matrix = checkpoint(matrix) if can_broadcast else checkpoint_by(matrix, "doc_id")
    empty_array = "cast(array() AS array<double>)"
    initial_block = random_projection(matrix, block_size)
    state = sized(
        initial_block.selectExpr(
            "doc_id", f"{empty_array} AS basis", f"{empty_array} AS image", "v AS fresh"
        )
    )
    for _ in range(max_passes):
        extended = _extend_basis(matrix, state, n_new_vectors)
        gram = _gram_matrix(extended)
        eigenvalues, ritz_coeffs = _ritz_pairs(gram, 2 * block_size)
        zeros = np.zeros_like(ritz_coeffs)
        basis = np.vstack([ritz_coeffs, zeros])
        image = np.vstack([zeros, ritz_coeffs])
        residuals = (image / eigenvalues - basis)[:, :block_size]
        residual_gram = residuals.T @ gram @ residuals
        if np.all(np.diag(residual_gram)[:n_dimensions] <= tolerance**2):
            break
        new_vectors = residuals @ _orthonormalization_matrix(residual_gram)
        n_new_vectors = new_vectors.shape[1]
        state = sized(
            _project_columns(extended, basis=basis, image=image, fresh=new_vectors)
        )
    else:
        raise ConvergenceError(
            f"the latent dimensions have not settled after {max_passes} passes"
        )
    scaled = (basis * np.sqrt(eigenvalues))[:, :n_dimensions]
    return (
        _project_columns(extended, coordinates=scaled)
        .selectExpr("doc_id", "posexplode(coordinates) AS (nth, coordinate)")
        .selectExpr("doc_id", "nth + 1 AS dimension", "coordinate")
    )


def _extend_basis(matrix: DataFrame, state: Sized, n_new_vectors: int) -> DataFrame:
    """Append the ``fresh`` vectors to the basis; ``columns`` is the basis followed by its image."""
    new_vectors = sized(state.frame.select("doc_id", "fresh"))
    images = project_to_documents(
        matrix,
        project_to_terms(matrix, new_vectors, n_new_vectors, col("fresh")),
        n_new_vectors,
    )
    return checkpoint(
        images.join(state.join_side(), "doc_id").selectExpr(
            "doc_id", "concat(basis, fresh, image, v) AS columns"
        )
    )


def _ritz_pairs(gram: np.ndarray, max_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values of G and the basis coefficients of their unit Ritz vectors."""
    basis_size = len(gram) // 2
    orthonormalizer = _orthonormalization_matrix(gram[:basis_size, :basis_size])
    projected = orthonormalizer.T @ gram[:basis_size, basis_size:] @ orthonormalizer
    eigenvalues, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    top_indices = np.flatnonzero(
        eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1][:max_pairs]
    return eigenvalues[top_indices], orthonormalizer @ eigenvectors[:, top_indices]


def _orthonormalization_matrix(gram: np.ndarray) -> np.ndarray:
    """Compute an orthonormalizing transform from a Gram matrix, dropping dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    independent = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    return eigenvectors[:, independent] / np.sqrt(eigenvalues[independent])


def _gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of ``columns``, summed over all documents."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["columns"].flatten().to_numpy().reshape(len(batch), -1)
            products = (block.T @ block).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partials = df.select("columns").mapInArrow(
        compute_partial_products, "cell bigint, product double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(expr("sum(product) AS product"))
        .toArrow()
        .sort_by("cell")
    )
    width = round(len(cells) ** 0.5)
    return cells["product"].to_numpy().reshape(width, width)


def _project_columns(df: DataFrame, **projections: np.ndarray) -> DataFrame:
    """Replace ``columns`` with one array column per keyword, holding ``columns @ projection``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["columns"].flatten().to_numpy().reshape(len(batch), -1)
            row_starts = np.arange(len(batch) + 1, dtype=np.int32)
            projected = {
                name: pa.ListArray.from_arrays(
                    row_starts * projection.shape[1], (block @ projection).ravel()
                )
                for name, projection in projections.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **projected})

    id_field = f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
    return df.mapInArrow(
        multiply,
        ", ".join([id_field, *(f"{name} array<double>" for name in projections)]),
    )
