"""Nearest-centroid classification of documents by subject."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr, get, lit, struct, transform

from termweave.functions.weights import round_for_comparison, safe_divide
from termweave.learning.matrix import (
    column_norms,
    one_hot,
    project_to_documents,
    project_to_terms,
)
from termweave.scaling import Sized, checkpoint, lookup, number_rows, sized

_SUBJECTS_PER_PASS = 48


def classify_documents(weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict a ``subject`` for each unlabelled document, or null if no document is labelled.

    Selects the subject whose centroid has the highest cosine similarity to the document, breaking
    ties in code-point order. Centroids are robust to a few incorrect labels and train in one pass.
    """
    matrix = checkpoint(weights.select("doc_id", "term", "weight"))
    documents = checkpoint(
        matrix.select("doc_id")
        .distinct()
        .join(labels.select("doc_id", "subject"), "doc_id", "left")
    )
    labelled = documents.where("subject IS NOT NULL")
    subjects = sized(
        number_rows(labelled.select("subject").distinct(), [], ["subject"], "number")
    )
    unlabelled = documents.where("subject IS NULL")
    if not subjects.n_rows:
        return unlabelled
    training = sized(lookup(labelled, subjects, ["subject"]).drop("subject"))
    batch_results = [
        _find_nearest_subject(matrix, training, batch_start, subjects.n_rows)
        for batch_start in range(1, subjects.n_rows + 1, _SUBJECTS_PER_PASS)
    ]
    nearest = (
        reduce(DataFrame.union, batch_results)
        .groupBy("doc_id")
        .agg(expr("min(best) AS best"))
    )
    predictions = unlabelled.join(nearest.hint("merge"), "doc_id", "left").selectExpr(
        "doc_id", "coalesce(if(best.distance < 0, best.number, NULL), 1) AS number"
    )
    return lookup(predictions, subjects, ["number"]).select("doc_id", "subject")


def _find_nearest_subject(
    matrix: DataFrame, training: Sized, batch_start: int, n_subjects: int
) -> DataFrame:
    """Find each document's nearest subject (``best``) in the batch starting at ``batch_start``."""
    batch_size = min(_SUBJECTS_PER_PASS, n_subjects - batch_start + 1)
    examples = training.where(
        f"number BETWEEN {batch_start} AND {batch_start + batch_size - 1}"
    )
    centroids = project_to_terms(
        matrix, examples, batch_size, one_hot(f"number - {batch_start}", batch_size)
    )
    norms = lit(column_norms(centroids))
    candidates = transform(
        "v",
        lambda dot, i: struct(
            (-round_for_comparison(safe_divide(dot, get(norms, i)))).alias("distance"),
            (i + batch_start).cast("long").alias("number"),
        ),
    )
    best = array_min(candidates).alias("best")
    return project_to_documents(matrix, centroids, batch_size).select("doc_id", best)
