"""Learning to rank: predict human relevance grades from query-document term features."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, sign

from termweave.functions import weights as W
from termweave.operators.evaluation import graded_pairs
from termweave.operators.index import Index
from termweave.operators.queries import Queries, query_vectors
from termweave.operators.ranking import natural_order
from termweave.scaling import Sized, lookup, number_rows, sized

FEATURES = ("cosine", "coverage", "saturation", "repetition", "log_size")
_RIDGE_PENALTY = 0.01


def learn_to_rank(index: Index, queries: Queries, judgments: DataFrame) -> DataFrame:
    """Return the ``predicted`` grade and ``rank`` of each graded document for ``held_out`` queries.

    The model is a ridge regression on ``FEATURES``, fitted on the training queries only.
    """
    pairs = sized(
        relevance_features(index, queries, judgments),
        mean_grade="coalesce(avg(if(held_out, NULL, grade)), 0)",
        grades_differ="max(if(held_out, NULL, grade)) > min(if(held_out, NULL, grade))",
    )
    predictions = pairs.frame.where("held_out").select(
        "saved_id", "doc_id", _fit_ridge(pairs).alias("predicted")
    )
    order_by = [-col("predicted"), *natural_order(predictions)]
    return number_rows(predictions, ["saved_id"], order_by, "rank")


def relevance_features(
    index: Index, queries: Queries, judgments: DataFrame
) -> DataFrame:
    """Return ``FEATURES``, ``grade`` and ``held_out`` for each graded query-document pair.

    Except for cosine similarity and document size, each feature is a sum over the matching query
    terms, weighted by squared query weight: ``coverage`` uses term presence, ``saturation`` the
    BM25 saturated term frequency and ``repetition`` the log term frequency.
    """
    requests = sized(queries.requests.select("saved_id", "held_out", "query_key"))
    graded = lookup(graded_pairs(index, judgments).frame, requests, ["saved_id"])
    query_weights = sized(
        query_vectors(index, queries).select("query_key", "term", "idf", "weight")
    )
    postings = sized(
        index.postings_for(queries.term_filter).select("doc_id", "term", "tf")
    )
    tf, weight = col("tf"), col("weight")
    squared_weight = weight * weight
    relative_length = col("n_tokens") / index.documents.totals["mean_tokens"]
    return (
        lookup(
            lookup(graded, index.documents, ["doc_id"]),
            query_weights,
            ["query_key"],
            "left",
        )
        .join(postings.join_side(), ["doc_id", "term"], "left")
        .groupBy("saved_id", "doc_id", "held_out", "grade")
        .agg(
            F.sum(
                weight * W.safe_divide(W.log_tf(tf) * col("idf"), "doc_length")
            ).alias("cosine"),
            F.sum(squared_weight * sign(tf)).alias("coverage"),
            F.sum(squared_weight * W.bm25_tf(tf, relative_length, 1.2, 0.75)).alias(
                "saturation"
            ),
            F.sum(squared_weight * log1p(tf)).alias("repetition"),
            expr("ln(max(n_tokens)) AS log_size"),
        )
        .fillna(0.0, list(FEATURES))
    )


def _fit_ridge(pairs: Sized) -> Column:
    """Fit the model and return its prediction column, rounded so equivalent documents tie."""
    if not pairs.totals["grades_differ"]:
        return lit(pairs.totals["mean_grade"])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(pairs.frame.where("NOT held_out"))
    model = LinearRegression(
        labelCol="grade", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(training)
    contributions = (
        col(name) * float(coef) for name, coef in zip(FEATURES, model.coefficients)
    )
    return W.round_for_comparison(sum(contributions, lit(model.intercept)))
