"""Query expansion with Rocchio relevance feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termweave.functions.weights import round_for_comparison
from termweave.operators.evaluation import graded_pairs
from termweave.operators.index import Index
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries, query_vectors
from termweave.operators.ranking import ranked_matches
from termweave.operators.statistics import heaviest_terms
from termweave.operators.vector_search import CosineSearch
from termweave.scaling import checkpoint, lookup, sized

# Standard Rocchio weights for the centroids of the relevant and irrelevant documents.
RELEVANT_WEIGHT = 0.75
IRRELEVANT_WEIGHT = 0.15


def feedback_terms(
    index: Index, queries: Queries, judgments: DataFrame, limit: int
) -> DataFrame:
    """Return the highest-weighted terms of each ``saved_id`` after applying relevance feedback.

    Queries without a relevant document produce no rows.
    """
    graded = graded_pairs(index, judgments).frame
    grade_counts = sized(
        graded.groupBy("saved_id")
        .agg(
            expr("count_if(grade > 0) AS n_good"), expr("count_if(grade = 0) AS n_bad")
        )
        .where("n_good > 0")
        .join(
            queries.requests.select("saved_id", "query_key").hint("merge"), "saved_id"
        )
    )
    coeff = f"if(grade > 0, {RELEVANT_WEIGHT}D / n_good, -{IRRELEVANT_WEIGHT}D / n_bad)"
    doc_coeffs = sized(
        lookup(graded, grade_counts, ["saved_id"]).selectExpr(
            "saved_id", "doc_id", f"{coeff} AS pull"
        )
    )
    feedback_weights = lookup(index.weights, doc_coeffs, ["doc_id"]).selectExpr(
        "saved_id", "term", "pull * weight AS weight"
    )
    query_weights = lookup(query_vectors(index, queries), grade_counts, ["query_key"])
    expanded = _add_vectors(feedback_weights, query_weights, "saved_id")
    return heaviest_terms(
        expanded.where(round_for_comparison("weight") > 0), "saved_id", limit
    )


def blind_feedback_search(
    index: Index, queries: Queries, n_passes: int, n_documents: int, n_terms: int
) -> DataFrame:
    """Search with iterative pseudo-relevance feedback, treating the top documents as relevant.

    Each pass adds the centroid of the current top ``n_documents`` to the original query, keeps the
    ``n_terms`` highest-weighted terms and ranks all documents by cosine similarity, ignoring
    phrases and negation.
    """
    matcher = Matcher(index, queries)
    top_docs = ranked_matches(matcher, n_documents)
    original_vectors = matcher.weighed.frame.selectExpr("query_key", "inline(vector)")
    searcher = CosineSearch(index)
    # Both windows are bounded by n_documents or n_terms rows per query.
    coeff = f"{RELEVANT_WEIGHT}D / count(1) OVER (PARTITION BY query_key)"
    normalized_weight = (
        "weight / sqrt(sum(weight * weight) OVER (PARTITION BY query_key))"
    )
    for _ in range(n_passes):
        doc_coeffs = sized(
            top_docs.selectExpr("query_key", "doc_id", f"{coeff} AS pull")
        )
        feedback_counts = index.counts.join(
            doc_coeffs.join_side(), "doc_id", "left_semi"
        )
        weights = index.weigh(checkpoint(feedback_counts)).where("weight > 0")
        feedback_weights = lookup(weights, doc_coeffs, ["doc_id"]).selectExpr(
            "query_key", "term", "pull * weight AS weight"
        )
        query_weights = original_vectors.join(
            doc_coeffs.join_side(), "query_key", "left_semi"
        )
        expanded = _add_vectors(feedback_weights, query_weights, "query_key").where(
            "weight > 0"
        )
        top_terms = heaviest_terms(expanded, "query_key", n_terms)
        vectors = sized(top_terms.withColumn("weight", expr(normalized_weight)))
        terms = lookup(index.terms.frame, vectors, ["term"])
        top_docs = searcher.best(
            terms.withColumn("weight", expr("weight * idf")), n_documents
        )
    return queries.for_requests(top_docs.select("query_key", "doc_id", "score", "rank"))


def _add_vectors(left: DataFrame, right: DataFrame, key_col: str) -> DataFrame:
    combined = left.select(key_col, "term", "weight").union(
        right.select(key_col, "term", "weight")
    )
    return combined.groupBy(key_col, "term").agg(expr("sum(weight) AS weight"))
