"""Query refinement: find terms that distinguish a query's matches from the rest of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from termweave.functions.text import terms
from termweave.functions.weights import round_for_comparison
from termweave.operators.index import TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries
from termweave.scaling import checkpoint, lookup, sized, top_rows


def narrowing_terms(
    index: TextIndex, queries: Queries, min_matches: int, limit: int
) -> DataFrame:
    """Return each request's top terms to suggest as an ``AND`` or ``AND NOT``, with their ``rank``.

    ``n_with`` is how many of the query's ``n_matches`` contain the ``term``. It must be at least
    ``min_matches``, below ``n_matches`` and higher than expected from the term's ``df``.
    ``association`` is the correlation (phi coefficient), over all documents, between matching the
    query and containing the term.
    """
    matches = checkpoint(
        Matcher(index, queries).matches().select("query_key", "doc_id")
    )
    n_docs = index.n_documents
    match_counts = sized(
        matches.groupBy("query_key")
        .agg(expr("count(1) AS n_matches"))
        .where(f"n_matches > {min_matches} AND n_matches < {n_docs}")
    )
    # Tokenize each document once, within its partition, regardless of how many queries it matches.
    queries_by_doc = sized(
        lookup(matches, match_counts, ["query_key"])
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(query_key, n_matches)) AS matched"))
    )
    term_counts = checkpoint(
        index.corpus.join(queries_by_doc.join_side(), "doc_id")
        .select("matched", explode(array_distinct(terms("text"))).alias("term"))
        .selectExpr("term", "inline(matched)")
        .groupBy("query_key", "n_matches", "term")
        .agg(expr("count(1) AS n_with"))
        .where(f"n_with >= {min_matches} AND n_with < n_matches")
    )
    # Products of two counts can overflow a long, and as doubles their difference may lose its sign.
    numerator = (
        f"{n_docs} * CAST(n_with AS decimal(17)) - df * CAST(n_matches AS decimal(17))"
    )
    denominator = (
        f"sqrt(double(n_matches) * ({n_docs} - n_matches) * df * ({n_docs} - df))"
    )
    scored = (
        lookup(term_counts, index.terms, ["term"])
        .where(f"{numerator} > 0")
        .withColumn("association", expr(f"double({numerator}) / {denominator}"))
    )
    top_terms = top_rows(
        scored.drop("idf"),
        ["query_key"],
        [-round_for_comparison("association"), "term"],
        limit,
    )
    return queries.for_requests(top_terms)
