"""Match queries against documents.

All queries are matched in one pass over the documents. Each document is one row that lists its
terms with their positions. It is joined only to the queries whose rarest term it contains, and each
pair is evaluated within that row. The work follows the documents' partitioning, so neither a common
term nor a broad query causes skew, and nothing is shuffled as long as the queries and document
lengths can be broadcast. Otherwise, only the query-term entries of candidate documents are
shuffled, and a stored index avoids even that.
"""

from __future__ import annotations

from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, inline

from termweave.functions.positions import (
    has_all_phrases,
    is_excluded,
    phrase_starts,
    shortest_covering_span,
)
from termweave.operators.index import Index
from termweave.operators.queries import Queries, clause_rows, weigh_queries
from termweave.operators.term_filter import TermFilter
from termweave.scaling import Sized, checkpoint, salted_join, sized

# Queries with up to this many distinct terms use per-term lookups; see ``_query_entries_sql``.
_SHORT_QUERY_TERMS = 8
_PASSTHROUGH_COLUMNS = ("query_key", "doc_id", "doc_length", "clauses", "vector")


class Matcher:
    """Matches a table of queries against an index.

    Results have one row per ``query_key`` and ``doc_id``. They include the query's ``clauses``
    and ``vector`` (see ``weigh_queries``) and ``positions``, which maps each query term to its
    positions in the document, or to null.
    """

    def __init__(self, index: Index, queries: Queries):
        self.index = index
        self.queries = queries

    @cached_property
    def weighed(self) -> Sized:
        """The weighted queries, with ``n_candidates``, the rarest term's document frequency."""
        vectors = weigh_queries(self.index, self.queries)
        return sized(
            vectors.selectExpr("*", "coalesce(get(vector, 0).df, 0) AS n_candidates"),
            n_candidates="coalesce(sum(n_candidates), 0)",
        )

    def candidates(
        self, condition: str = "true", with_lengths: bool = False
    ) -> DataFrame:
        """Join the weighted queries that meet ``condition`` to documents with their rarest term.

        ``with_lengths`` adds ``doc_length`` to each document before the query join fans it out.
        """
        queries = self.weighed.frame.where(
            f"n_candidates > 0 AND ({condition})"
        ).selectExpr(
            "*",
            "get(vector, 0).term AS rarest",
            "array_distinct(flatten(clauses.terms)) AS wanted",
        )
        get_anchors = cache(lambda: TermFilter(queries.selectExpr("rarest AS term")))
        doc_stats = self.index.documents if with_lengths else None
        shuffle_free = self.weighed.is_small and (
            not doc_stats or doc_stats.joins_in_place
        )
        # Skip pruning when documents are candidates for many queries and no shuffle is needed.
        is_broad = self.weighed.totals["n_candidates"] >= 4 * self.index.n_documents
        term_filter = self.queries.term_filter
        documents = self.index.entries_for(
            term_filter, None if is_broad and shuffle_free else get_anchors()
        )
        if doc_stats:
            lengths = doc_stats.narrowed(doc_stats.frame.select("doc_id", "doc_length"))
            documents = documents.join(lengths.join_side(), "doc_id")
        documents = documents.selectExpr(
            "*", "transform(entries, entry -> xxhash64(entry.term)) AS hashes"
        ).selectExpr(
            "*", "size(array_distinct(hashes)) = size(hashes) AS hashes_differ"
        )
        if self.weighed.is_small:
            doc_terms = documents.selectExpr("*", "explode(entries.term) AS rarest")
            return doc_terms.join(broadcast(queries), "rarest")
        candidate_pairs = salted_join(self._holders(get_anchors()), queries, ["rarest"])
        return candidate_pairs.join(documents.hint("merge"), "doc_id")

    def with_all_terms(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return the candidates containing every term of the positive clauses, in any order."""
        candidates = self.candidates() if candidates is None else candidates
        passthrough_cols = [
            name for name in _PASSTHROUGH_COLUMNS if name in candidates.columns
        ]
        positions_by_term = "map_from_entries(array_compact(entries))"
        # Both steps use generators, so later filters cannot be pushed below or re-evaluate them.
        return (
            candidates.selectExpr(
                *passthrough_cols, f"{_query_entries_sql()} AS entries"
            )
            .selectExpr(
                *passthrough_cols, f"explode(array({positions_by_term})) AS positions"
            )
            .where("forall(vector, t -> positions[t.term] IS NOT NULL)")
        )

    def matches(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return the candidates containing every positive clause as a phrase and no negated one."""
        return self.with_all_terms(candidates).where(has_all_phrases() & ~is_excluded())

    def match_counts(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return ``n_matches`` for each ``query_key`` with at least one match."""
        return (
            self.matches(candidates)
            .groupBy("query_key")
            .agg(expr("count(1) AS n_matches"))
        )

    def _holders(self, anchors: TermFilter) -> DataFrame:
        """Return each ``rarest`` query term with the ``doc_id`` of every document containing it."""
        # Alias both columns to avoid ambiguous references when joining back to the index.
        doc_terms = self.index.counts_for(anchors).selectExpr(
            "term AS rarest", "doc_id AS doc_id"
        )
        return checkpoint(doc_terms)


def match_all_terms(index: Index, requests: DataFrame) -> DataFrame:
    """Match each request clause to the documents that contain all its terms, in any order."""
    clauses = _clauses_as_queries(requests)
    matches = Matcher(index, clauses).with_all_terms()
    return clauses.for_requests(matches.select("query_key", "doc_id"))


def match_phrases(index: Index, requests: DataFrame) -> DataFrame:
    """Match each clause as a phrase, with ``n_occurrences`` and ``first_position`` per document."""
    clauses = _clauses_as_queries(requests)
    matches = (
        Matcher(index, clauses)
        .with_all_terms()
        .withColumn("starts", phrase_starts("clauses[0].terms"))
        .selectExpr(
            "query_key",
            "doc_id",
            "bigint(size(starts)) AS n_occurrences",
            "array_min(starts) AS first_position",
        )
        .where("n_occurrences > 0")
    )
    return clauses.for_requests(matches)


def match_boolean(index: Index, queries: Queries) -> DataFrame:
    """Find documents with all of a query's phrases; ``excluded`` flags negated-clause matches."""
    matches = Matcher(index, queries).with_all_terms().where(has_all_phrases())
    flagged = matches.select("query_key", "doc_id", is_excluded().alias("excluded"))
    return queries.for_requests(flagged)


def match_nearby(index: Index, queries: Queries, max_span: int) -> DataFrame:
    """Find documents with a query's terms (two or more) within ``max_span`` tokens, in any order.

    ``span`` and ``first_position`` describe the shortest covering span. Negations still apply.
    """
    shortest_span = shortest_covering_span("vector.term")
    valid_spans = F.filter(array(shortest_span), lambda x: x["span"] <= max_span)
    matches = (
        Matcher(index, queries)
        .with_all_terms()
        .where(f"size(vector) BETWEEN 2 AND {max_span}")
        .where(~is_excluded())
        .select("query_key", "doc_id", inline(valid_spans))
    )
    return queries.for_requests(matches)


def _query_entries_sql() -> str:
    """Build the SQL expression that selects a document's entries for a query's terms.

    Lambdas run outside Spark's generated code, which requires copying rows. So the entries are
    first pruned with plain lookups, which scan hashes because that is many times faster than
    scanning terms. Long queries and documents with a hash collision fall back to all entries, but
    only if the document contains the query's few rarest terms.
    """

    def build_index_sql(term: str) -> str:
        return f"int(array_position(hashes, if({term} IS NULL, NULL, xxhash64({term})))) - 1"

    lookups = ", ".join(
        f"get(entries, {build_index_sql(f'get(wanted, {n})')})"
        for n in range(_SHORT_QUERY_TERMS)
    )
    any_missing = " OR ".join(
        f"{build_index_sql(f'get(vector, {n}).term')} < 0" for n in (1, 2, 3)
    )
    return f"""explode(
        CASE WHEN size(wanted) <= {_SHORT_QUERY_TERMS} AND hashes_differ THEN array(array({lookups}))
             WHEN {any_missing} THEN NULL
             ELSE array(entries) END)"""


def _clauses_as_queries(requests: DataFrame) -> Queries:
    return Queries(
        clause_rows(requests), expr("array(struct(false AS negated, terms))")
    )
