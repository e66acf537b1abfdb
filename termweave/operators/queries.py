"""Parse tables of queries into clauses and compute their term weights."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
)

from termweave.functions import weights as W
from termweave.functions.arrays import term_counts
from termweave.functions.clauses import (
    is_exit_command,
    literal_phrase_clauses,
    positive_terms,
    parse_query,
)
from termweave.operators.index import Index
from termweave.operators.term_filter import TermFilter
from termweave.scaling import Sized, lookup, side_by_side, sized
from termweave.scaling.settings import rows_per_task

# Up to this many requests, fanning results out to duplicate requests cannot overload a task.
_MAX_SMALL_BATCH_REQUESTS = 1000
_VECTOR_FIELDS = ("df", "term", "tf", "log_tf", "idf", "tf_idf")


class Queries:
    """A table of requests, deduplicated into distinct queries.

    Requests with the same clauses share a ``query_key``. Operators work per key, so even a heavily
    repeated query is evaluated once; ``for_requests`` joins the results back to the requests.
    """

    def __init__(self, requests: DataFrame, clauses: Column):
        """``clauses`` computes ``array<struct<negated, terms>>`` from a row of ``requests``."""
        key = expr("unhex(left(sha2(to_json(clauses), 256), 32))")
        self._parsed = requests.withColumn("clauses", clauses).withColumn(
            "query_key", key
        )

    @classmethod
    def parse(cls, requests: DataFrame, column: str = "query") -> Queries:
        """Parse requests whose ``column`` contains phrases joined by ``AND`` and ``AND NOT``."""
        return cls(requests, parse_query(column))

    @classmethod
    def phrases(cls, requests: DataFrame, column: str = "text") -> Queries:
        """Treat each request's ``column`` as one literal phrase, without parsing operators."""
        return cls(requests, literal_phrase_clauses(column))

    @classmethod
    def single(cls, spark: SparkSession, query: str) -> Queries:
        """Create a single request with a ``query`` column."""
        return cls.parse(
            spark.range(1, numPartitions=1).select(lit(query).alias("query"))
        )

    @property
    def requests(self) -> DataFrame:
        """The input rows with their ``query_key``."""
        return self._keyed.frame.drop("clauses")

    @property
    def distinct(self) -> DataFrame:
        """``query_key`` and ``clauses`` of each distinct query."""
        return self._keyed.frame.select("query_key", "clauses").distinct()

    @property
    def are_many(self) -> bool:
        """Whether there are too many requests to produce a row per query and candidate document."""
        return are_many(self._parsed.sparkSession, self._keyed.n_rows)

    @cached_property
    def term_filter(self) -> TermFilter:
        """A filter for the terms of all clauses, including negated ones."""
        return TermFilter(
            self._keyed.frame.selectExpr("explode(flatten(clauses.terms)) AS term")
        )

    def for_requests(
        self, results: DataFrame, keep_unanswered: bool = False
    ) -> DataFrame:
        """Join results per ``query_key`` to every request with that key."""
        if _is_small_batch(self._keyed) and not keep_unanswered:
            return results.join(broadcast(self.requests), "query_key").drop("query_key")
        how = "left" if keep_unanswered else "inner"
        return lookup(self.requests, sized(results), ["query_key"], how).drop(
            "query_key"
        )

    @cached_property
    def _keyed(self) -> Sized:
        keyed = sized(self._parsed)
        # With a single partition, grouping the queries or their terms avoids a shuffle.
        return (
            keyed.narrowed(keyed.frame.coalesce(1)) if _is_small_batch(keyed) else keyed
        )


def are_many(spark: SparkSession, n_searches: int) -> bool:
    """Return whether ``n_searches`` is large enough to use ``termweave.operators.bulk``."""
    return n_searches > min(_MAX_SMALL_BATCH_REQUESTS, rows_per_task(spark))


def _is_small_batch(requests: Sized) -> bool:
    return requests.is_small and requests.n_rows <= _MAX_SMALL_BATCH_REQUESTS


def logged_queries(log: DataFrame) -> DataFrame:
    """Return the searches in a batch or streaming query log, deduplicated by ``query_id``."""
    searches = log.where(isnotnull("query") & ~is_exit_command("query"))
    return searches.dropDuplicates(["query_id"])


def clause_rows(requests: DataFrame, column: str = "query") -> DataFrame:
    """Return one row per clause, with a 1-based ``clause_no``, ``negated`` and ``terms``."""
    passthrough_cols = [name for name in requests.columns if name != column]
    clauses = posexplode(parse_query(column)).alias("nth", "clause")
    return requests.select(*passthrough_cols, clauses).selectExpr(
        *passthrough_cols, "nth + 1 AS clause_no", "clause.negated", "clause.terms"
    )


def weigh_queries(index: Index, queries: Queries) -> DataFrame:
    """Return one row per distinct query, with its ``clauses``, ``query_length`` and ``vector``.

    The vector is an ``array<struct<df, term, tf, log_tf, idf, tf_idf, weight>>`` over the distinct
    terms of the positive clauses, rarest first. Unknown terms have ``df`` and ``idf`` 0.
    """
    _, term_filter = side_by_side(
        index.spark, lambda: index.terms, lambda: queries.term_filter
    )
    with_terms = queries.distinct.withColumn("pooled", positive_terms("clauses"))
    exploded_counts = posexplode_outer(term_counts("pooled")).alias("nth", "counted")
    # Keep the clauses only on a query's first row, to avoid copying a long query once per term.
    query_terms = with_terms.select("*", exploded_counts).selectExpr(
        "query_key", "if(coalesce(nth, 0) = 0, clauses, NULL) AS clauses", "counted.*"
    )
    term_stats = lookup(query_terms, index.terms_for(term_filter), ["term"], "left")
    log_tf = W.log_tf("tf")
    entry = f"struct({', '.join(_VECTOR_FIELDS)})"
    fields = ", ".join(f"t.{name} AS {name}" for name in _VECTOR_FIELDS)
    weight = "coalesce(try_divide(t.tf_idf, query_length), 0) AS weight"
    return (
        term_stats.fillna(0, ["df", "idf"])
        .withColumns({"log_tf": log_tf, "tf_idf": log_tf * col("idf")})
        .groupBy("query_key")
        .agg(
            expr("any_value(clauses, true) AS clauses"),
            expr("sqrt(coalesce(sum(tf_idf * tf_idf), 0)) AS query_length"),
            expr(
                f"sort_array(collect_list(if(term IS NULL, NULL, {entry}))) AS vector"
            ),
        )
        .withColumn(
            "vector", expr(f"transform(vector, t -> struct({fields}, {weight}))")
        )
    )


def query_vectors(index: Index, queries: Queries) -> DataFrame:
    """Explode the vectors from ``weigh_queries`` into one row per ``query_key`` and ``term``."""
    return weigh_queries(index, queries).selectExpr(
        "query_key", "query_length", "inline(vector)"
    )
