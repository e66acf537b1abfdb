"""Corpus statistics with bounded error that are cheaper than a full computation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    size,
    spark_partition_id,
)

from termweave.functions.arrays import term_counts, word_bigrams
from termweave.operators.corpus import document_frequencies, split_into_words
from termweave.operators.index import Index
from termweave.operators.matching import Matcher
from termweave.operators.phrases import PAIR_TERMS
from termweave.operators.queries import Queries
from termweave.operators.statistics import with_total
from termweave.scaling import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256
# A frequent-items sketch tracking k items has an error of at most this factor * stream length / k.
_SKETCH_ERROR_FACTOR = 3.5


def vocabulary_size(corpus: DataFrame, collection: str) -> DataFrame:
    """Compute exact ``n_tokens`` and approximate distinct ``n_terms`` and ``n_pairs`` in one pass.

    Returns one row per collection plus a total row. Only sketches are shuffled, never terms.
    """
    words = split_into_words(corpus).selectExpr(
        collection,
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (term, next)",
    )
    bigram_hash = "if(next IS NULL, NULL, xxhash64(term, next))"
    sketches = checkpoint(
        words.groupBy(collection).agg(
            expr("count(1) AS n_tokens"),
            expr(f"hll_sketch_agg(xxhash64(term), {_HLL_BITS}) AS terms"),
            expr(f"hll_sketch_agg({bigram_hash}, {_HLL_BITS}) AS pairs"),
        )
    )
    total = sketches.selectExpr(
        "coalesce(sum(n_tokens), 0) AS n_tokens",
        "hll_union_agg(terms) AS terms",
        "hll_union_agg(pairs) AS pairs",
    )
    return with_total(sketches, total).selectExpr(
        "* EXCEPT (terms, pairs)",
        "hll_sketch_estimate(terms) AS n_terms",
        "hll_sketch_estimate(pairs) AS n_pairs",
    )


def heavy_pairs(corpus: DataFrame, min_support: float, max_error: float) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``min_support`` (Misra-Gries sketch).

    ``n_occurrences`` never undercounts, and overcounts by at most ``max_error`` of all bigrams. So
    no heavy hitter is missed, and no bigram below ``min_support - max_error`` is returned.
    """
    n_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    max_results = math.ceil(1 / (min_support - max_error))
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        expr("sum(n_pairs) AS n_pairs"),
    ]
    return (
        split_into_words(corpus)
        .select(explode(word_bigrams("words")).alias("pair"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {n_tracked}) AS sketch"),
            expr("count(1) AS n_pairs"),
        )
        # Unlike a global aggregate, grouping by a constant returns no row if there are no bigrams.
        .groupBy(lit(True))
        .agg(*merge_aggs)
        .selectExpr(
            "n_pairs",
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (pair, n_occurrences)",
        )
        .where(f"n_occurrences >= {min_support}D * n_pairs")
        .selectExpr(*PAIR_TERMS, "n_occurrences")
    )


def index_quantiles(corpus: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute quantiles of ``tokens`` per document, ``df`` per term and ``tf`` per posting.

    The values are counts that sum to at most the corpus's T tokens, so there are fewer than
    sqrt(2T) distinct values. Their histogram is mergeable like a sketch and gives exact quantiles.
    """
    document_counts = concat(array(size("words")), term_counts("words")["tf"])
    values = (
        split_into_words(corpus)
        .select(posexplode(document_counts).alias("nth", "value"))
        .selectExpr("if(nth = 0, 'tokens', 'tf') AS measure", "value")
        .where("value > 0")
        .union(document_frequencies(corpus).selectExpr("'df'", "df"))
    )
    return (
        values.groupBy("measure", "value")
        .count()
        .selectExpr(
            "measure",
            "value",
            "sum(count) OVER (PARTITION BY measure ORDER BY value) AS n_up_to",
            "sum(count) OVER (PARTITION BY measure) AS n_values",
        )
        .withColumn("permille", explode(lit(list(permilles))))
        .where("n_up_to * 1000 >= n_values * permille")
        .groupBy("measure", "permille", "n_values")
        .agg(expr("min(value) AS estimate"))
    )


def hit_counts(index: Index, queries: Queries) -> DataFrame:
    """Return every request with its exact ``n_matches``, without scoring or materializing matches.

    Single-term queries use the term's ``df``. All others are counted within the partitions of the
    documents that contain their rarest term.
    """
    matcher = Matcher(index, queries)
    is_single_term = "size(clauses) = 1 AND size(get(clauses, 0).terms) = 1"
    precomputed = matcher.weighed.frame.where(is_single_term).select(
        "query_key", "n_candidates"
    )
    counts = matcher.match_counts(matcher.candidates(f"NOT ({is_single_term})")).union(
        precomputed
    )
    return queries.for_requests(counts, keep_unanswered=True).fillna({"n_matches": 0})
