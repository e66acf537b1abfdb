"""Frequent phrase mining across documents. A phrase is stored as space-separated terms."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from termweave.functions.arrays import term_counts, word_bigrams
from termweave.functions.text import has_token
from termweave.operators.corpus import split_into_words
from termweave.scaling import checkpoint, lookup, sized

PAIR_TERMS = (
    "substring_index(pair, ' ', 1) AS first_term",
    "substring_index(pair, ' ', -1) AS second_term",
)


def two_word_phrases(corpus: DataFrame, min_documents: int) -> DataFrame:
    """Return the bigrams that occur in at least ``min_documents`` documents.

    ``lift`` is the ratio of a bigram's count to its expected count if its terms were independent.
    """
    bigrams = sized(
        split_into_words(corpus)
        .select(word_bigrams("words").alias("pairs"))
        .select(inline(term_counts("pairs")).alias("pair", "tf"))
        .groupBy("pair")
        .agg(expr("count(1) AS df"), expr("sum(tf) AS n_occurrences"))
        .selectExpr(*PAIR_TERMS, "df", "n_occurrences"),
        n_pairs="coalesce(sum(n_occurrences), 0)",
    )
    frequent = bigrams.frame.where(f"df >= {min_documents}")
    for side in ("first", "second"):
        total = expr(f"sum(n_occurrences) AS n_as_{side}")
        term_totals = sized(bigrams.frame.groupBy(f"{side}_term").agg(total))
        frequent = lookup(frequent, term_totals, [f"{side}_term"])
    lift = f"n_occurrences / n_as_first * {bigrams.totals['n_pairs']} / n_as_second"
    return frequent.selectExpr(*bigrams.frame.columns, f"{lift} AS lift")


def frequent_phrases(
    corpus: DataFrame, min_documents: int, min_fraction: float
) -> DataFrame:
    """Return every frequent ``phrase`` of two or more terms, with its ``n_terms`` and ``df``.

    A phrase is frequent if it occurs in at least ``min_documents`` documents and in at least
    ``min_fraction`` of the indexed documents.

    A phrase can be frequent only if its subphrases are (the Apriori property). Each iteration
    keeps only the start positions of frequent phrases of the current length, then merges the
    overlapping ones into phrases up to twice as long. A 1,000-term phrase takes ten iterations,
    over progressively less data.
    """
    n_documents = corpus.where(has_token("text")).count()
    min_support = max(
        min_documents, math.ceil(Fraction(str(min_fraction)) * n_documents)
    )
    bigrams = split_into_words(corpus).select(
        "doc_id", lit(1).alias("n_copies"), word_bigrams("words").alias("pairs")
    )
    candidates = bigrams.selectExpr(
        "n_copies", "explode(array_distinct(pairs)) AS phrase"
    )
    occurrences = bigrams.selectExpr(
        "doc_id", "n_copies", "posexplode_outer(pairs) AS (at, phrase)"
    )
    length, levels = 2, []
    while True:
        frequent = sized(
            candidates.groupBy("phrase")
            .agg(expr("sum(n_copies) AS df"))
            .where(f"df >= {min_support}")
            .selectExpr("phrase", "size(split(phrase, ' ')) AS n_terms", "df"),
            longest="max(n_terms)",
        )
        levels.append(frequent.frame)
        if frequent.totals["longest"] != length:
            return reduce(DataFrame.union, levels)
        starts = _group_starts_by_document(
            lookup(occurrences, frequent, ["phrase"], "left_semi")
        )
        candidates = (
            _extend_phrases(starts, 1, length)
            .select("phrase", "doc_id", "n_copies")
            .distinct()
        )
        occurrences = _extend_phrases(starts, length, length)
        length *= 2


def _group_starts_by_document(occurrences: DataFrame) -> DataFrame:
    """Collect sorted ``starts`` per document, merging documents whose ``starts`` are identical."""
    return checkpoint(
        occurrences.groupBy("doc_id", "n_copies")
        .agg(expr("sort_array(collect_list(struct(at, phrase))) AS starts"))
        .groupBy("starts")
        .agg(expr("min(doc_id) AS doc_id"), expr("sum(n_copies) AS n_copies"))
    )


def _extend_phrases(starts: DataFrame, min_extra: int, max_extra: int) -> DataFrame:
    """Extend phrases by ``min_extra`` to ``max_extra`` terms along consecutive start positions.

    Returns one row per extended ``phrase``. Rows are exploded before the strings are built, so no
    row contains more than one long phrase.
    """
    suffix = "substring_index(starts[i + extra].phrase, ' ', -extra)"
    return (
        starts.selectExpr("*", "posexplode(starts) AS (i, head)")
        .selectExpr("*", f"explode(sequence({min_extra}, {max_extra})) AS extra")
        .where("get(starts, i + extra).at = head.at + extra")
        .selectExpr(
            "doc_id", "n_copies", "head.at", f"head.phrase || ' ' || {suffix} AS phrase"
        )
    )
