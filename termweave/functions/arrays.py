"""Per-row array aggregations that build a text's postings without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def term_counts(terms: str) -> Column:
    """Count each distinct element of ``terms``, returning ``array<struct<term, tf>>``."""
    agg_expr = "struct(items[start] AS term, bigint(stop - start) AS tf)"
    return _aggregate_runs(f"sort_array({terms})", "", agg_expr)


def term_positions(terms: str, term_predicate: str | None = None) -> Column:
    """Collect each distinct term's 1-based positions as ``array<struct<term, positions>>``.

    ``term_predicate`` is a SQL predicate without its left operand, such as ``IN ('a', 'b')``.
    Non-matching terms are filtered out before sorting.
    """
    indexed_terms = (
        f"transform({terms}, (term, i) -> struct(term AS term, i + 1 AS position))"
    )
    if term_predicate:
        matching_indices = (
            f"filter(sequence(0, size({terms})), i -> get({terms}, i) {term_predicate})"
        )
        indexed_terms = f"transform({matching_indices}, i -> struct({terms}[i] AS term, i + 1 AS position))"
    positions = "transform(sequence(start, stop - 1), i -> items[i].position)"
    agg_expr = f"struct(items[start].term AS term, {positions} AS positions)"
    return _aggregate_runs(f"sort_array({indexed_terms})", ".term", agg_expr)


def word_bigrams(words: str) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    next_words = f"slice({words}, 2, size({words}))"
    return expr(f"transform({next_words}, (second, i) -> {words}[i] || ' ' || second)")


def _aggregate_runs(sorted_array: str, key: str, agg_expr: str) -> Column:
    """Evaluate ``agg_expr`` on each run ``items[start:stop]`` of equal keys in a sorted array."""
    key_changed = f"NOT get(items, i){key} <=> get(items, i - 1){key}"
    boundaries = f"filter(sequence(0, size(items)), i -> {key_changed})"
    starts = "slice(cuts, 1, greatest(size(cuts) - 1, 0))"
    stops = "slice(cuts, 2, size(cuts))"
    runs = f"zip_with({starts}, {stops}, (start, stop) -> {agg_expr})"
    return expr(let("items", sorted_array, let("cuts", boundaries, runs)))
