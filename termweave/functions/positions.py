"""Phrase and proximity matching on ``positions``, a per-document map from term to positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from termweave.functions.arrays import let


def phrase_starts(phrase: str, positions: str = "positions") -> Column:
    """Return the distinct start positions of all matches of ``phrase``."""
    ends = f"array_distinct({_phrase_ends_sql(phrase, positions)})"
    return expr(f"transform({ends}, at -> at - size({phrase}) + 1)")


def has_all_phrases(clauses: str = "clauses", positions: str = "positions") -> Column:
    """Check whether every positive clause matches as a phrase. Empty phrases never match."""
    ends = _phrase_ends_sql("clause.terms", positions)
    return expr(f"forall({clauses}, clause -> clause.negated OR size({ends}) > 0)")


def is_excluded(clauses: str = "clauses", positions: str = "positions") -> Column:
    """Check whether the document contains the phrase of any negated clause."""
    ends = _phrase_ends_sql("clause.terms", positions)
    return expr(f"exists({clauses}, clause -> clause.negated AND size({ends}) > 0)")


def count_leading_matched_clauses(
    clauses: str = "clauses", positions: str = "positions"
) -> Column:
    """Count the clauses satisfied before the first one that fails.

    A positive clause is satisfied if its phrase is present, and a negated clause if it is absent.
    """
    ends = _phrase_ends_sql("clause.terms", positions)
    satisfied = f"transform({clauses}, clause -> clause.negated != (size({ends}) > 0))"
    return expr(f"array_position(array_append({satisfied}, false), false) - 1")


def first_match(clauses: str = "clauses", positions: str = "positions") -> Column:
    """Return a struct with the ``position`` and ``width`` of the earliest positive clause match.

    Ties are broken in favour of the longest phrase.
    """
    start = f"array_min({_phrase_ends_sql('phrase', positions)}) - size(phrase) + 1"
    hit = f"struct({start} AS position, -size(phrase) AS shortness, size(phrase) AS width)"
    phrases = f"filter({clauses}, clause -> NOT clause.negated).terms"
    return expr(f"array_min(transform({phrases}, phrase -> {hit}))")


def shortest_covering_span(words: str, positions: str = "positions") -> Column:
    """Return ``struct<span, first_position>`` for the shortest window containing all words.

    A single pass over the occurrences tracks each word's last position, or -1 if not yet seen. The
    window ending at an occurrence starts at the minimum of those positions. Ties are broken in
    favour of the earliest window.
    """
    occurrences = f"""sort_array(flatten(transform({words}, (word, slot) ->
        transform({positions}[word], at -> struct(at AS at, slot AS slot)))))"""
    initial_state = f"""struct(array_repeat(-1, size({words})) AS last_seen,
                       cast(NULL AS struct<span: int, first_position: int>) AS best)"""
    window = "struct(next.at - array_min(seen) + 1 AS span, array_min(seen) AS first_position)"
    merge_expr = let(
        "seen",
        "transform(state.last_seen, (at, slot) -> if(slot = next.slot, next.at, at))",
        f"""struct(seen AS last_seen,
                   least(state.best, if(array_min(seen) >= 0, {window}, NULL)) AS best)""",
    )
    return expr(
        f"aggregate({occurrences}, {initial_state}, (state, next) -> {merge_expr}).best"
    )


def _phrase_ends_sql(phrase: str, positions: str) -> str:
    """Return SQL for the end positions of a phrase, found by intersecting shifted positions."""
    return f"""coalesce(
        aggregate(
            slice({phrase}, 2, size({phrase})),
            {positions}[get({phrase}, 0)],
            (ends, term) -> array_intersect({positions}[term], transform(ends, at -> at + 1))),
        array())"""
