"""Parsing and formatting for the query language: phrases joined by ``AND`` and ``AND NOT``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    equal_null,
    expr,
    flatten,
    format_string,
    lit,
    lower,
    transform,
    when,
)

from termweave.functions.text import TOKEN_PATTERN, WHITE_SPACE, sql_string_literal

# Query language keywords. Operators must be uppercase and delimited by ASCII spaces.
AND = " AND "
NOT = "NOT "
QUOTES = "'\""
EXIT = "exit"


def parse_query(query: str) -> Column:
    """Parse a query into ``array<struct<negated, terms>>``, one element per ``AND`` clause.

    A null query yields an empty array. Surrounding quotes are stripped and have no other effect,
    since each clause is always treated as a single phrase.
    """
    whitespace = sql_string_literal(WHITE_SPACE)
    raw_clauses = (
        f"transform(split({query}, '{AND}'), piece -> btrim(piece, {whitespace}))"
    )
    negated = f"startswith(piece, '{NOT}')"
    raw_phrase = (
        f"if({negated}, btrim(substr(piece, {len(NOT) + 1}), {whitespace}), piece)"
    )
    clause = _clause_sql(negated, f"btrim({raw_phrase}, {sql_string_literal(QUOTES)})")
    return expr(f"transform(coalesce({raw_clauses}, array()), piece -> {clause})")


def literal_phrase_clauses(text: str) -> Column:
    """Build a single-clause array for ``text``, treating operators and quotes as literal text."""
    return expr(f"array({_clause_sql('false', text)})")


def format_query(clauses: str) -> Column:
    """Format clauses as a query string that round-trips through ``parse_query``.

    A phrase is quoted only if it is empty or would otherwise lose a leading or trailing quote.
    """

    def format_clause(clause: Column) -> Column:
        phrase = array_join(clause["terms"], " ")
        escaped = (
            when(phrase == "", "''")
            .when(btrim(phrase, lit(QUOTES)) != phrase, format_string("' %s '", phrase))
            .otherwise(phrase)
        )
        return concat(when(clause["negated"], NOT).otherwise(""), escaped)

    return array_join(transform(clauses, format_clause), AND)


def positive_terms(clauses: Column | str) -> Column:
    """Return the terms of all non-negated clauses, including duplicates."""
    return flatten(F.filter(clauses, lambda clause: ~clause["negated"])["terms"])


def is_exit_command(line: Column | str) -> Column:
    """Check whether an input line ends the interactive session."""
    return equal_null(lower(line), lit(EXIT))


def _clause_sql(negated: str, phrase: str) -> str:
    terms = f"regexp_extract_all(lower(coalesce({phrase}, '')), {sql_string_literal(TOKEN_PATTERN)}, 0)"
    return f"struct({negated} AS negated, {terms} AS terms)"
