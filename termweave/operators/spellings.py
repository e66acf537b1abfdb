"""Spelling variants: terms that differ only in accents or surrounding punctuation."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    octet_length,
    regexp_extract,
    when,
)

from termweave.operators.index import Index
from termweave.scaling import checkpoint, join_by_frequency, sized


def term_spellings(index: Index) -> DataFrame:
    """Return each ``term`` that shares its ``base`` with another, with ``n_spellings`` and ``df``.

    The base is the term stripped of accents and of leading and trailing punctuation. ``n_missed``
    counts the documents that a search for the term misses because they only use other spellings.
    """
    normalized = checkpoint(
        index.terms.frame.select("term", _base_form("term").alias("base"), "df")
    )
    shared_bases = sized(
        normalized.where("base != ''")
        .groupBy("base")
        .agg(expr("count(1) AS n_spellings"))
        .where("n_spellings > 1")
    )
    spellings = sized(
        join_by_frequency(normalized, shared_bases, ["base"], "n_spellings")
    )
    doc_counts = sized(
        index.counts_with(spellings)
        .select("doc_id", "base", "n_spellings")
        .distinct()
        .groupBy("base", "n_spellings")
        .agg(expr("count(doc_id) AS n_holders"))
    )
    joined = join_by_frequency(
        spellings.frame, doc_counts, ["base", "n_spellings"], "n_spellings"
    )
    return joined.selectExpr(
        "term", "base", "n_spellings", "df", "n_holders - df AS n_missed"
    )


def _base_form(term_col: str) -> Column:
    # Spark cannot normalize Unicode, so use a UDF. Only non-ASCII terms are sent to Python.
    @arrow_udf("string")
    def strip_accents_udf(terms: pa.Array) -> pa.Array:
        def strip_accents(word: str) -> str:
            stripped = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", word))
            return unicodedata.normalize("NFC", stripped)

        return pa.array(
            [word and strip_accents(word) for word in terms.to_pylist()], pa.string()
        )

    non_ascii = when(octet_length(term_col) > length(term_col), col(term_col))
    unaccented = coalesce(strip_accents_udf(non_ascii), term_col)
    return regexp_extract(unaccented, r"(?s)\P{P}(?:.*\P{P})?", 0)
