"""File name expressions for filtering, labelling and sorting documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, endswith, expr, lit, replace, startswith

DOCUMENT_ENDING = ".txt"


def has_document_ending(name: Column | str) -> Column:
    """Check whether the file name has the ``.txt`` extension (case-sensitive)."""
    return endswith(name, lit(DOCUMENT_ENDING))


def is_hidden(name: Column | str) -> Column:
    """Check whether the file name starts with a dot or an underscore."""
    return startswith(name, lit(".")) | startswith(name, lit("_"))


def is_document(name: Column | str) -> Column:
    """Check whether a file with this name should be indexed."""
    return has_document_ending(name) & ~is_hidden(name)


def label(doc_id: str) -> Column:
    """Return the report label: ``d`` followed by the id with every ``.txt`` removed."""
    return concat(lit("d"), replace(col(doc_id).cast("string"), lit(DOCUMENT_ENDING)))


def natural_sort_key(name: str) -> Column:
    """Build a case-insensitive natural sort key, so ``2.txt`` sorts before ``10.txt``.

    Each run of digits is encoded as a marker that sorts before any text, followed by the number's
    length and digits, so numbers of any size compare by value. ``07.txt`` and ``7.txt`` get the
    same key.
    """
    digits = "trim(LEADING '0' FROM piece)"
    numeric_key = (
        f"char(0) || length(string(length({digits}))) || length({digits}) || {digits}"
    )
    text_key = "replace(piece, char(0), char(0) || '~')"
    encoded = f"if(contains('0123456789', left(piece, 1)), {numeric_key}, {text_key})"
    segments = f"regexp_extract_all(lower({name}), '[0-9]+|[^0-9]+', 0)"
    return expr(f"array_join(transform({segments}, piece -> {encoded}), '')")
