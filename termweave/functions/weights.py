"""Term weighting: SMART ``ltc`` with base-10 logarithms, and Okapi BM25.

Both are described in Manning et al., *Introduction to Information Retrieval*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    ln,
    log10,
    rint,
    try_divide,
    when,
)

# Floating-point sums depend on summation order. Sorting and threshold checks round to this many
# decimal places so that identical documents tie regardless of where their scores were computed.
COMPARISON_DECIMALS = 9


def log_tf(tf: Column | str) -> Column:
    """Compute the sublinear term frequency ``1 + log10(tf)``, for ``tf >= 1``."""
    return log10(tf) + 1


def idf(doc_freq: Column | str, n_documents: Column | int) -> Column:
    """Compute the unsmoothed IDF ``log10(N / doc_freq)``, or null if ``doc_freq`` is 0."""
    return log10(try_divide(lit(n_documents), doc_freq))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bm25_idf(doc_freq: Column, n_documents: int) -> Column:
    """Compute the non-negative variant of BM25's inverse document frequency."""
    return ln(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_tf(
    tf: Column, length_ratio: Column, k1: Column | float, b: Column | float
) -> Column:
    """Compute BM25's saturated term frequency.

    ``length_ratio`` is the document's token count divided by the mean token count.
    """
    return tf * (k1 + 1) / (tf + k1 * (1 - b + b * length_ratio))


def round_for_comparison(value: Column | str) -> Column:
    """Round a score or weight for comparison, avoiding the slow decimal conversion in ``round``."""
    scale = 10.0**COMPARISON_DECIMALS
    return rint((col(value) if isinstance(value, str) else value) * scale) / scale


def format_decimal(value: Column | str) -> Column:
    """Format a number for reports with six decimal places, e.g. ``0.301030``."""
    return format_string("%.6f", value)


def format_int_or_decimal(value: Column) -> Column:
    """Format a number for reports, omitting the decimal places for integer values."""
    floored = floor(value)
    return when(value == floored, floored.cast("string")).otherwise(
        format_decimal(value)
    )
