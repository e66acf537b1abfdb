"""Pre-filter to the requested terms before any sort or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from termweave.functions.text import sql_string_literal
from termweave.scaling import BloomFilter, sized
from termweave.scaling.bloom import KeyPredicate

# Up to this many terms are inlined as an IN list, which lets a Parquet scan skip pages.
MAX_LISTED_TERMS = 1000


class TermFilter:
    """A shuffle-free term membership filter for rows or for a document's ``words`` array.

    Uses an IN list for small term sets and a bounded-size Bloom filter for larger ones.
    The Bloom filter allows false positives, so it reduces the input to a join on ``term`` but
    never replaces that join.
    """

    def __init__(self, terms_df: DataFrame):
        """Build the filter from the ``term`` column of ``terms_df``, which should be cheap to read."""
        distinct_terms = terms_df.select("term").where("term IS NOT NULL").distinct()
        head = distinct_terms.take(MAX_LISTED_TERMS + 1)
        if len(head) <= MAX_LISTED_TERMS:
            self._listed = f"IN ({', '.join(sql_string_literal(row.term) for row in head) or 'NULL'})"
        else:
            self._listed = None
            self._table = sized(distinct_terms)
            self._bloom = BloomFilter(self._table)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a requested ``term``, possibly with false positives."""
        if self._listed:
            return rows.where(f"term {self._listed}")
        return self._bloom.apply(rows, "term")

    def apply_exactly(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a requested ``term``. May shuffle, so avoid skewed terms."""
        filtered = self.apply(rows)
        return (
            filtered
            if self._listed
            else filtered.join(self._table.join_side(), "term", "left_semi")
        )

    def within_words(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """Return the rows and a ``term_test`` predicate matching the requested terms in ``words``.

        The predicate may match false positives. Other words may be set to NULL, but positions
        are preserved.
        """
        if self._listed:
            return rows, self._listed

        def mask_words(predicate: KeyPredicate) -> str:
            return f"transform(words, word -> if({predicate('word')}, word, NULL))"

        return self._bloom.derive(rows, "words", mask_words), "IS NOT NULL"

    def holders(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a requested term in ``words``, possibly with false positives."""

        def wrap_if_matched(predicate: KeyPredicate) -> str:
            has_match = (
                f"exists(all_words, word -> word IS NOT NULL AND {predicate('word')})"
            )
            return f"filter(array(words), all_words -> {has_match})"

        if self._listed:
            wrapped = rows.withColumn(
                "words", expr(wrap_if_matched(lambda w: f"{w} {self._listed}"))
            )
        else:
            wrapped = self._bloom.derive(rows, "words", wrap_if_matched)
        # An explicit filter, or the one Spark infers when exploding a bare column, would re-tokenize.
        return wrapped.withColumn("words", explode(F.slice("words", 1, 1)))
