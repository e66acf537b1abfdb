"""A bounded-size Bloom filter for membership tests inside SQL expressions.

A join can only filter whole rows. This filter is a single array of 64-bit words, so it can also
test individual array elements. Each key sets three bits in one word, so a test takes one lookup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termweave.scaling.scratch import checkpoint
from termweave.scaling.settings import filter_bytes
from termweave.scaling.sizing import Sized

KeyPredicate = Callable[[str], str]
"""Maps a SQL key expression to a SQL predicate."""

_WORDS = "_filter_words"
_WORDS_PER_PAGE = 4096


class BloomFilter:
    """A Bloom filter with no false negatives and a false positive rate of about 1 in 2,000.

    Uses eight bytes per key, capped at ``spark.termweave.filterBytes``. Beyond that cap the false
    positive rate rises. The filter is built in Spark and passed to tasks as a scalar subquery.
    """

    def __init__(self, keys: Sized):
        """``keys`` must have a single column, of the same type as the keys to be tested."""
        spark = keys.frame.sparkSession
        self.n_words = max(1, min(keys.n_rows, filter_bytes(spark) // 8))
        (key_col,) = keys.frame.columns
        bitmasks = keys.frame.selectExpr(
            f"{self._slot(key_col)} AS slot", f"{_bits(key_col)} AS word"
        )
        zero_words = spark.range(self.n_words, numPartitions=1).selectExpr(
            "int(id)", "0L"
        )
        self._words = checkpoint(
            bitmasks.union(zero_words)
            .withColumn("page", expr(f"slot DIV {_WORDS_PER_PAGE}"))
            .repartition("page")
            .groupBy("page", "slot")
            .agg(expr("bit_or(word) AS word"))
            .groupBy("page")
            .agg(expr("sort_array(collect_list(struct(slot, word))).word AS words"))
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(page, words))).words) AS words"
                )
            )
        )

    def apply(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose ``key_col`` may be in the filter, without a join or shuffle."""
        return (
            df.withColumn(_WORDS, self._words.scalar())
            .where(self._passes(key_col))
            .drop(_WORDS)
        )

    def derive(
        self, df: DataFrame, output_col: str, build_expr: Callable[[KeyPredicate], str]
    ) -> DataFrame:
        """Set ``output_col`` to the SQL that ``build_expr`` builds from the membership predicate.

        The expression must use the predicate once and may reference only the computed column it
        replaces, also once. Spark then collapses the two projections and reads the filter in place
        instead of copying it into every row.
        """
        with_words = df.withColumn(_WORDS, self._words.scalar())
        return with_words.withColumn(output_col, expr(build_expr(self._passes))).drop(
            _WORDS
        )

    def _slot(self, key_expr: str) -> str:
        return f"int(pmod(xxhash64({key_expr}), {self.n_words}))"

    def _passes(self, key_expr: str) -> str:
        return f"(~{_WORDS}[{self._slot(key_expr)}] & {_bits(key_expr)}) = 0"


def _bits(key_expr: str) -> str:
    """Return SQL for a key's three-bit mask. Each shift uses only the low six bits of its hash."""
    shifts = (f"shiftleft(1L, hash({seed}{key_expr}))" for seed in ("", "1, ", "2, "))
    return f"({' | '.join(shifts)})"
