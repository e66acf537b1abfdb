"""Equi-joins on potentially skewed keys, such as a common term or a popular query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.types import AtomicType, DataType, StructType

from termweave.scaling.scratch import checkpoint_by
from termweave.scaling.settings import broadcast_bytes, rows_per_task, task_count
from termweave.scaling.sizing import Sized, row_bytes, sized


def lookup(
    rows: DataFrame,
    table: Sized,
    on: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting it if small and salting hot keys otherwise.

    The salted join reads ``rows`` twice, so they should be cheap to recompute.
    """
    if table.is_small:
        return rows.join(broadcast(table.frame), list(on), how)
    return salted_join(rows, table.frame, on, how, strategy)


class WideRows:
    """Joins wide rows to several tables on the same key while shuffling the rows at most once.

    Small tables are broadcast. The first join to a large table partitions the rows by key and
    checkpoints them, and later joins reuse that partitioning. Rows with hot keys are excluded and
    joined separately, with salting if needed.
    """

    def __init__(self, frame: DataFrame, on: Sequence[str]):
        self.frame, self._on = frame, list(on)

    def lookup(self, table: Sized, how: str = "inner") -> DataFrame:
        """Join to a ``table`` with one row per key."""
        if table.is_small:
            return lookup(self.frame, table, self._on, how)
        joined = self._dealt.join(table.frame.hint("merge"), self._on, how)
        if not self._hot_keys.n_rows:
            return joined
        hot_left, hot_right = (
            self._by_heat(side, "left_semi") for side in (self.frame, table.frame)
        )
        return joined.unionByName(lookup(hot_left, sized(hot_right), self._on, how))

    @cached_property
    def _hot_keys(self) -> Sized:
        is_hot = count("*") > rows_per_task(self.frame.sparkSession)
        flagged_keys = self.frame.groupBy(*self._on).agg(is_hot.alias("_is_hot"))
        return sized(flagged_keys.where("_is_hot").select(*self._on))

    @cached_property
    def _dealt(self) -> DataFrame:
        return checkpoint_by(self._by_heat(self.frame, "left_anti"), *self._on)

    def _by_heat(self, rows: DataFrame, how: str) -> DataFrame:
        return lookup(rows, self._hot_keys, self._on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join that salts each hot key across a grid of task-sized cells.

    Each left row is replicated across one grid row and each right row across one grid column, so
    every pair is joined in exactly one cell. Hot keys are detected by output row count. This also
    catches many-to-many keys, which adaptive query execution misses because their input is small.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``strategy`` is ``merge``
    or ``shuffle_hash``.
    """
    on = list(on)
    grids = sized(_hot_key_grids(left, right, on, split_right=how == "inner"))
    if not grids.n_rows:
        return left.join(right.hint(strategy), on, how)

    def add_salt(side: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        hash_args = ", ".join(
            f"`{f.name}`" for f in side.schema if _is_flat(f.dataType)
        )
        return (
            side.join(grids.join_side(), on, "left")
            .selectExpr(
                *(f"`{name}`" for name in side.columns),
                f"pmod(xxhash64({hash_args}), coalesce({hash_col}s, 1)) AS {hash_col}",
                f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
            )
            .repartition(task_count(side.sparkSession), *salted_keys)
        )

    salted_keys = [*on, "_grid_row", "_grid_column"]
    salted_left = add_salt(left, "_grid_row", "_grid_column")
    salted_right = add_salt(right, "_grid_column", "_grid_row")
    return salted_left.join(salted_right.hint(strategy), salted_keys, how).drop(
        "_grid_row", "_grid_column"
    )


def _is_flat(data_type: DataType) -> bool:
    """Return whether a type contains only atomic values and is therefore cheap to hash."""
    if isinstance(data_type, StructType):
        return all(_is_flat(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType)


def _hot_key_grids(
    left: DataFrame, right: DataFrame, on: list[str], split_right: bool
) -> DataFrame:
    """Compute the salt grid dimensions that minimize row replication for each hot key."""
    left_counts = left.groupBy(*on).agg(expr("double(count(1)) AS _n_left"))
    right_counts = right.groupBy(*on).agg(expr("double(count(1)) AS _n_right"))
    width_expr = (
        "least(_cells, ceil(sqrt(_cells * _n_right / _n_left)))"
        if split_right
        else "1L"
    )
    return (
        left_counts.join(right_counts.hint("merge"), on, "full")
        .fillna(1.0, ["_n_left", "_n_right"])
        .selectExpr(
            "*",
            f"ceil(_n_left * _n_right / {rows_per_task(left.sparkSession)}) AS _cells",
        )
        .where("_cells > 1")
        .selectExpr(
            *on,
            f"{width_expr} AS _grid_columns",
            f"ceil(_cells / {width_expr}) AS _grid_rows",
        )
    )


def join_by_frequency(
    rows: DataFrame,
    table: Sized,
    on: Sequence[str],
    frequency_col: str,
    put_back: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner join to a table with unique keys, where ``frequency_col`` bounds each key's row count.

    If the whole table is too large to broadcast, its most frequent keys are broadcast separately.
    For terms, this avoids shuffling most rows and leaves no hot keys in the remaining shuffle join.
    ``put_back`` is applied to the rows that may have been shuffled. If it restores the partitioning
    of ``rows``, the whole result keeps that partitioning.
    """
    on = list(on)
    if table.is_small:
        return rows.join(broadcast(table.frame), on)
    cutoff = _broadcast_cutoff(table.frame, frequency_col)
    if cutoff is None:
        return put_back(rows.join(table.join_side(), on))
    head = table.frame.where(f"{frequency_col} >= {cutoff}")
    tail = table.narrowed(table.frame.where(f"{frequency_col} < {cutoff}"))
    tail_rows = rows.join(broadcast(head.select(*on)), on, "left_anti")
    return rows.join(broadcast(head), on).unionByName(
        put_back(tail_rows.join(tail.join_side(), on))
    )


def _broadcast_cutoff(table: DataFrame, frequency_col: str) -> int | None:
    """Return the lowest power-of-two frequency cutoff whose keys fit in a broadcast, or None."""
    bucket_sizes = (
        table.where(f"{frequency_col} > 0")
        .groupBy(expr(f"length(bin({frequency_col})) - 1"))
        .agg(expr(f"sum({row_bytes(table.schema)})"))
        .collect()
    )
    cutoff = None
    remaining_bytes = broadcast_bytes(table.sparkSession)
    for exponent, n_bytes in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            break
        cutoff = 2**exponent
    return cutoff
