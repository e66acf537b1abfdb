"""Row numbers and running sums within groups that may be too large for one task.

Sort keys are always ascending; negate a numeric key to sort it in descending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from termweave.scaling.joins import join_by_frequency
from termweave.scaling.scratch import checkpoint
from termweave.scaling.sizing import sized

Order = Sequence[Column | str]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort like ``orderBy``, but precompute the sort keys to avoid reevaluating expensive ones."""
    sort_keys = _named_keys(order_by)
    return df.withColumns(sort_keys).orderBy(*sort_keys).drop(*sort_keys)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers, like ``row_number``, within groups of any size.

    Rows are range-partitioned and sorted, so a large group spans many tasks. Sampling the range
    boundaries evaluates the last stage of ``df`` an extra time. Group columns must not be null.
    """
    sort_keys = _named_keys(order_by)
    partitioned_df = (
        df.withColumns(sort_keys)
        .repartitionByRange(*group_cols, *sort_keys)
        .sortWithinPartitions(*group_cols, *sort_keys)
        .drop(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _step",
        )
    )
    return number_runs(partitioned_df, group_cols, "_run", "_step", output_col)


def number_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    run_col: str,
    seq_col: str,
    output_col: str,
) -> DataFrame:
    """Assign row numbers within groups that are already split into sorted runs.

    ``run_col`` orders the runs and ``seq_col`` is consecutive within each run. Both are dropped
    from the result. The window processes only one summary row per run.
    """
    if not group_cols:
        single_group_df = df.selectExpr("*", "0 AS _whole")
        return number_runs(
            single_group_df, ["_whole"], run_col, seq_col, output_col
        ).drop("_whole")
    # Checkpoint so that both reads below see the same runs, even after an executor is lost.
    df = checkpoint(df)
    preceding_count = f"sum(_n_rows) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {run_col}) - _n_rows"
    offsets = sized(
        df.groupBy(*group_cols, run_col)
        .agg(expr("count(1) AS _n_rows"), expr(f"min({seq_col}) AS _first"))
        .selectExpr(
            *group_cols, run_col, "_n_rows", f"{preceding_count} - _first + 1 AS _shift"
        )
    )
    return (
        join_by_frequency(df, offsets, [*group_cols, run_col], "_n_rows")
        .withColumn(output_col, expr(f"{seq_col} + _shift"))
        .drop(run_col, seq_col, "_n_rows", "_shift")
    )


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``value_cols`` with its cumulative sum within groups of any size.

    Nulls count as 0, and rows that tie on ``order_by`` get the same sums. Rows are summed within
    range partitions, so the group-wide window processes only one total per partition.
    Group columns must not be null.
    """
    partitioned_df = checkpoint(
        df.fillna(0, list(value_cols))
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("_run", spark_partition_id())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_run")
    offset_cols = [
        (F.sum(F.sum(c)).over(group_window) - F.sum(c)).alias(f"_before_{c}")
        for c in value_cols
    ]
    offsets = sized(
        partitioned_df.groupBy(*group_cols, "_run").agg(
            expr("count(1) AS _n_rows"), *offset_cols
        )
    )
    run_window = Window.partitionBy(*group_cols, "_run").orderBy(*order_by)
    return (
        join_by_frequency(partitioned_df, offsets, [*group_cols, "_run"], "_n_rows")
        .withColumns(
            {c: F.sum(c).over(run_window) + col(f"_before_{c}") for c in value_cols}
        )
        .select(*df.columns)
    )


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark pushes small window limits below the shuffle, so each task truncates skewed groups early.
    Limits above ``windowGroupLimitThreshold`` fall back to range-partitioned row numbering.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, group_cols, order_by, output_col).where(
            f"{output_col} <= {limit}"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(output_col, row_number)
        .where(f"{output_col} <= {limit}")
        .withColumn(output_col, expr(f"bigint({output_col})"))
    )


def _named_keys(order_by: Order) -> dict[str, Column]:
    """Return sort keys as temporary columns, since a sort reevaluates expressions per comparison."""
    return {
        f"_key_{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
