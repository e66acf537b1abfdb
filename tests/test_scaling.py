"""Tests that skew-safe joins and orderings match native Spark and spread hot keys across partitions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from termweave.errors import ConfigurationError
from termweave.scaling import (
    join_by_frequency,
    lookup,
    number_rows,
    running_sums,
    sized,
    top_rows,
)
from termweave.scaling.scratch import CHECKPOINT_DIR, scratch_folder
from termweave.scaling.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_table,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    key_expr = "if(id % 3 = 0, id % 500, 0) AS key"
    return spark.range(3000).selectExpr(key_expr, "id", "id % 7 AS value")


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_is_salted(spark, as_if_large, skewed, how):
    lookup_df = spark.range(400).selectExpr(
        "if(id < 30, 0, nullif(id, 77)) AS key", "id AS partner"
    )
    assert not sized(lookup_df).is_small
    joined = lookup(skewed, sized(lookup_df), ["key"], how)
    assert_same_table(joined, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined) < 0.45


def test_hot_key_in_lookup_table_is_split_across_partitions(spark, as_if_large, skewed):
    joined = lookup(spark.range(1).toDF("key"), sized(skewed), ["key"])
    assert joined.count() == skewed.where("key = 0").count()
    assert largest_partition_fraction(joined) < 0.45


@pytest.mark.parametrize("budget", [0, 100, 10**6])
def test_join_by_frequency(spark, as_if_large, skewed, budget):
    counts = skewed.groupBy("key").count()
    with settings(spark, {BROADCAST_BYTES: str(budget)}):
        joined = join_by_frequency(skewed, sized(counts), ["key"], "count")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (budget > 0)
    assert ("SortMergeJoin" in get_physical_plan(joined)) == (budget < 10**6)
    assert_same_table(joined, skewed.join(counts, "key"))


@pytest.mark.parametrize("group", [["key"], []])
def test_number_rows(as_if_large, skewed, group):
    numbered = number_rows(skewed, group, [-col("value"), "id"], "n")
    window = f"{'PARTITION BY key' if group else ''} ORDER BY value DESC, id"
    expected = skewed.selectExpr("*", f"bigint(row_number() OVER ({window})) AS n")
    assert_same_table(numbered, expected)


def test_number_rows_splits_skewed_group_across_partitions(as_if_large, skewed):
    assert (
        largest_partition_fraction(
            number_rows(skewed.where("key < 9"), ["key"], ["id"], "n")
        )
        < 0.45
    )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_rows(skewed, limit):
    top_df = top_rows(skewed, ["key"], ["id"], limit)
    assert ("Partial" in get_physical_plan(top_df)) == (limit == 2)
    assert_same_table(
        top_df, number_rows(skewed, ["key"], ["id"], "rank").where(f"rank <= {limit}")
    )


def test_size_estimate_includes_nested_values(spark):
    text_expr = "repeat('é', 1000)"
    df = spark.range(10).selectExpr(
        f"array(struct({text_expr} AS a, sequence(1L, 100L) AS b)) AS nested",
        f"map(1, {text_expr}) AS mapped",
    )
    stats = sized(df, widest="max(size(nested))")
    assert (stats.n_rows, stats.totals) == (10, {"widest": 1})
    assert 48_000 <= stats.n_bytes <= 52_000


def test_scratch_folder_is_under_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    folder = scratch_folder(make_cluster_session({CHECKPOINT_DIR: "hdfs:///ck/"}), "x")
    assert folder.startswith("hdfs:///ck/x-")
    with pytest.raises(ConfigurationError):
        scratch_folder(make_cluster_session({}), "x")


@pytest.mark.parametrize("group", [[], ["g"]])
def test_running_sums_match_window_sum_with_ties_nulls_and_skew(
    spark, as_if_large, group
):
    df = spark.range(600).selectExpr(
        "id",
        "least(id % 9, 3) AS g",
        "id * 7 % 101 AS at",
        "nullif(id % 5, 3) - 1 AS value",
    )
    window = f"OVER ({'PARTITION BY g' if group else ''} ORDER BY at)"
    expected = df.selectExpr("id", f"sum(coalesce(value, 0)) {window} AS value")
    assert collect_sorted_tuples(
        running_sums(df, group, ["at"], ["value"]), "id", "value"
    ) == collect_sorted_tuples(expected)
