"""Tests that wide rows are shuffled only once when joined to several large tables."""

from __future__ import annotations

from collections import Counter

import pytest

from termweave.scaling import WideRows, joins, sized
from tests.support import capture_return_values, count_shuffled_rows


def make_multiples_table(spark, step: int):
    return sized(spark.range(0, 900, step).selectExpr("id AS key", "id * 2 AS value"))


def test_rows_are_repartitioned_once_for_all_large_lookups(
    spark, as_if_large, monkeypatch
):
    checkpoints = capture_return_values(monkeypatch, joins, "checkpoint_by")
    wide_rows = WideRows(
        spark.range(900).selectExpr("id AS key", "string(id) AS body"), ["key"]
    )
    assert (
        count_shuffled_rows(wide_rows.lookup(make_multiples_table(spark, 300)), "body")
        == 0
    )
    assert not checkpoints
    for step, how in ((2, "inner"), (3, "left")):
        assert (
            count_shuffled_rows(
                wide_rows.lookup(make_multiples_table(spark, step), how), "body"
            )
            == 0
        )
    assert len(checkpoints) == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_excluded_from_repartitioning(spark, as_if_large, monkeypatch, how):
    checkpoints = capture_return_values(monkeypatch, joins, "checkpoint_by")
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 6, id) AS key", "string(id) AS body"
    )
    lookup_table = make_multiples_table(spark, 2)
    joined = WideRows(df, ["key"]).lookup(lookup_table, how)
    assert Counter(joined.collect()) == Counter(
        df.join(lookup_table.frame, "key", how).collect()
    )
    assert checkpoints[0].count() == 600
