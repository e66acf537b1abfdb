"""Tests for the size of the Arrow batches sent to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from termweave.llm.tasks import ARROW_BATCH_BYTES_KEY, CHUNK_BYTES, map_batches

ROW_BYTES = 10_000


@pytest.fixture(autouse=True)
def no_batch_size(spark) -> Iterator[None]:
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def measure_batch_sizes(spark, n_rows: int, row_bytes: int = ROW_BYTES) -> list[int]:
    def count_bytes(batches):
        for batch in batches:
            yield [[sum(map(len, batch["text"].to_pylist()))]]

    texts_df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"repeat('x', {row_bytes}) AS text"
    )
    return [
        row.n_bytes
        for row in map_batches(texts_df, count_bytes, "n_bytes long").collect()
    ]


def test_batch_size_limit_defaults_to_chunk_bytes(spark):
    sizes = measure_batch_sizes(spark, 1000)
    assert sum(sizes) == 1000 * ROW_BYTES
    assert CHUNK_BYTES // 2 < max(sizes) <= CHUNK_BYTES


def test_oversized_row_is_not_split(spark):
    assert measure_batch_sizes(spark, 2, 2 * CHUNK_BYTES) == [2 * CHUNK_BYTES] * 2


def test_respects_session_batch_size_config(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    assert measure_batch_sizes(spark, 1000) == [1000 * ROW_BYTES]
