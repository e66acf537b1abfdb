"""Block nested-loop cross join of two large tables, without materializing the row pairs.

Both tables are checkpointed once as packs: serialized batches of rows of bounded size. Their
Cartesian product needs no shuffle: each task holds one query-side pack in memory, streams one
partition of the other side's packs, and emits only the reduced result.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termweave.scaling.scratch import checkpoint
from termweave.scaling.settings import executor_heap_bytes, rows_per_task
from termweave.scaling.shipping import ship_package
from termweave.scaling.sizing import Sized

Prepare = Callable[[pa.Table], Any]

# Pack size in bytes per row of ``rows_per_task``, in Arrow columnar and Spark padded row format.
_COLUMN_BYTES = 48
_ROW_BYTES = 256
# Pack size is scaled down proportionally for executors with a smaller heap than this.
_LARGE_HEAP_BYTES = 6 * 2**30
_MIN_SPLITS = 4
_TASKS_PER_CORE = 2


def pack_rows(df: DataFrame, prepare_fn: Prepare) -> DataFrame:
    """Pack ``df`` with ``prepare_fn`` and checkpoint it for reuse by ``cross_reduce_packs``."""
    spark = df.sparkSession
    coalesced_df = df.coalesce(spark.sparkContext.defaultParallelism)
    return _pack_partitions(coalesced_df, prepare_fn, pack_bytes(spark))


def pack_bytes(spark: SparkSession) -> float:
    """Return the target pack size in bytes of Arrow data."""
    return _COLUMN_BYTES * _room(spark)


def cross_reduce_packs(
    query_side: Sized,
    prepare_fn: Prepare,
    packs: DataFrame,
    reduce_fn: Callable[[Any, Iterator[Any]], pa.Table | Iterator[pa.Table]],
    schema: str,
    state_bytes: int = 0,
) -> DataFrame:
    """Apply ``reduce_fn`` to each prepared pack of ``query_side`` and each partition of ``packs``.

    The partition count depends on the number of cores rather than the data volume, so the output
    grows only with ``query_side``. ``state_bytes`` is the state ``reduce_fn`` keeps per query-side
    row. If its output does grow with ``packs``, ``reduce_fn`` should yield multiple tables so that
    a task never holds the full result in memory.
    """
    spark = packs.sparkSession
    n_bytes = query_side.n_bytes + state_bytes * query_side.n_rows
    n_blocks = max(
        1, min(query_side.n_rows, math.ceil(n_bytes / _ROW_BYTES / _room(spark)))
    )
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    blocks = _pack_partitions(
        query_side.frame.repartition(n_blocks), prepare_fn, math.inf
    ).toDF("block")

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["pack"], batch["block"])
        )
        if first := next(pairs, None):
            loaded_packs = (
                pickle.loads(pack.as_buffer()) for pack, _ in chain([first], pairs)
            )
            result = reduce_fn(pickle.loads(first[1].as_buffer()), loaded_packs)
            for table in [result] if isinstance(result, pa.Table) else result:
                yield from table.to_batches(2**16)

    splits = packs.coalesce(max(_MIN_SPLITS, n_tasks // n_blocks))
    return splits.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInArrow(
        reduce_partition, schema
    )


def chunk_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: float
) -> Iterator[pa.Table]:
    """Regroup ``batches`` into tables of about ``target_bytes`` each, preserving row order."""
    slices, n_bytes = [], 0
    for batch in filter(len, batches):
        step = math.ceil(len(batch) / max(1, 8 * batch.nbytes / target_bytes))
        for start in range(0, len(batch), step):
            slices.append(batch.slice(start, step))
            if (n_bytes := n_bytes + slices[-1].nbytes) >= target_bytes:
                yield pa.Table.from_batches(slices)
                slices, n_bytes = [], 0
    if slices:
        yield pa.Table.from_batches(slices)


def _room(spark: SparkSession) -> float:
    return rows_per_task(spark) * min(1, executor_heap_bytes(spark) / _LARGE_HEAP_BYTES)


def _pack_partitions(
    df: DataFrame, prepare_fn: Prepare, target_bytes: float
) -> DataFrame:
    """Serialize each partition into ``pack`` rows, each covering about ``target_bytes``."""

    def serialize_pack(table: pa.Table) -> pa.RecordBatch:
        prepared = prepare_fn(table.combine_chunks())
        return pa.record_batch(
            {"pack": [pickle.dumps(prepared, pickle.HIGHEST_PROTOCOL)]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(serialize_pack, chunk_by_bytes(batches, target_bytes))

    ship_package(df.sparkSession)
    return checkpoint(df.mapInArrow(pack_partition, "pack binary"))
