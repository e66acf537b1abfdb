"""Partition vectors into blocks of bounded size and process pairs of blocks as tiles."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.llm.ragged import run_start_mask
from termweave.llm.tasks import Columns, map_batches
from termweave.scaling.settings import task_count

Block = Mapping[str, np.ndarray]

# SQL predicate: ``embedding`` is non-null and all its components are finite.
FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"


def pack_blocks(
    df: DataFrame, prepare: Callable[[pa.Table, np.ndarray], Block]
) -> DataFrame:
    """Return a row of ``dimensions``, ``block`` and ``arrays`` per block ID and vector length.

    ``prepare`` receives a block's rows and their ``vector`` column as a matrix. Its result is
    computed and serialized once, regardless of how many tiles use the block.
    """

    def serialize_block(block: pa.Table, matrix: np.ndarray) -> Iterator[Columns]:
        buffer = io.BytesIO()
        np.savez(buffer, **prepare(block, matrix))
        yield [matrix.shape[1]], block["block"][:1], [buffer.getvalue()]

    return map_blocks(df, serialize_block, "dimensions int, block long, arrays binary")


def map_blocks(
    df: DataFrame,
    compute: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``block`` and ``vector`` length; run ``compute`` on each group's rows and matrix."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (dimensions, _), block in _consecutive_groups(batches, "block"):
            components = block["vector"].combine_chunks().flatten().to_numpy()
            yield from compute(block, components.reshape(len(block), dimensions))

    partitioned = _partition_round_robin(
        df.selectExpr("*", "size(vector) AS dimensions"), "block"
    )
    return map_batches(partitioned, process_partition, schema)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    compute: Callable[[Block, Block], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``compute`` on the left and right blocks for each ``tile`` ID and vector length.

    Tiles missing either side are skipped. Each task loads the arrays of one tile at a time.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tile in _consecutive_groups(batches, "tile"):
            blocks = {
                side.as_py(): dict(np.load(io.BytesIO(arrays.as_buffer())))
                for side, arrays in zip(tile["side"], tile["arrays"])
            }
            if len(blocks) == 2:
                yield from compute(blocks["left"], blocks["right"])

    columns = "dimensions", "tile", "arrays"
    sides = left.selectExpr(*columns, "'left' AS side").union(
        right.selectExpr(*columns, "'right'")
    )
    return map_batches(_partition_round_robin(sides, "tile"), process_partition, schema)


def _partition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Partition round-robin by ``id_col``, as hashing a few expensive groups would cause skew."""
    n_tasks = task_count(df.sparkSession)
    partitioned = df.repartitionById(n_tasks, (df[id_col] % n_tasks).cast("int"))
    return partitioned.sortWithinPartitions("dimensions", id_col)


def _consecutive_groups(
    batches: Iterator[pa.RecordBatch], id_col: str
) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Group consecutive rows by ``dimensions`` and ``id_col``, yielding (key, table) pairs."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            ids = batch[id_col].to_numpy()
            starts = np.flatnonzero(run_start_mask(dimensions) | run_start_mask(ids))
            for start, length in zip(starts, np.diff(starts, append=len(batch))):
                yield (int(dimensions[start]), int(ids[start])), batch.slice(
                    start, length
                )

    for key, group in groupby(iter_slices(), lambda item: item[0]):
        yield key, pa.Table.from_batches([rows for _, rows in group])
