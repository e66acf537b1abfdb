"""Helpers for running NumPy code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import cached_property, lru_cache, partial
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termweave.scaling.shipping import ship_package

T = TypeVar("T")
Columns = Sequence[Any]

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory(TaskContext.get().stageId())
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    # PySpark resolves input columns by name and would parse a dot as struct field access.
    sanitized_names = (name.replace(".", "_").replace("`", "_") for name in df.columns)
    return df.toDF(*sanitized_names).mapInArrow(process_partition, schema)


def map_groups(
    key: str,
    dfs: Sequence[DataFrame],
    func: Callable[..., Columns],
    schema: str | StructType,
) -> DataFrame:
    """Run ``applyInArrow`` on one grouped or two cogrouped tables. Group size must be bounded."""
    ship_package(dfs[0].sparkSession)
    arrow_schema = _arrow_schema(dfs[0].sparkSession, schema)

    def apply(*groups: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(*groups), arrow_schema)])

    first, *others = (df.groupBy(key) for df in dfs)
    if not others:
        return first.applyInArrow(lambda group: apply(group), schema)
    return first.cogroup(*others).applyInArrow(
        lambda left, right: apply(left, right), schema
    )


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns followed by those ``func`` derives per row from ``input_col``.

    A derived column replaces a ``keep`` column with the same name.
    """
    derived = StructType.fromDDL(schema)
    keep_cols = exclude_column_names(keep, derived.names)
    inputs = df.select(
        *quote_identifiers(keep_cols), col(input_col).alias(derived.names[0])
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, derived.names[0]):
            yield [*chunk.columns[:-1], *func(chunk.columns[-1])]

    return map_batches(
        inputs, apply, StructType([*inputs.schema.fields[:-1], *derived.fields])
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which ``column`` totals at most ``max_bytes``.

    An oversized value is yielded intact in its own slice.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, end in iter_bounded_slices(
            length_fn(values).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` ranges whose sizes sum to at most ``limit``.

    An oversized item gets its own range.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + limit
        end = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield start, end
        start = end


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast, so it must be picklable and of bounded size. A worker releases the
    cached result when it moves on to other work.
    """
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(_Lazy(factory))
    return lambda: broadcast.value.result


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size once per executor and return a getter for use in tasks."""
    return cache_per_worker(spark, partial(copy, value))


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


class _Lazy(Generic[T]):
    def __init__(self, factory: Callable[[], T]):
        self._build = factory

    @cached_property
    def result(self) -> T:
        return self._build()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about one chunk, unless the session already configures a limit.

    Each batch is held both off-heap in the JVM and in Python, by default up to 64 MB per copy.
    Spark reads the setting at execution time, so it is not restored afterwards. The margin leaves
    headroom for a batch's last row.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES - CHUNK_BYTES // 16)


@lru_cache(maxsize=1)
def _release_memory(stage_id: int) -> None:
    """Return freed memory to the OS once per stage, so workers do not retain earlier peak usage.

    Also switches Arrow to NumPy's allocator, so each can reuse memory the other has freed.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _arrow_schema(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(schema, prefers_large_types=use_large_types)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(column, field.type) for column, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(column: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
