"""Session settings that control how work is distributed. None of them affects results."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.termweave.broadcastBytes"
ROWS_PER_TASK = "spark.termweave.rowsPerTask"
MAX_ROW_BYTES = "spark.termweave.maxRowBytes"
FILTER_BYTES = "spark.termweave.filterBytes"

_SORT_ROWS_PER_TASK = 1_500_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, in bytes.

    The broadcast hash table is built on the driver and uses several times this much heap.
    """
    override = spark.conf.get(BROADCAST_BYTES, None)
    return (
        int(override)
        if override
        else min(128 * 2**20, _heap_bytes(spark.sparkContext) // 16)
    )


def filter_bytes(spark: SparkSession) -> int:
    """Return the maximum Bloom filter size in bytes. Every task holds its own copy."""
    return int(spark.conf.get(FILTER_BYTES, str(16 * 2**20)))


def split_bytes(spark: SparkSession) -> int:
    """Return the input split size per task (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def max_row_bytes(spark: SparkSession) -> int:
    """Return the maximum row size a job may build. The default is close to Spark's limit."""
    return int(spark.conf.get(MAX_ROW_BYTES, str(2000 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the joined row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def executor_heap_bytes(spark: SparkSession) -> int:
    """Return the executor heap size in bytes, or the driver's in local mode."""
    context = spark.sparkContext._jsc.sc()
    return (
        _heap_bytes(spark.sparkContext)
        if context.isLocal()
        else context.executorMemory() << 20
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def sort_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count to sort ``n_rows`` narrow rows in memory (>= ``task_count``)."""
    return max(task_count(spark), n_rows // _SORT_ROWS_PER_TASK + 1)


@lru_cache(maxsize=1)
def _heap_bytes(context: SparkContext) -> int:
    return context._jvm.java.lang.Runtime.getRuntime().maxMemory()
