"""Checkpoints and temporary tables, kept on shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termweave.errors import ConfigurationError
from termweave.scaling.settings import task_count

CHECKPOINT_DIR = "spark.checkpoint.dir"
_AQE_ENABLED = "spark.sql.adaptive.enabled"


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only local mode may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to reliable storage and truncate its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_checkpoint_dir(spark))
    return frame.checkpoint()


def checkpoint_by(
    frame: DataFrame, *keys: str, n_parts: int | None = None
) -> DataFrame:
    """Checkpoint ``frame`` partitioned and sorted by ``keys``, so joins on them skip its shuffle.

    The keys must not be skewed. AQE is temporarily disabled because Spark loses the partitioning
    and ordering of an adaptive plan. Data already partitioned by these keys into ``n_parts``
    partitions is not reshuffled.
    """
    spark = frame.sparkSession
    n_parts = n_parts or task_count(spark)
    previous_aqe = spark.conf.get(_AQE_ENABLED)
    spark.conf.set(_AQE_ENABLED, "false")
    try:
        return checkpoint(frame.repartition(n_parts, *keys).sortWithinPartitions(*keys))
    finally:
        spark.conf.set(_AQE_ENABLED, previous_aqe)


@contextmanager
def scratch_table(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` as a temporary compressed Parquet table for the ``with`` block.

    Unlike a checkpoint, it supports column and partition pruning. Its directory is created on
    entry and deleted on exit, so any derived results must be materialized within the block.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    try:
        frame.write.partitionBy(*partition_by).option("compression", "zstd").parquet(
            path
        )
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
