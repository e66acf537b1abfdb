"""Input tables for the built-in queries, each a Parquet file or directory in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.errors import MissingInputError
from termweave.sources.filesystem import SharedPath


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all of its columns."""
    path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    if not path.exists():
        raise MissingInputError(f"there is no table at {path}")
    return spark.read.parquet(str(path))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if there are too few input splits to use every core."""
    docs = read_table(spark, data_dir, "documents")
    path = SharedPath(spark, f"{data_dir}/documents.parquet")
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    n_cores = spark.sparkContext.defaultParallelism
    if max(path.n_files(), path.n_bytes() / split_bytes) < n_cores:
        return docs.repartition(n_cores, "doc_id", "text")
    return docs
