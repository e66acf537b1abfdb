"""Input tables for the built-in jobs, each a Parquet file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.errors import MissingInputError
from termweave.sources.filesystem import SharedPath

SCHEMAS = {
    "corpus_files": "file_name string, feed string, modified_at timestamp, content string",
    "file_changes": (
        "change_id bigint, file_name string, action string, feed string, "
        "changed_at timestamp, received_at timestamp, content string"
    ),
    "index_lines": "file_no bigint, line_no bigint, line string",
    "query_log": (
        "query_id bigint, session_id bigint, user_id bigint, "
        "typed_at timestamp, logged_at timestamp, query string"
    ),
    "saved_queries": "saved_id bigint, query string, held_out boolean",
    "watch_terms": "watch_id bigint, word string",
    "judgments": (
        "judgment_id bigint, saved_id bigint, file_name string, grade int, judged_at timestamp"
    ),
    "file_labels": "file_name string, subject string, held_out boolean",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}

# Typical size of a Parquet row group, the smallest input split a task can read.
_ROW_GROUP_BYTES = 128 * 2**20
_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str, *keys: str) -> DataFrame:
    """Read a table with its declared schema.

    Text is compute-heavy for its size, so a table too small to give every core a row group is
    repartitioned by ``keys``, which should be nearly unique.
    """
    path = _require_table_path(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(str(path))
    n_cores = spark.sparkContext.defaultParallelism
    if keys and path.n_bytes() < n_cores * _ROW_GROUP_BYTES:
        return df.repartition(n_cores, *keys)
    return df


def read_table_for_reuse(
    spark: SparkSession, data_dir: str, name: str, *keys: str
) -> DataFrame:
    """Read a table for a multi-pass job, where every pass would repeat the shuffle.

    Like ``read_table``, but skips repartitioning if the table has at least one file per core.
    """
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return read_table(spark, data_dir, name, *keys)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Stream a table's files, oldest first, in micro-batches of about ``batch_bytes``."""
    path = _require_table_path(spark, data_dir, name)
    # The file source only accepts directories and globs, so match a single file with a glob.
    source = str(path) if path.is_folder() else f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(source)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    path = SharedPath(spark, f"{data_dir}/{name}.parquet")
    if not path.exists():
        raise MissingInputError(f"there is no table at {path}")
    return path
