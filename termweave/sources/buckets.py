"""Parquet datasets bucketed by one column and sorted by another, with a data-skipping index.

Spark can aggregate and join on the bucket column without a shuffle. The index maps each value of
the sort column to the files that contain it, so a scan can prune all other files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

FILE_COLUMN = "_file"
# Spark evaluates file name predicates while planning a scan, so pruned files are never opened.
_FILE_ID = f"xxhash64(_metadata.file_name) AS {FILE_COLUMN}"
_DIRECTORY = "_directory/entries"


@dataclass(frozen=True)
class Buckets:
    """Bucket spec: ``n`` buckets by ``key``, each sorted and split into files by ``order``."""

    key: str
    order: str
    n: int
    rows_per_file: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory, evaluating it once, then write its skipping index."""
        spark = df.sparkSession
        with _temporary_table(spark) as table_name:
            (
                df.repartition(self.n, self.key)
                .write.bucketBy(self.n, self.key)
                .sortBy(self.order)
                .saveAsTable(
                    table_name,
                    "parquet",
                    path=path,
                    maxRecordsPerFile=self.rows_per_file,
                )
            )
        (
            spark.read.schema(df.schema)
            .parquet(path)
            .groupBy(self.order, expr(_FILE_ID))
            .agg(
                expr(f"min(pmod(hash({self.key}), {self.n})) bucket"),
                expr("count(1) n_rows"),
            )
            .sortWithinPartitions(self.order)
            .write.parquet(f"{path}/{_DIRECTORY}")
        )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed dataset, adding each row's source file ID as ``FILE_COLUMN``."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.n} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name).selectExpr("*", _FILE_ID)

    def read_directory(
        self, spark: SparkSession, schema: StructType, path: str
    ) -> DataFrame:
        """Read the index: ``bucket`` and ``n_rows`` per ``order`` value and ``FILE_COLUMN``."""
        sort_column_ddl = f"{self.order} {schema[self.order].dataType.simpleString()}"
        reader = spark.read.schema(
            f"{sort_column_ddl}, {FILE_COLUMN} long, bucket int, n_rows long"
        )
        return reader.parquet(f"{path}/{_DIRECTORY}")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it leaves
    the files in place and existing query plans remain valid.
    """
    table_name = f"termweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
