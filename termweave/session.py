"""A SparkSession with defaults tuned for this package, for callers that do not provide one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A search generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Text rows are compute-heavy for their size, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    app_name: str = "termweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to spark-submit."""
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
