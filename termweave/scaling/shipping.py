"""Distribute this package so that a cluster's Python workers can import it."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from termweave.scaling.scratch import scratch_folder
from termweave.sources.filesystem import SharedPath

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, unless it was loaded from an archive."""
    context = spark.sparkContext
    root = Path(__file__).parents[1]
    with _ship_lock:
        if context in _shipped_contexts or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        zip_path = SharedPath(spark, scratch_folder(spark, root.name) + ".zip")
        zip_path.write_bytes(buffer.getvalue())
        context.addPyFile(str(zip_path))
        _shipped_contexts.add(context)
