"""A streaming sink that writes micro-batches to a ``Store`` with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termweave.errors import ConcurrentWriteError
from termweave.scaling import checkpoint
from termweave.sources.store import Store

Trigger = Mapping[str, Any] | None
"""Arguments of ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

_PROGRESS = "_progress"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_into_store(
    stream: DataFrame,
    path: str,
    apply_batch: Callable[[Store, DataFrame], object],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` with each micro-batch's new or updated rows.

    Spark replays a batch if the query stopped before marking it complete. The batch ID is
    committed atomically with the batch's changes, so replays are detected and not reapplied.
    """
    spark = stream.sparkSession
    store = Store(spark, path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state as a batch is evaluated, so evaluate it exactly once, even on replay.
        checkpointed_df = checkpoint(batch_df)
        store.reload()
        stream_id = json.loads((store.root / f"{_PROGRESS}/metadata").read_text())["id"]
        if store.properties.setdefault("stream_id", stream_id) != stream_id:
            raise ConcurrentWriteError(
                f"{path} was written by a stream whose progress is gone"
            )
        if batch_id > store.properties.get("batch_no", -1):
            apply_batch(store, checkpointed_df)
            store.properties["batch_no"] = batch_id
            store.commit()

    with _with_default_conf(spark, _ROCKSDB_STATE_CONF):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{path}/{_PROGRESS}")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set; a query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
