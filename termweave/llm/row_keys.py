"""Content-based row keys for tables whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

ROW_KEY = ("id_hash", "text_hash")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``text`` and the full input row as the struct ``row``.

    Rows with the same id and text share a 128-bit key, which is non-null and deterministic across
    scans. Nesting the input columns in a struct avoids name collisions with internal columns.
    """
    return docs.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        "doc_id",
        "text",
        struct("*").alias("row"),
    )
