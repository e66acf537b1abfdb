"""DataFrames with measured size statistics, used to choose a join strategy.

Spark's size estimates ignore the fan-out of ``explode``, and nearly every table here is derived
from one. Sizes are therefore measured during checkpointing, in the same job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from termweave.scaling.scratch import checkpoint, checkpoint_by
from termweave.scaling.settings import broadcast_bytes

# Without key skew a shuffle is cheap and outperforms a broadcast well below the threshold.
_EVEN_KEYS_SHARE = 0.25


@dataclass(frozen=True)
class Sized:
    """A materialized DataFrame with its row count, in-memory size and any extra aggregates."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.n_bytes <= broadcast_bytes(self.frame.sparkSession)

    @property
    def joins_in_place(self) -> bool:
        """Whether ``join_side`` broadcasts this table, avoiding a shuffle of the other side."""
        return joins_in_place(self.frame.sparkSession, self.n_bytes)

    def narrowed(self, subset_df: DataFrame) -> Sized:
        """Wrap a subset of this table's rows or columns, reusing its size as an upper bound."""
        return replace(self, frame=subset_df)

    def where(self, condition: str) -> Sized:
        """Filter rows by a SQL condition."""
        return self.narrowed(self.frame.where(condition))

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a hint for the cheapest join strategy its size allows.

        Assumes evenly distributed join keys; use ``lookup`` for keys that may be skewed.
        """
        spark = self.frame.sparkSession
        if self.joins_in_place:
            return broadcast(self.frame)
        bytes_per_task = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        fits_in_memory = bytes_per_task <= broadcast_bytes(spark) * _EVEN_KEYS_SHARE
        return self.frame.hint("shuffle_hash" if fits_in_memory else "merge")


def joins_in_place(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether to broadcast a table of this size for a join on evenly distributed keys."""
    return n_bytes <= broadcast_bytes(spark) * _EVEN_KEYS_SHARE


def sized(df: DataFrame, *keys: str, **aggregates: str) -> Sized:
    """Checkpoint ``df``, measuring its size and computing any extra SQL ``aggregates``.

    If ``keys`` are given, the result is partitioned and sorted by them using ``checkpoint_by``.
    """
    metrics = {
        **aggregates,
        "n_rows": "count(1)",
        "n_bytes": f"sum({row_bytes(df.schema)})",
    }
    observation = Observation()
    columns = [F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    observed_df = df.observe(observation, *columns)
    checkpointed_df = (
        checkpoint_by(observed_df, *keys) if keys else checkpoint(observed_df)
    )
    stats = observation.get
    return Sized(checkpointed_df, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats)


def row_bytes(schema: StructType) -> str:
    """Build a SQL expression for a row's in-memory size, including offsets and padding."""
    return " + ".join(
        ["8L", *(_value_bytes(f"`{f.name}`", f.dataType) for f in schema)]
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        item_size = _value_bytes("item", data_type.elementType)
        if "item" not in item_size:
            return f"24L + ({item_size}) * greatest(size({expr}), 0)"
        return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    if isinstance(data_type, MapType):
        key_size = _value_bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{key_size} + {_value_bytes(f'map_values({expr})', ArrayType(data_type.valueType))}"
    return "8L"
