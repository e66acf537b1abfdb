"""A versioned store of Parquet tables that are committed together atomically.

Data is only ever written to new subdirectories. A version is committed by writing a small JSON
manifest to ``_versions`` that lists each table's subdirectories. Readers therefore always see a
complete snapshot, and files orphaned by an interrupted job are never read. Only one writer at a
time is supported.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from termweave.errors import ConcurrentWriteError, DamagedIndexError, MissingInputError
from termweave.scaling import sized
from termweave.sources.buckets import Buckets
from termweave.sources.filesystem import SharedPath

MAX_SEGMENTS = 8
_VERSIONS = "_versions"


@dataclass(frozen=True)
class Segment:
    """One table write: directories of data (``rows``) and optional tombstones (``retires``)."""

    rows: str
    n_bytes: int
    retires: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's segments, oldest first. A row is live unless a later segment deletes its key."""

    schema: dict[str, Any]
    segments: list[Segment]
    key: list[str] = field(default_factory=list)
    buckets: Buckets | None = None


class Store:
    """The latest committed version at a path, plus this instance's uncommitted changes.

    Changes are visible to this instance immediately, and to other readers after ``commit``.
    ``properties`` holds JSON values that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.tables: dict[str, Table] = {}
        self.properties: dict[str, Any] = {}
        manifests = [
            name for name in (self.root / _VERSIONS).names() if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifests), default=0
        )
        self.reload()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open the store at ``path``; raise ``MissingInputError`` if it has no commits."""
        store = cls(spark, path)
        if not store.version:
            raise MissingInputError(f"nothing has been published at {path}")
        return store

    def reload(self) -> None:
        """Load the latest version without listing all manifests, discarding uncommitted changes."""
        while self._manifest(self.version + 1).exists():
            self.version += 1
        self.tables, self.properties = {}, {}
        if self.version:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.properties = manifest["properties"]
            for name, table in manifest["tables"].items():
                segments = [Segment(**segment) for segment in table["segments"]]
                buckets = table.get("buckets") and Buckets(**table["buckets"])
                self.tables[name] = Table(
                    table["schema"], segments, table["key"], buckets
                )

    def read(self, name: str) -> DataFrame:
        """Read a table's live rows; raise ``DamagedIndexError`` if data files are missing."""
        if name not in self.tables:
            raise MissingInputError(f"there is no table {name!r} at {self.root}")
        return self._live_rows(self.tables[name], self.tables[name].segments)

    def replace(self, name: str, df: DataFrame, buckets: Buckets | None = None) -> None:
        """Overwrite a table with ``df``; ``buckets`` also applies to later reads and writes."""
        segment = self._write(name, df, None, buckets)
        self.tables[name] = Table(df.schema.jsonValue(), [segment], buckets=buckets)

    def add(self, name: str, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Append ``df`` to a table, or upsert by first deleting rows with a key in ``replacing``.

        The columns of ``replacing`` define the table's key and must be the same in every call.
        """
        if name not in self.tables:
            self.replace(name, df)
            return
        table = self.tables[name]
        key = table.key if replacing is None else replacing.columns
        segments = [*table.segments, self._write(name, df, replacing, table.buckets)]
        self.tables[name] = replace(table, segments=segments, key=key)
        if len(segments) > MAX_SEGMENTS:
            self.compact(name, _compaction_start(segments))

    def compact(self, name: str, start: int = 0) -> None:
        """Merge a table's segments from index ``start`` onward into one, dropping deleted rows."""
        table = self.tables[name]
        to_merge = table.segments[start:]
        df = self._live_rows(table, to_merge).select(
            *StructType.fromJson(table.schema).names
        )
        if not table.buckets:
            df = df.hint("rebalance").sortWithinPartitions(df.columns[0])
        tombstones = self._retired_keys(table, to_merge) if start else None
        deleted_keys = None if tombstones is None else tombstones.select(*table.key)
        segments = [
            *table.segments[:start],
            self._write(name, df, deleted_keys, table.buckets),
        ]
        self.tables[name] = replace(table, segments=segments)

    def commit(self) -> None:
        """Commit the tables and properties as the next version."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        tmp_path = self.root / f"{_VERSIONS}/{uuid.uuid4().hex}.draft"
        tmp_path.write_text(
            json.dumps({"tables": tables, "properties": self.properties}, indent=1)
        )
        target = self._manifest(self.version + 1)
        with target.claim() as acquired:
            if not (acquired and tmp_path.rename_to(target)):
                raise ConcurrentWriteError(
                    f"another job has published or claimed {target}"
                )
        self.version += 1

    def new_folder(self, prefix: str) -> str:
        """Generate a unique subdirectory name."""
        return f"{prefix}-{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def intact_folder(self, name: str, expected_bytes: int) -> str:
        """Return a subdirectory's path after validating that it exists with the expected size."""
        path = self.root / name
        if not path.exists() or path.n_bytes() != expected_bytes:
            raise DamagedIndexError(f"{path} is missing or incomplete")
        return str(path)

    def unused_folders(self) -> list[str]:
        """List unreferenced subdirectories left by earlier versions and interrupted writes.

        They are safe to delete once no job is writing to the store or reading an earlier version.
        """
        segments = [
            segment for table in self.tables.values() for segment in table.segments
        ]
        referenced = {
            name for segment in segments for name in (segment.rows, segment.retires)
        }
        data_dirs = (name for name in self.root.names() if not name.startswith("_"))
        return sorted(
            f"{self.root}/{name}" for name in data_dirs if name not in referenced
        )

    def _manifest(self, version: int) -> SharedPath:
        return self.root / f"{_VERSIONS}/{version:010d}.json"

    def _write(
        self,
        name: str,
        df: DataFrame,
        tombstones: DataFrame | None,
        buckets: Buckets | None,
    ) -> Segment:
        segment_dir = self.new_folder(name)
        if buckets:
            buckets.write(df, f"{self.root}/{segment_dir}")
        else:
            df.write.parquet(f"{self.root}/{segment_dir}")
        if tombstones is None:
            return Segment(segment_dir, (self.root / segment_dir).n_bytes())
        tombstones.write.parquet(f"{self.root}/{segment_dir}-retires")
        return Segment(
            segment_dir, (self.root / segment_dir).n_bytes(), f"{segment_dir}-retires"
        )

    def _live_rows(self, table: Table, segments: list[Segment]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = {
            i: self.intact_folder(s.rows, s.n_bytes) for i, s in enumerate(segments)
        }
        df = self._read_numbered(schema, paths, "_written", table.buckets)
        columns = df.columns[:-1]
        tombstones = self._retired_keys(table, segments)
        if tombstones is not None:
            df = df.join(sized(tombstones).join_side(), table.key, "left")
            df = df.where("_written >= coalesce(_retired, 0)")
        return df.select(*columns)

    def _retired_keys(self, table: Table, segments: list[Segment]) -> DataFrame | None:
        """Return each deleted key with its latest tombstone's segment index; None if no deletes."""
        paths = {
            i: f"{self.root}/{s.retires}" for i, s in enumerate(segments) if s.retires
        }
        if not paths:
            return None
        schema = StructType(
            [f for f in StructType.fromJson(table.schema) if f.name in table.key]
        )
        tombstones = self._read_numbered(schema, paths, "_retired", None)
        return tombstones.groupBy(*table.key).agg(expr("max(_retired) AS _retired"))

    def _read_numbered(
        self,
        schema: StructType,
        paths: dict[int, str],
        index_column: str,
        buckets: Buckets | None,
    ) -> DataFrame:
        read_parquet = self.spark.read.schema(schema).parquet
        read = partial(buckets.read, self.spark, schema) if buckets else read_parquet
        dfs = (
            read(path).selectExpr("*", f"{i} AS {index_column}")
            for i, path in paths.items()
        )
        return reduce(DataFrame.union, dfs)


def _compaction_start(segments: list[Segment]) -> int:
    """Pick the compaction start index, avoiding a large segment rewrite for a few small ones."""
    start = len(segments) - 2
    while start and segments[start - 1].n_bytes <= sum(
        s.n_bytes for s in segments[start:]
    ):
        start -= 1
    return start
