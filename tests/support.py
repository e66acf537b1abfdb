"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termweave import Queries
from termweave.scaling.settings import BROADCAST_BYTES, ROWS_PER_TASK
from termweave.sources.store import Store

LARGE_INPUT_CONF = {
    BROADCAST_BYTES: "1500",
    ROWS_PER_TASK: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_corpus(
    spark: SparkSession, texts: Mapping[str | int, str | None]
) -> DataFrame:
    id_type = "bigint" if all(isinstance(doc_id, int) for doc_id in texts) else "string"
    return frame(spark, texts.items(), f"doc_id {id_type}, text string")


def make_queries(spark: SparkSession, texts: Iterable[str | None]) -> Queries:
    return Queries.parse(
        frame(spark, enumerate(texts), "saved_id bigint, query string")
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame that can be read without starting a Python worker."""
    return spark.createDataFrame(
        spark.createDataFrame(list(rows), schema).toArrow(), schema
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return the JVM nodes of its executed plan."""
    df.collect()
    nodes = []
    pending = [df._jdf.queryExecution().executedPlan()]
    while pending:
        nodes.append(node := pending.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            pending.append(node.plan())
        else:
            pending += map(node.children().apply, range(node.children().size()))
    return nodes


def count_shuffled_rows(df: DataFrame, field: str) -> int:
    """Execute ``df`` and count the shuffled rows containing the given column or nested field."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
        and f"{field}:" in node.schema().catalogString()
    )


def run_with_shuffle_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[pa.Table, int, int]:
    """Return a job's result and total shuffle rows and bytes, including materialization stages."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        result = job().toArrow()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return result, *get_job_group_shuffle_metrics(spark, group_id)


def get_job_group_shuffle_metrics(
    spark: SparkSession, group_id: str
) -> tuple[int, int]:
    """Return a job group's shuffle rows and bytes. For a streaming query, pass its run ID."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        n
        for job_id in tracker.getJobIdsForGroup(group_id)
        for n in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    assert stages
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def count_files_read(df: DataFrame) -> int:
    scans = (
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


def capture_return_values(monkeypatch, target: object, name: str) -> list:
    """Patch a function or method and return a list that records its subsequent return values."""
    original, results = getattr(target, name), []

    def spy(*args: object) -> object:
        results.append(result := original(*args))
        return result

    monkeypatch.setattr(target, name, spy)
    return results


def read_stored_rows(store: Store, table: str) -> list[dict]:
    """Read the rows of a single-segment table in file order."""
    (segment,) = store.tables[table].segments
    parts = sorted(
        Path(str(store.root).removeprefix("file:"), segment.rows).glob("part-*")
    )
    return [row for part in parts for row in pq.read_table(part).to_pylist()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, top-level types and rows, ignoring row order and float rounding."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
