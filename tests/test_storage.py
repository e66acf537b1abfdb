"""Round-trip, failure and rerun tests for folders, index text files, stored indexes and runs."""

from __future__ import annotations

import random
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from termweave import (
    build_postings,
)
from termweave.errors import (
    ConcurrentWriteError,
)
from termweave.plans import inputs
from termweave.scaling import side_by_side
from termweave.sources.filesystem import SharedPath
from termweave.sources.store import MAX_SEGMENTS, Store
from termweave.sources.tables import read_table
from tests.support import (
    make_corpus,
    frame,
    collect_sorted_tuples,
)

WEIGHT_COLUMNS = ["term", "doc_id", "tf", "df", "doc_length", "weight"]


def make_postings(spark, **texts: str) -> DataFrame:
    return build_postings(
        make_corpus(spark, {f"{name}.txt": text for name, text in texts.items()})
    )


def read_text_output(output_dir: str) -> str:
    part_files = sorted(Path(output_dir.removeprefix("file:")).rglob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files)


def test_compacts_small_segments_without_rewriting_large_segment(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.add("t", spark.range(50_000).selectExpr("id AS key", "0L AS value"))
    (large_segment,) = store.tables["t"].segments
    expected = dict.fromkeys(range(50_000), 0)
    for n in range(1, MAX_SEGMENTS + 4):
        delete_keys = frame(spark, [(n % 3,), (n + 100,)], "key bigint")
        store.add(
            "t",
            frame(spark, [(n % 3, n)], "key bigint, value bigint"),
            replacing=delete_keys,
        )
        expected[n % 3] = n
        del expected[n + 100]
    store.commit()
    segments = store.tables["t"].segments
    assert len(segments) <= MAX_SEGMENTS and segments[0] == large_segment
    assert collect_sorted_tuples(Store.open(spark, str(tmp_path)).read("t")) == sorted(
        expected.items()
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()


def test_exactly_one_concurrent_commit_succeeds_when_rename_overwrites(
    spark, tmp_path, monkeypatch
):
    def overwrite_with_delay(source: SharedPath, target: SharedPath) -> bool:
        time.sleep(0.2)
        return bool(
            Path(str(source)[len("file:") :]).replace(str(target)[len("file:") :])
        )

    def try_commit(store: Store) -> bool:
        try:
            store.commit()
        except ConcurrentWriteError:
            return False
        return True

    monkeypatch.setattr(SharedPath, "rename_to", overwrite_with_delay)
    writers = [partial(try_commit, Store(spark, str(tmp_path))) for _ in range(5)]
    assert sum(side_by_side(spark, *writers)) == 1
