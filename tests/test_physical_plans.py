"""Check the properties of the core physical plans that determine performance at scale."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from termweave import TextIndex, build_postings, select_documents
from termweave.operators.centrality import term_centrality
from termweave.operators.matching import Matcher
from tests.support import get_physical_plan, make_queries


@pytest.fixture(scope="module")
def corpus(spark, odd_dir) -> DataFrame:
    return select_documents(spark.read.parquet(f"{odd_dir}/corpus_files.parquet"))


def test_postings_plan_prunes_columns_and_avoids_shuffles_and_python_udfs(corpus):
    plan = get_physical_plan(
        build_postings(corpus).select("term", "doc_id", "positions")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "ReadSchema: struct<file_name:string,content:string>" in plan
    assert plan.count("regexp_extract_all") == 1


def test_text_matching_scans_once_without_shuffle(spark, corpus):
    plan = get_physical_plan(
        Matcher(TextIndex(corpus), make_queries(spark, ["ol ve", "ka"])).matches()
    )
    assert "partitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_centrality_memory_is_bounded_for_large_batches(corpus, monkeypatch):
    monkeypatch.setattr(type(corpus), "mapInArrow", lambda df, func, schema: func)
    words = [f"w{n}" for n in range(500)]
    batch = pa.record_batch({"doc_id": range(2000), "terms": [words] * 2000})
    tracemalloc.start()
    try:
        n_rows = sum(map(len, term_centrality(corpus)(iter([batch]))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == 2000 * 500 and peak_bytes < 20 * 2**20
