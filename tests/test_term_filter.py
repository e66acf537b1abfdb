"""Tests for Bloom filters on term sets too large to list, and shuffle volume of large query batches."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from termweave import TextIndex, search
from termweave.operators import term_filter
from termweave.operators.matching import Matcher
from termweave.scaling import BloomFilter, sized
from termweave.scaling.settings import FILTER_BYTES
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_table,
    make_corpus,
    get_physical_plan,
    make_queries,
    capture_return_values,
    count_shuffled_rows,
    settings,
)

N_DOCUMENTS, N_CANDIDATES = 400, 40
# Query 45 terms unique to each candidate document, so the batch has many queries and distinct terms.
QUERIES = [f"common AND d{n}w{k}" for n in range(N_CANDIDATES) for k in range(45)]


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    def make_text(doc_id: int) -> str:
        return " ".join(["common", *(f"d{doc_id}w{k}" for k in range(100))])

    return make_corpus(spark, {n: make_text(n) for n in range(N_DOCUMENTS)})


@pytest.mark.parametrize(("n_bytes", "most_others"), [(2**20, 100), (8000, 1500)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_bytes, most_others
):
    keys = spark.range(55_000).selectExpr("id", "'key' || id AS key")
    with settings(spark, {FILTER_BYTES: str(n_bytes)}):
        bloom = BloomFilter(sized(keys.where("id < 5000").select("key")))
    matched_ids = {row.id for row in bloom.apply(keys, "key").collect()}
    assert 8 * bloom.n_words <= n_bytes
    assert matched_ids >= set(range(5000)) and len(matched_ids) < 5000 + most_others


def test_large_batch_shuffles_only_query_term_entries_of_candidates(
    spark, corpus, monkeypatch
):
    entry_dfs = capture_return_values(monkeypatch, TextIndex, "entries_for")
    with settings(spark, LARGE_INPUT_CONF):
        matcher = Matcher(TextIndex(corpus), make_queries(spark, QUERIES))
        n_shuffled = count_shuffled_rows(
            matcher.candidates(with_lengths=True), "entries"
        )
    # Allow a few Bloom filter false positives out of 400 documents with 101 entries each.
    assert N_CANDIDATES <= n_shuffled <= N_CANDIDATES + 2
    n_entries = sum(len(row.entries) for row in entry_dfs[0].collect())
    assert 46 * N_CANDIDATES <= n_entries <= 46 * N_CANDIDATES + 10


def test_filter_uses_inline_subquery_and_text_is_tokenized_once(spark, corpus):
    query_filter = make_queries(spark, QUERIES).term_filter
    plan = get_physical_plan(
        TextIndex(corpus.repartition(2)).entries_for(query_filter, query_filter)
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Subquery" in plan and not re.search("_filter_words|Join|Python", plan)


def test_results_match_for_term_list_bloom_filter_and_saturated_filter(
    spark, corpus, monkeypatch
):
    query_texts = [
        *QUERIES[::7],
        "common AND NOT d3w0",
        "'d1w98 d1w99'",
        "'d1w97 d1w99'",
        "unknown",
    ]

    def run_search() -> DataFrame:
        result = search(TextIndex(corpus), make_queries(spark, query_texts), limit=3)
        return result.select("saved_id", "rank", "doc_id", "score")

    expected = run_search().toArrow()
    monkeypatch.setattr(term_filter, "MAX_LISTED_TERMS", 5)
    for options in ({FILTER_BYTES: "64"}, LARGE_INPUT_CONF):
        with settings(spark, options):
            assert_same_table(run_search(), expected)
