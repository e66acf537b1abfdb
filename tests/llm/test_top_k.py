"""Test no-random-access (NRA) top-k search against brute-force scoring."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termweave.llm.top_k import find_top_k_rows, build_sorted_lists, top_k_search
from tests.llm.support import counted
from tests.support import frame

SCHEMA = "vec_id long, embedding array<double>"


@given(
    st.integers(0, 999),
    st.integers(1, 70),
    st.integers(1, 9),
    st.sampled_from([1, 128, 10**9]),
)
@settings(deadline=None)
def test_top_k_handles_ties_and_large_values(seed, n_rows, k, max_value):
    rng = np.random.default_rng(seed)
    matrix, queries = (
        rng.integers(-max_value, max_value + 1, (n, 3)) for n in (n_rows, 5)
    )
    actual = find_top_k_rows(
        build_sorted_lists(matrix), queries, np.zeros((5, 2), int), k
    )["rows"]
    expected = np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :k]
    assert np.sort(actual).tolist() == np.sort(expected).tolist()


def test_scan_stops_when_no_other_candidate_can_enter_top_k():
    matrix = np.random.default_rng(0).integers(-3, 4, (1600, 4))
    matrix[[5, 50, 500]] = [40, -40, 40, -40]
    result = find_top_k_rows(
        build_sorted_lists(matrix), np.array([[2, -1, 3, -2]]), np.array([[50, 51]]), 2
    )
    assert result["rows"].tolist() == [[5, 500]]
    assert result["depth"].tolist() == [100]


def test_most_queries_terminate_early_on_sample_embeddings(sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    matrix = np.floor(64 * np.array(embeddings))
    query_indices = np.arange(0, len(matrix), 20)
    result = find_top_k_rows(
        build_sorted_lists(matrix),
        matrix[query_indices],
        np.c_[query_indices, query_indices + 1],
        20,
    )
    scores = matrix[query_indices] @ matrix.T
    scores[np.arange(len(query_indices)), query_indices] = -np.inf
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert np.sort(result["rows"]).tolist() == np.sort(expected).tolist()
    # A near tie at the top-k cutoff can force a full scan.
    assert np.mean(result["depth"] < len(matrix)) > 0.75


def test_large_vectors_are_ranked_and_overflow_raises_only_in_top_k(spark):
    rows = [(0, [1.0, 0.0]), (1, [5e7, 0.0]), (2, [1.0, 1e300]), (3, [-1e300, 0.0])]
    vectors_df = frame(spark, rows, SCHEMA)
    result_df = top_k_search(vectors_df, vectors_df.where("vec_id = 0"), k=2)
    assert set(counted(result_df)) == {(0, 1, 1, 204_800_000_000), (0, 2, 2, 4096)}
    with pytest.raises(Exception, match="query 0 scores 3 beyond a long"):
        top_k_search(vectors_df, vectors_df.where("vec_id = 0"), k=3).collect()


def test_handles_edge_cases_across_multiple_shards(spark):
    vectors = np.random.default_rng(2).normal(0, 0.05, (150, 4)).tolist()
    valid_rows = [*enumerate(vectors), *((200 + n, vectors[0]) for n in range(40))]
    valid_rows += [
        *[(10, vectors[10])] * 9,
        (20, vectors[21]),
        (300, [1.0]),
        (301, [-0.01]),
        (310, []),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan] * 4, [math.inf] * 4]
    rows = [
        *valid_rows,
        (None, [1.0] * 4),
        *((400 + 10 * n, v) for n, v in enumerate(invalid_vectors)),
    ]

    quantized_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in valid_rows
    ]
    expected = Counter()
    for query_id, query in {row for row in quantized_rows if row[0] % 10 == 0}:
        scored = sorted(
            (-sum(q * x for q, x in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id and len(vector) == len(query)
        )
        expected.update(
            (query_id, n, v, -score) for n, (score, v) in enumerate(scored[:5], 1)
        )
    vectors_df = frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["rank", "block"], lit(0))
    )
    result_df = top_k_search(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), k=5, block_components=300
    )
    assert counted(result_df) == expected


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = frame(spark, [], SCHEMA)
    single_row_df = frame(spark, [(0, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k_search(vectors_df, queries_df).count() == 0
