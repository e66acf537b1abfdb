"""Tests for similar pairs, nearest neighbours and pruned cosine search against dense matrix products."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from termweave.operators.diversity import diversify
from termweave.plans import inputs, searching
from termweave.plans.searching_sql import SEARCH_SAVED_QUERIES
from tests.brute_force import DenseIndex, natural
from tests.support import run_sql, collect_sorted_tuples


def assert_all_pairs(rows: list, dense: DenseIndex, threshold: float) -> None:
    similar_pairs = np.argwhere(np.triu(dense.cosines.round(9) >= threshold, 1))
    expected = {
        (dense.names[a], dense.names[b]): dense.cosines[a, b] for a, b in similar_pairs
    }
    assert len(rows) == len(expected) > 0
    assert {(a, b): cosine for a, b, cosine in rows} == pytest.approx(expected)


def validate_and_measure_recall(rows: list, dense: DenseIndex) -> float:
    """Validate each result row and return the recall against the exact nearest neighbours."""

    def get_top_neighbours(name: str, others: list[str]) -> list[str]:
        return sorted(
            others, key=lambda o: (-round(dense.cosine(name, o), 9), natural(o))
        )[:5]

    actual = defaultdict(list)
    for name, neighbour, rank, cosine in sorted(rows, key=lambda row: row.rank):
        assert neighbour not in (name, *actual[name])
        assert (
            cosine == pytest.approx(dense.cosine(name, neighbour))
            and round(cosine, 9) >= 0.5
        )
        actual[name].append(neighbour)
        assert rank == len(actual[name])
    n_expected = n_found = 0
    for name, cosines in zip(dense.names, dense.cosines):
        assert actual[name] == get_top_neighbours(name, actual[name])
        candidates = [dense.names[n] for n in np.flatnonzero(cosines.round(9) >= 0.5)]
        expected = get_top_neighbours(
            name, [other for other in candidates if other != name]
        )
        n_expected = n_expected + len(expected)
        n_found = n_found + len(set(expected) & set(actual[name]))
    return n_found / n_expected


def test_diversification_considers_all_matches(spark, odd_dir):
    dense = DenseIndex.of_folder(odd_dir)
    expected = []
    for saved_id, matches in (
        run_sql(SEARCH_SAVED_QUERIES, odd_dir).to_pandas().groupby("saved_id")
    ):
        remaining = matches.sort_values("rank").assign(redundancy=0.0)
        for position in range(1, min(10, len(remaining)) + 1):
            selected = remaining.loc[
                (0.7 * remaining.score - 0.3 * remaining.redundancy).round(9).idxmax()
            ]
            expected.append(
                (
                    saved_id,
                    position,
                    *selected[["file_name", "rank", "score", "redundancy"]],
                )
            )
            remaining = remaining.drop(selected.name)
            cosines = [
                dense.cosine(selected.file_name, name) for name in remaining.file_name
            ]
            remaining["redundancy"] = np.maximum(remaining.redundancy, cosines)
    actual = collect_sorted_tuples(searching.diversify_results(spark, odd_dir))
    assert actual == [pytest.approx(row) for row in expected]
    index, queries = inputs.index_and_saved_queries(spark, odd_dir)
    small_pool_df = diversify(index, queries, 4, 0.7, 0.3, pool_size=3)
    actual = collect_sorted_tuples(
        small_pool_df, "saved_id", "place", "doc_id", "rank", "score", "redundancy"
    )
    assert actual == [pytest.approx(row) for row in expected if row[1] <= 4]
