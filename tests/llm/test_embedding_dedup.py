"""Tests for embedding deduplication against a double-precision all-pairs reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from termweave.llm.embedding_dedup import (
    find_embedding_duplicates,
    iter_candidate_pairs,
    quantise,
)
from tests.llm.support import counted, component_min_ids
from tests.support import frame

SCHEMA = "vec_id long, embedding array<double>"


def unit_vector(vector: list | None) -> np.ndarray | None:
    if (
        not vector
        or not all(x is not None and math.isfinite(x) for x in vector)
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_few_false_positives(dimensions):
    rng = np.random.default_rng(dimensions)
    matrix = rng.normal(size=(6, dimensions)).repeat(50, axis=0)
    matrix += rng.normal(size=matrix.shape) * rng.uniform(0.2, 0.5, (300, 1))
    normalised = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_candidate = np.zeros((300, 300), bool)
    for rows, columns in iter_candidate_pairs(quantise(matrix), quantise(matrix), 0.9):
        is_candidate[rows, columns] = True
    assert is_candidate[normalised @ normalised.T >= 0.9].all()
    assert not is_candidate[normalised @ normalised.T < 0.87].any()


def test_edge_cases_duplicates_and_pairs_at_threshold(spark, as_if_large):
    rng = np.random.default_rng(1)
    clusters = rng.normal(size=(8, 16)).repeat(15, axis=0) + rng.normal(
        0, 0.4, (120, 16)
    )
    angles = [0, math.acos(0.9 + 1e-9), -math.acos(0.9 - 1e-9)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    extreme = [[1e300, 1e300, 0.0], [1e-300, 1e-300, 0.0]]
    vectors = [*clusters.tolist(), *[clusters[0].tolist()] * 60, *invalid, *extreme]
    vectors += [[math.cos(angle), math.sin(angle)] for angle in angles]
    rows = [
        *enumerate(vectors),
        (None, vectors[30]),
        (None, None),
        (3, vectors[3]),
        (3, [5.0]),
    ]

    ids = [vec_id for vec_id, _ in rows]
    normalised = [unit_vector(vector) for _, vector in rows]
    valid_indices = [row for row, vector in enumerate(normalised) if vector is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if len(normalised[a]) == len(normalised[b])
        and normalised[a] @ normalised[b] >= 0.9
    ]
    degrees = Counter(row for edge in edges for row in edge)
    df = frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["vector", "kept"], lit(0))
    )
    assert counted(find_embedding_duplicates(df, block_bytes=8000)) == Counter(
        (ids[row], degrees[row], min_id, ids[row] == min_id)
        for row, min_id in enumerate(component_min_ids(ids, edges))
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(frame(spark, [], SCHEMA)).count() == 0
