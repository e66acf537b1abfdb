"""Tests for the shuffle volume of corpus-wide jobs when tables are too large to broadcast."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from termweave import TextIndex, build_postings
from termweave.learning.clustering import cluster_documents
from termweave.learning.latent import latent_coordinates
from termweave.learning.topics import compute_topic_mixtures
from termweave.operators.feedback import blind_feedback_search
from termweave.scaling import checkpoint
from termweave.scaling.settings import BROADCAST_BYTES
from tests.support import (
    make_corpus,
    frame,
    make_queries,
    settings,
    run_with_shuffle_metrics,
)

N_DOCUMENTS, N_WORDS = 400, 120
N_POSTINGS = N_DOCUMENTS * N_WORDS


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    # Synthetic data: each document is sampled from one of three overlapping vocabularies.
    rng = random.Random(1)
    vocabularies = [
        [f"w{n}" for n in range(start, start + 150)] for start in (0, 75, 150)
    ]
    return {
        f"{n}.txt": " ".join(rng.sample(vocabularies[n % 3], N_WORDS))
        for n in range(N_DOCUMENTS)
    }


@pytest.fixture(scope="module")
def weights(spark, texts) -> DataFrame:
    return checkpoint(TextIndex(make_corpus(spark, texts)).weights)


@pytest.fixture(autouse=True)
def few_broadcasts(spark) -> Iterator[None]:
    with settings(
        spark, {BROADCAST_BYTES: "60000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def test_topic_mixtures_shuffle_matrix_once(spark, weights):
    result, n_shuffled, _ = run_with_shuffle_metrics(
        spark, lambda: compute_topic_mixtures(weights, 3)
    )
    assert n_shuffled < 2 * N_POSTINGS and len(result) == 3 * N_DOCUMENTS


def test_feedback_does_not_shuffle_all_query_document_scores(spark, texts):
    index = TextIndex(make_corpus(spark, texts))
    query_texts = [f"w{n}" for n in range(100)]
    queries = make_queries(spark, query_texts)
    result, n_shuffled, _ = run_with_shuffle_metrics(
        spark, lambda: blind_feedback_search(index, queries, 2, 1, 9)
    )
    assert n_shuffled < len(query_texts) * N_DOCUMENTS and len(result) == len(
        query_texts
    )


def test_clustering_shuffles_matrix_once(spark, weights):
    result, n_shuffled, _ = run_with_shuffle_metrics(
        spark, lambda: cluster_documents(weights, 3)
    )
    assert n_shuffled < 2 * N_POSTINGS and len(result) == N_DOCUMENTS


def test_latent_coordinates_shuffle_matrix_once(spark, weights):
    result, n_shuffled, _ = run_with_shuffle_metrics(
        spark, lambda: latent_coordinates(weights, 3)
    )
    assert n_shuffled < 2 * N_POSTINGS and len(result) == 3 * N_DOCUMENTS
