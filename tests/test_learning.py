"""Validate models against dense linear algebra, held-out data and synthetic ground truth."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from termweave import TextIndex
from termweave.errors import ConvergenceError
from termweave.learning import topics
from termweave.learning.classification import classify_documents
from termweave.learning.clustering import cluster_documents
from termweave.learning.latent import latent_coordinates
from termweave.learning.topics import compute_topic_mixtures
from termweave.plans.inputs_sql import SAVED_SEARCH
from termweave.plans.relevance_sql import GRADES
from termweave.plans.searching_sql import ANY_TERM_SCORES
from tests.brute_force import make_topic_texts
from tests.support import (
    make_corpus,
    frame,
    capture_return_values,
    collect_sorted_tuples,
)

GRADED_COSINES_SQL = f"""
WITH {SAVED_SEARCH}, {GRADES}, {ANY_TERM_SCORES}
SELECT saved_id, file_name, held_out, grade, coalesce(score, 0) AS cosine
FROM grades LEFT JOIN any_term_scores USING (query, file_name)"""


@pytest.mark.parametrize("n_distinct", [3, 12, 13])
def test_no_empty_clusters_given_enough_distinct_vectors(spark, n_distinct):
    texts = {n: f"word{n % n_distinct} " * (1 + n % 2) for n in range(40)}
    rows = cluster_documents(TextIndex(make_corpus(spark, texts)).weights, 12).collect()
    assert len({row.cluster_no for row in rows}) == min(n_distinct, 12)
    assert (
        len({(row.doc_id % n_distinct, row.cluster_no) for row in rows}) == n_distinct
    )


def test_classification_with_no_labels_or_too_many_classes_for_one_pass(spark):
    weights = TextIndex(
        make_corpus(spark, {n: f"word{n % 60}" for n in range(120)})
    ).weights
    labels = frame(
        spark, [(n, f"s{n}") for n in range(60)], "doc_id bigint, subject string"
    )
    assert collect_sorted_tuples(classify_documents(weights, labels)) == [
        (n + 60, f"s{n}") for n in range(60)
    ]
    assert collect_sorted_tuples(classify_documents(weights, labels.limit(0))) == [
        (n, None) for n in range(120)
    ]


@pytest.mark.parametrize(
    ("texts", "rank"), [(["a b", "a b", "b c", "d"], 3), (["a", "a a"], 0)]
)
def test_latent_dimensions_are_capped_at_matrix_rank(spark, texts, rank):
    weights = TextIndex(make_corpus(spark, dict(enumerate(texts)))).weights
    dimensions = Counter(
        row.dimension for row in latent_coordinates(weights, 10).collect()
    )
    assert dimensions == dict.fromkeys(range(1, rank + 1), len(texts))


def test_topic_model_recovers_ground_truth_topics(spark):
    texts = {name: f"{text} end" for name, text in make_topic_texts(4, 200).items()}
    texts |= {"common.txt": "end", "blank.txt": " ", "null.txt": None}
    mixtures = defaultdict(list)
    for row in compute_topic_mixtures(
        TextIndex(make_corpus(spark, texts)).weights, n_topics=6
    ).collect():
        mixtures[row.doc_id].append(row)
    assert [row.share for row in mixtures.pop("common.txt")] == pytest.approx(
        [1 / 6] * 6
    )
    assert len(mixtures) == 200
    n_correct_terms = 0
    for name, rows in mixtures.items():
        assert sum(row.share for row in rows) == pytest.approx(1)
        top_terms = max(rows, key=lambda row: row.share).main_terms
        n_correct_terms += sum(
            term.startswith(f"s{int(name[:-4]) % 4}") for term in top_terms
        )
    assert n_correct_terms >= 0.9 * 200 * 10


def test_topic_model_recovers_topic_of_rare_terms(spark):
    # Synthetic data: 6,000 background terms occur in 20 texts each, the target terms in only 12.
    texts = {n: " ".join(f"w{k}" for k in range(n % 3, 6000, 3)) for n in range(60)}
    texts |= {100 + n: " ".join(f"planted{k}" for k in range(10)) for n in range(12)}
    mixtures = compute_topic_mixtures(
        TextIndex(make_corpus(spark, texts)).weights, n_topics=4
    )
    dominant_topic = (
        mixtures.where("doc_id = 100").orderBy("share", ascending=False).first()
    )
    assert (
        dominant_topic.share > 0.9
        and sorted(dominant_topic.main_terms) == texts[100].split()
    )


def test_topic_model_stops_at_first_iteration_within_tolerance(spark, monkeypatch):
    explained = capture_return_values(monkeypatch, topics, "_explained")
    factors = capture_return_values(monkeypatch, topics, "_with_gram")
    weights = TextIndex(make_corpus(spark, make_topic_texts(4, 60))).weights
    compute_topic_mixtures(weights, n_topics=6, tolerance=0.002)
    relative_changes = np.diff(explained, prepend=0) / explained
    assert (relative_changes[:-1] > 0.002).all() and relative_changes[-1] <= 0.002

    terms = collect_sorted_tuples(factors[-2].frame, "term", "v")
    documents = collect_sorted_tuples(factors[-1].frame, "doc_id", "v")
    row_index, column_index = (
        {key: n for n, (key, _) in enumerate(factor)} for factor in (documents, terms)
    )
    matrix = np.zeros((len(row_index), len(column_index)))
    for doc_id, term, weight in collect_sorted_tuples(
        weights.where("weight > 0"), "doc_id", "term", "weight"
    ):
        matrix[row_index[doc_id], column_index[term]] = weight
    reconstruction = (
        np.array([v for _, v in documents]) @ np.array([v for _, v in terms]).T
    )
    assert (matrix**2).sum() - (
        (matrix - reconstruction) ** 2
    ).sum() == pytest.approx(explained[-1], rel=1e-4)


def test_non_convergence_raises_error(spark):
    weights = TextIndex(make_corpus(spark, make_topic_texts(4, 60))).weights
    with pytest.raises(ConvergenceError):
        cluster_documents(weights, 12, tolerance=-1, max_passes=1)
    with pytest.raises(ConvergenceError):
        latent_coordinates(weights, 10, max_passes=1)
    with pytest.raises(ConvergenceError):
        compute_topic_mixtures(weights, 4, max_passes=1)
