"""Tests for the toxicity classifier on synthetic insults, misspellings and edge cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm.subword_bags import SubwordBags, SubwordClassifier
from termweave.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import EDGE_CASE_DOCUMENTS, counted, documents, random_text
from tests.support import frame

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["blockhead", "grubworm", "dimwhistle"]
ROWS = [
    (
        100 + n,
        f"{random_text(n, 40)} {INSULTS[n % 3] if n % 5 == 0 else ''} {random_text(-n, 20)}",
    )
    for n in range(400)
]
TRUE_LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in ROWS]


@pytest.fixture(scope="module")
def model(spark) -> SubwordClassifier:
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (4, 0),
        (4, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 1),
        (100, 0),
    ]
    docs_df = documents(spark, ROWS + EDGE_CASE_DOCUMENTS, "toxic", "draw")
    return train_toxicity(
        docs_df, frame(spark, TRUE_LABELS + edge_case_labels, LABEL_SCHEMA)
    )


def test_generalizes_to_unseen_texts_and_misspellings(model):
    words = [
        *INSULTS,
        "BLOCKHEAD,",
        "blockheaad",
        "grubwormz",
        "d1mwhistle",
        "",
        "sunflower",
    ]
    texts = pa.array(
        [f"{random_text(1000 + n, 12)} {word}" for n, word in enumerate(words)]
    )
    assert (model.probabilities(texts)[:, 1] >= 0.3).tolist() == [True] * 7 + [
        False
    ] * 2


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = random_text(0, 50_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, long_text + " grubworm" * 1000])
    )[:, 1]
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, "you grubworm")], "score", "row", "a.b"
    )
    scores = score_toxicity(docs_df, model, keep=["doc_id", "score"]).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert counted(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize(
    "bound, most_rows", [({"max_rows": 20}, 20), ({"max_bytes": 4000}, 12)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most_rows):
    monkeypatch.setattr(SubwordClassifier, "fit", lambda *sample, seed: sample)
    texts, labels, class_counts = train_toxicity(
        documents(spark, ROWS), frame(spark, TRUE_LABELS, LABEL_SCHEMA), **bound
    )
    assert 8 <= len(texts) <= most_rows
    assert set(labels) == {0, 1}
    assert class_counts.tolist() == [320, 80]


@pytest.mark.parametrize("labels", [[], [(100, 0), (101, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = documents(spark, ROWS[:9])
    prior_model = train_toxicity(docs_df, frame(spark, labels, LABEL_SCHEMA))
    (score,) = {row.score for row in score_toxicity(docs_df, prior_model).collect()}
    assert score < 0.3


def test_probabilities_and_gradient_match_per_word_reference():
    texts = ["Some words, some MORE words", "", "wörds", random_text(1, 30)]
    labels = [0, 1, 1, 0]
    normal = np.random.default_rng(0).normal
    buckets = np.arange(0, 64, 2)
    model = SubwordClassifier(
        6, buckets, normal(size=(32, 3)), normal(size=(3, 2)), normal(size=2)
    )

    def reference_probabilities(embeddings: np.ndarray) -> np.ndarray:
        embedding_table = np.zeros((64, 3))
        embedding_table[buckets] = embeddings
        exp_logits = []
        for text in texts:
            words = text.replace(",", " ").lower().split()
            subwords = (
                SubwordBags.of(pa.array([word]), 6).words.members.values
                for word in words
            )
            total = sum(
                (embedding_table[ids].mean(axis=0) for ids in subwords), np.zeros(3)
            )
            exp_logits.append(
                np.exp(total / (len(words) + 16) @ model.output + model.bias)
            )
        return exp_logits / np.sum(exp_logits, axis=1, keepdims=True)

    actual = model.probabilities(pa.array(texts))
    assert actual == pytest.approx(reference_probabilities(model.embeddings))
    bucket_gradients = (
        SubwordBags.of(pa.array(texts), 6)
        .restricted(buckets)
        .spread(actual - np.eye(2)[labels])
    )
    step = 1e-6 * normal(size=(32, 3))
    loss_plus, loss_minus = (
        -np.log(reference_probabilities(model.embeddings + s)[range(4), labels])
        for s in (step, -step)
    )
    assert (loss_plus - loss_minus).sum() / 2 == pytest.approx(
        (bucket_gradients @ model.output.T * step).sum(), 1e-4
    )


def test_spread_is_transpose_of_average():
    bags = SubwordBags.of(
        pa.array([text for _, text in EDGE_CASE_DOCUMENTS]), bucket_bits=10
    )
    normal = np.random.default_rng(0).normal
    bucket_vectors = normal(size=(1024, 2))
    text_vectors = normal(size=(len(EDGE_CASE_DOCUMENTS), 2))
    assert (bags.average(bucket_vectors) * text_vectors).sum() == pytest.approx(
        (bags.spread(text_vectors) * bucket_vectors).sum()
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        score_toxicity(
            empty_df, train_toxicity(empty_df, frame(spark, TRUE_LABELS, LABEL_SCHEMA))
        ).count()
        == 0
    )
