"""Tests for attention model causality, normalisation and training, and the unigram baseline."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from termweave.llm.attention import Adam, ForwardPass, init_weights, iter_window_batches
from termweave.llm.language_model import score_texts, train_and_score
from termweave.llm.ragged import RaggedArray
from termweave.llm.unigram import count_words, unigram_scores
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text


def make_random_weights(vocab_size: int, window: int) -> dict:
    normal = np.random.default_rng(0).normal
    weights = init_weights(vocab_size, np.ones(vocab_size), 4, window, seed=0)
    return {name: normal(0, 0.6, array.shape) for name, array in weights.items()}


def test_batched_attention_matches_per_token_reference():
    w = make_random_weights(5, 6)
    inputs, targets = np.random.default_rng(2).integers(0, 5, (2, 3, 6))
    expected = np.zeros(inputs.shape)
    for row, pos in np.ndindex(inputs.shape):
        context = w["embedding"][inputs[row, : pos + 1]]
        exp_logits = np.exp2(
            context @ w["query"] @ context[-1] + w["distance_bias"][pos::-1]
        )
        attended = context[-1] + w["value"] @ (exp_logits @ context) / exp_logits.sum()
        hidden = attended + w["contract"] @ np.maximum(w["expand"] @ attended, 0)
        exp_logits = np.exp2(w["output"] @ np.append(hidden, 1))
        expected[row, pos] = exp_logits[targets[row, pos]] / exp_logits.sum()
    assert ForwardPass(w, inputs).probabilities(targets) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    weights = make_random_weights(5, 6)
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 5, (2, 3, 6))
    loss_mask = rng.random((3, 6)) < 0.8
    gradients, tokens = ForwardPass(weights, inputs).gradients(targets, loss_mask)
    assert tokens.tolist() == list(range(5))
    for name, array in weights.items():
        delta = rng.normal(0, 1e-6, array.shape)
        loss_plus, loss_minus = (
            -np.log(
                ForwardPass({**weights, name: perturbed}, inputs).probabilities(targets)
            )[loss_mask].mean()
            for perturbed in (array + delta, array - delta)
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


@pytest.mark.parametrize("scale", [1, 100])
def test_continuation_probabilities_sum_to_one(scale):
    weights = make_random_weights(3, 5)
    weights["embedding"] *= scale
    sequences = np.array(
        [(0, *continuation) for continuation in product(range(3), repeat=5)]
    )
    probabilities = ForwardPass(weights, sequences[:, :-1]).probabilities(
        sequences[:, 1:]
    )
    assert probabilities.prod(axis=1).sum() == pytest.approx(1)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    optimiser = Adam(init_weights(4, np.ones(4), 8, 12, seed=0))
    loss_mask = np.tile(np.arange(12) >= 2, (32, 1))
    for _ in range(300):
        sequences = np.tile(rng.integers(0, 4, (32, 3)), 5)[:, :13]
        forward = ForwardPass(optimiser.weights, sequences[:, :-1])
        optimiser.step(*forward.gradients(sequences[:, 1:], loss_mask), rate=0.03)
    assert forward.probabilities(sequences[:, 1:])[loss_mask].mean() > 0.95


@given(st.lists(st.integers(1, 30), min_size=1), st.integers(1, 6), st.integers(0, 5))
def test_windows_score_each_token_once_with_context(lengths, stride, overlap):
    tokens = RaggedArray.of_lengths(np.arange(sum(lengths)), lengths)
    scored_tokens = []
    for batch in iter_window_batches(tokens, stride + overlap, overlap, batch=3):
        for window, pos in zip(*np.nonzero(batch.scored)):
            row = batch.row[window]
            target = batch.targets[window, pos]
            assert pos >= min(overlap, target - tokens.offsets[row])
            scored_tokens.append((row, target))
    assert scored_tokens == list(zip(tokens.owners(), tokens.values))


def test_held_out_ordered_text_scores_higher_than_shuffled(spark, tokenizer_path):
    words = "one two three four five six seven eight nine ten".split() * 40
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    rows = [
        *((100 + n, " ".join(words[n % 50 :])) for n in range(500)),
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    docs = documents(
        spark, [*rows, (98, " ".join(words)), (99, shuffled)], "phase", "score"
    )
    model, scores_df = train_and_score(
        docs, tokenizer_path, docs.doc_id >= 100, ["doc_id", "phase"]
    )
    results = scores_df.collect()
    score_by_id = {row.doc_id: row.score for row in results}
    assert len(results) == len(rows) + 2
    assert all(-math.inf < row.score < 0 for row in results)
    assert score_by_id[1] == pytest.approx(score_by_id[2])
    # A unigram model would score both texts at -400.
    assert score_by_id[99] < -400 < -100 < score_by_id[98]
    rescored = score_texts(docs, model, tokenizer_path).collect()
    assert sorted(r.score for r in rescored) == pytest.approx(
        sorted(r.score for r in results), rel=1e-4
    )


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 2**20])
def test_unigram_scores_match_reference(spark, frequent_bytes):
    train_rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        *((100 + n, random_text(n, 50).title()) for n in range(30)),
    ]
    rows = [*train_rows, EDGE_CASE_DOCUMENTS[-1]]

    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), "end"]

    frequencies = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = frequencies.total() + 0.1 * (len(frequencies) + 1)
    counts = count_words(documents(spark, train_rows))
    assert (counts.n_rows, counts.totals["n_tokens"]) == (
        len(frequencies),
        frequencies.total(),
    )
    docs = documents(spark, rows, "n_tokens", "rare")
    results = unigram_scores(
        docs, counts, docs.columns, frequent_bytes=frequent_bytes
    ).collect()
    assert Counter(row[:2] for row in results) == Counter(rows)
    for row in results:
        token_counts = [frequencies[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        assert row.base_score == pytest.approx(expected, 1e-12)


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_empty_training_set(spark, tokenizer_path, rows):
    docs = documents(spark, rows)
    _, scores_df = train_and_score(docs, tokenizer_path, lit(False))
    assert [r.score for r in scores_df.collect()] == pytest.approx(
        [-14.1] * len(rows), abs=0.3
    )
    baseline = unigram_scores(docs, count_words(docs.where("false"))).collect()
    assert [tuple(row) for row in baseline] == [(1, 3, 0, 0.0)] * len(rows)
