"""Tests for periodic run detection against a brute-force search over all periods."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm import periodic_runs as module
from termweave.llm.hashing import window_hashes
from termweave.llm.periodic_runs import (
    find_runs,
    find_periodic_runs,
    synchronising_positions,
)
from termweave.llm.queries import periodic_run_report
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, sha256
from tests.support import get_physical_plan, collect_sorted_tuples

# Nested periodic runs over a three-word vocabulary, with partial final repetitions.
periodic_word_lists = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=7),
    lambda inner: st.one_of(
        st.builds(
            lambda w, n, tail: w * n + w[:tail],
            inner,
            st.integers(2, 6),
            st.integers(0, 9),
        ),
        st.builds(list.__add__, inner, inner),
    ),
    max_leaves=6,
).map(lambda words: " ".join(words[:900]))


def by_every_period(text: str | None, min_words: int = 6, min_turns: int = 4) -> tuple:
    """Return the word count, periodic runs and collapsed text, computed by brute force."""
    words = (text or "").encode().split()
    word_ids = {word: n for n, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_turns + 1):
        breaks = np.r_[
            -1, np.flatnonzero(codes[period:] != codes[:-period]), len(words) - period
        ]
        lengths = np.diff(breaks) - 1 + period
        for n in np.flatnonzero(lengths >= max(min_words, min_turns * period)):
            periods.setdefault((int(breaks[n]) + 1, int(lengths[n])), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    return len(words), tuple(runs), collapsed.decode()


def find_runs_in_batch(
    texts: list[str], min_words: int = 6, min_turns: int = 4
) -> list[tuple]:
    n_words, runs, collapsed = module._collapse_runs(
        min_words, min_turns, pa.array(texts, pa.string())
    )
    run_tuples = [
        tuple(tuple(run.values()) for run in text_runs)
        for text_runs in runs.to_pylist()
    ]
    return list(
        zip(
            n_words.tolist(),
            run_tuples,
            [text.decode() for text in collapsed.to_pylist()],
        )
    )


@given(
    st.lists(periodic_word_lists, min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(4, 5),
)
@settings(max_examples=400, deadline=None)
def test_nested_and_overlapping_runs_match_reference(texts, min_words, min_turns):
    expected = [by_every_period(text, min_words, min_turns) for text in texts]
    assert find_runs_in_batch(texts, min_words, min_turns) == expected


def test_periods_at_exactly_four_repetitions_and_one_word_short():
    rng, texts = random.Random(3), []
    for period in [*range(1, 70), 127, 128, 129, 256, 257]:
        random_pattern = rng.choices("ab", k=period - 1) + ["c"]
        for pattern in (
            random_pattern,
            ["a"] * (period - 1) + ["b"],
            ["b"] + ["a"] * (period - 1),
        ):
            texts += [" ".join(pattern * 4), " ".join(["x", *(pattern * 4)[:-1], "y"])]
    assert find_runs_in_batch(texts) == list(map(by_every_period, texts))


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        module, "pair_hashes", lambda a, b: (a + b) % np.uint64(3) << np.uint64(40)
    )
    texts = [
        f"{random_text(n, 40)} {(random_text(-n, n) + ' ') * 5}{random_text(n, 9)}"
        for n in range(1, 40)
    ]
    assert find_runs_in_batch(texts) == list(map(by_every_period, texts))


def test_synchronising_positions_are_sparse_consistent_and_skip_short_period_runs():
    passage = np.random.default_rng(0).integers(2, 1000, 4000)
    scale = 32
    symbols = np.concatenate([passage, [0, 1] * 500, passage, [-1]])
    runs = find_runs(symbols, np.array([0, len(symbols)]))
    positions = synchronising_positions(window_hashes(symbols, scale), scale, runs)

    def get_offsets(start: int, length: int) -> list[int]:
        return [
            pos - start
            for pos in positions
            if start <= pos <= start + length - 2 * scale
        ]

    assert get_offsets(0, 4000) == get_offsets(5000, 4000)
    assert (
        np.diff(get_offsets(0, 4000)).max() <= scale
        and len(get_offsets(0, 4000)) < 3 * 4000 / scale
    )
    assert get_offsets(4000, 1000) == []


def test_million_word_text_with_very_long_period():
    pattern = " ".join(map(str, range(200_000)))
    assert find_runs_in_batch(
        [f"so {pattern} {pattern} {pattern} {pattern} {pattern} 0 1", "la " * 1_000_000]
    ) == [
        (1_000_003, ((1, 1_000_002, 200_000),), f"so {pattern}"),
        (1_000_000, ((0, 1_000_000, 1),), "la"),
    ]


def test_edge_cases_match_reference(spark):
    repetitive_rows = [
        (8, "a b\ta  b\na b a b"),
        (8, "a a a"),
        (9, "a a a"),
        (None, "A a A a A a\xa0A a"),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *repetitive_rows]
    docs = documents(spark, rows, "Runs", "collapsed", "a.b")
    result_df = find_periodic_runs(docs, keep=["doc_id", "Runs", "a.b"])
    assert result_df.columns == ["doc_id", "a.b", "n_words", "runs", "collapsed"]
    assert Counter(
        (r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
        for r in result_df.collect()
    ) == Counter((doc_id, *by_every_period(text)) for doc_id, text in rows)


def test_report_selects_first_run_with_most_repetitions(spark):
    rows = [
        (1, f"{'p q r ' * 4}{'a b ' * 6}{'c ' * 6}"),
        (2, None),
        (3, "x y z " * 4 + "x"),
    ]
    assert collect_sorted_tuples(
        periodic_run_report(documents(spark, rows, "best"))
    ) == [
        (
            1,
            3,
            12,
            12,
            2,
            6000,
            sha256("0,12,3\n12,12,2\n24,6,1\n"),
            sha256("p q r a b c"),
        ),
        (2, 0, None, None, None, None, sha256(""), sha256("")),
        (3, 1, 0, 13, 3, 4333, sha256("0,13,3\n"), sha256("x y z")),
    ]


def test_empty_input_no_shuffle_and_min_turns_validation(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    assert find_periodic_runs(empty_df).count() == 0
    assert "Exchange" not in get_physical_plan(find_periodic_runs(empty_df))
    with pytest.raises(ValueError, match="min_turns"):
        find_periodic_runs(empty_df, min_turns=3)
