"""Hand-computed and brute-force checks for spellings, identifying phrases, trends and phrase relaxation."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from termweave import TextIndex
from termweave.operators import diagnosis
from termweave.operators.spellings import term_spellings
from termweave.operators.trends import trending_phrases
from termweave.sources.tables import SCHEMAS
from tests.made_up_tables import START_TIME
from tests.support import (
    make_corpus,
    frame,
    capture_return_values,
    collect_sorted_tuples,
)


def brute_force_phrases(texts: dict[int, str | None]) -> list[tuple]:
    tokens_by_doc = {
        n: tuple(t.lower().split()) for n, t in texts.items() if t and t.split()
    }
    sequence_counts = Counter(tokens_by_doc.values())
    rows = []
    for doc_id, tokens in tokens_by_doc.items():
        other_texts = "\n".join(
            f" {' '.join(other)} " for other in sequence_counts if other != tokens
        )
        phrases = (
            (" ".join(tokens[start : start + n]), start + 1, n)
            for n in range(1, len(tokens) + 1)
            for start in range(len(tokens) - n + 1)
        )
        unique_phrase = next(
            (phrase for phrase in phrases if f" {phrase[0]} " not in other_texts),
            (None,) * 3,
        )
        rows.append((doc_id, sequence_counts[tokens], *unique_phrase))
    return sorted(rows)


def test_spellings_group_by_base_form_and_count_missed_documents(spark, as_if_large):
    texts = [
        "Café, (cafe) ... $cafe",
        "cafe\u0301 ca-fe !!",
        "«CAFE» café,",
        "한 '한' й",
        "и",
        None,
    ]
    assert collect_sorted_tuples(
        term_spellings(TextIndex(make_corpus(spark, dict(enumerate(texts)))))
    ) == sorted(
        [
            ("café,", "cafe", 4, 2, 1),
            *((term, "cafe", 4, 1, 2) for term in ("(cafe)", "cafe\u0301", "«cafe»")),
            *((term, "한", 2, 1, 0) for term in ("한", "'한'")),
            *((term, "и", 2, 1, 1) for term in "ий"),
        ]
    )


def test_trends_count_sessions_over_seven_utc_days(spark):
    searches = [(0, session, "new thing") for session in range(5)]
    searches += [(1, 5, "new thing"), (1, 6, "old"), (1, 7, "NOT old"), (1, 8, "exit")]
    searches += [(8, session, "'New thing' AND old") for session in (9, 9, 10, 11)]
    searches += [*[(8, 12, "script")] * 9, (20, 13, "alone"), (20, 14, "alone")]
    query_log = [
        (
            n,
            session,
            None,
            START_TIME + timedelta(days=day, hours=23),
            START_TIME,
            query,
        )
        for n, (day, session, query) in enumerate(searches)
    ]
    index = TextIndex(make_corpus(spark, {1: "a new thing", 2: "thing new"}))
    result = trending_phrases(
        index, frame(spark, query_log, SCHEMAS["query_log"]), 7, 2, 10
    )
    day = (START_TIME + timedelta(days=8)).date()
    surge = (3 - 2) / math.sqrt(2)
    assert collect_sorted_tuples(result) == [
        (day, 1, "new thing", 3, 2, surge, 1),
        (day, 2, "old", 3, 2, surge, 0),
    ]


def test_relaxing_repeated_term_phrase_uses_one_row_per_position(spark, monkeypatch):
    position_dfs = capture_return_values(monkeypatch, diagnosis, "_seed_places")
    corpus = make_corpus(spark, {1: "la " * 20_000, 2: "la " * 150})
    requests = frame(spark, [("oh " + "la " * 200,)], "query string")
    relaxed = diagnosis.relax_failed_phrases(corpus, requests)
    assert collect_sorted_tuples(relaxed, "start_no", "n_terms", "df") == [(2, 200, 1)]
    assert position_dfs[0].count() < 20_150
