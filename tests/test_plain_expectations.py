"""Check jobs against values computed by hand or in Python, independently of the reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds

from termweave.operators.phrases import frequent_phrases
from termweave.plans import indexing, searching
from tests import made_up_tables
from tests.brute_force import DenseIndex, natural
from tests.made_up_tables import START_TIME
from tests.support import make_corpus, collect_sorted_tuples

TEXTS = {
    "1.txt": "Red fox runs",
    "2.txt": "red fox red fox red hen sits by the old barn door",
    "3.txt": "red hen sits",
    "10.txt": "fox sits tis'",
    "11.txt": "the red fox",
}
FEEDS = {"1.txt": "a", "2.txt": "a", "3.txt": "a", "10.txt": "", "11.txt": ""}
DENSE_INDEX = DenseIndex(TEXTS)
# Maps saved_id to (query text, non-negated terms, matching documents).
SAVED_QUERIES = {
    1: ("red fox", ["red", "fox"], ["1.txt", "2.txt", "11.txt"]),
    2: ("sits AND NOT barn AND sits", ["sits", "sits"], ["3.txt", "10.txt"]),
    3: ("wolf", ["wolf"], []),
}
JUDGMENTS = [(1, "2.txt", 1), (1, "2.txt", 3), (1, "1.txt", -1), (1, "3.txt", 2)]
JUDGMENTS += [(1, "11.txt", None), (1, "gone.txt", 3), (2, "10.txt", 1)]
USER_QUERIES = [
    "NOT red",
    "red AND ",
    "rde fox",
    "red fox",
    "runs AND hen",
    "hen red",
    "hen AND NOT red",
]
USER_QUERIES += ["barnn AND NOT ''", "tis", "sits", "NOT barn AND red AND hen"]
USER_QUERIES += ["a hen sits by the old fox"]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    times = [START_TIME + timedelta(seconds=n) for n in range(len(USER_QUERIES))]
    tables = {
        "corpus_files": [
            (name, FEEDS[name] or None, START_TIME, text)
            for name, text in TEXTS.items()
        ],
        "file_changes": [
            (1, "1.txt", "put", None, times[1], START_TIME, "blue fox"),
            (2, "new.txt", "put", None, times[3], START_TIME, "red fox"),
            (3, "1.txt", "delete", None, times[5], START_TIME, None),
            (4, "1.txt", "put", None, times[5], START_TIME, "red fox"),
        ],
        "saved_queries": [
            (n, query, n == 2) for n, (query, _, _) in SAVED_QUERIES.items()
        ],
        "judgments": [
            (n, *judgment, START_TIME) for n, judgment in enumerate(JUDGMENTS)
        ],
        "query_log": [
            (n, 1, 1, times[n], START_TIME, query)
            for n, query in enumerate(USER_QUERIES)
        ]
        * 2,
        "watch_terms": [(1, " HEN "), (2, "*s"), (3, "r*d"), (4, "r_d")],
        # Synthetic index lines with a position gap and a position collision in 2.txt.
        "index_lines": [
            (1, 1, "<a : 1.txt: 2, 1 ; 2.txt: 1, 4>"),
            (1, 2, "<b : 2.txt: 4>"),
        ],
    }
    data_dir = made_up_tables.write(tmp_path_factory.mktemp("plain"), tables)
    return lambda job, *columns, **options: collect_sorted_tuples(
        job(spark, data_dir, **options), *columns
    )


def approx_rows(rows) -> list:
    return [pytest.approx(row) for row in sorted(rows)]


def ranked(scores: dict, tie_breaker=natural) -> list[tuple]:
    sorted_names = sorted(
        scores, key=lambda name: (-round(scores[name], 9), tie_breaker(name))
    )
    return [(rank, name, scores[name]) for rank, name in enumerate(sorted_names, 1)]


def cosines(saved_id: int, index: DenseIndex = DENSE_INDEX) -> dict[str, float]:
    _, terms, matches = SAVED_QUERIES[saved_id]
    return {
        name: index.scores(terms)[index.row[name]]
        for name in matches
        if name in index.row
    }


def bm25(saved_id: int, k1: float = 1.2, b: float = 0.75) -> dict[str, float]:
    def score_term(term: str, words: list[str]) -> float:
        tf, df = words.count(term), DENSE_INDEX.df[term]
        idf = math.log(1 + (5 - df + 0.5) / (df + 0.5))
        return idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(words) / 4.8))

    _, terms, matches = SAVED_QUERIES[saved_id]
    return {
        name: sum(score_term(term, DENSE_INDEX.words[name]) for term in terms)
        for name in matches
    }


def mean_vector(*names: str) -> np.ndarray:
    return DENSE_INDEX.matrix[[DENSE_INDEX.row[name] for name in names]].mean(axis=0)


def rank_terms_by_weight(vector: np.ndarray) -> list[tuple]:
    return ranked(
        {term: vector[n] for term, n in DENSE_INDEX.column.items() if vector[n] > 0},
        str,
    )


RANKING_COLUMNS = "saved_id", "rank", "file_name", "score"


def test_bm25(rows_of):
    assert bm25(1)["1.txt"] == pytest.approx(2 * math.log(4 / 3) * 2.2 / 1.8625)
    expected = [(n, *row) for n in SAVED_QUERIES for row in ranked(bm25(n))]
    assert rows_of(searching.bm25_search, *RANKING_COLUMNS) == approx_rows(expected)


def test_search_uses_per_feed_statistics(rows_of):
    feed_indexes = {
        f: DenseIndex({n: t for n, t in TEXTS.items() if FEEDS[n] == f})
        for f in ("", "a")
    }
    assert rows_of(searching.search_per_feed, "feed", *RANKING_COLUMNS) == approx_rows(
        (feed, n, *row)
        for feed in feed_indexes
        for n in SAVED_QUERIES
        for row in ranked(cosines(n, feed_indexes[feed]))
    )


def test_facets(rows_of):
    actual = rows_of(
        searching.search_facets, "saved_id", "feed", "n_matches", "share", "best_file"
    )
    assert actual == approx_rows(
        [
            (1, "", 1, 1 / 3, "11.txt"),
            (1, "a", 2, 2 / 3, "1.txt"),
            (2, "", 1, 0.5, "10.txt"),
            (2, "a", 1, 0.5, "3.txt"),
        ]
    )


def test_snippets(rows_of):
    columns = "saved_id", "rank", "position", "lead_in", "hit", "lead_out"
    assert rows_of(searching.result_snippets, *columns) == [
        (1, 1, 2, "the", "red fox", ""),
        (1, 2, 1, "", "Red fox", "runs"),
        (1, 3, 1, "", "red fox", "red fox red hen sits"),
        (2, 1, 3, "red hen", "sits", ""),
        (2, 2, 2, "fox", "sits", "tis'"),
    ]


def test_label_pages(rows_of):
    pages = rows_of(searching.ranked_label_pages, page_size=2)
    assert pages == [(1, 1, 2, "d11,d1"), (1, 2, 1, "d2"), (2, 1, 2, "d3,d10")]


def test_all_ngrams_of_long_shared_passage_are_frequent(spark):
    words = [f"w{n}" for n in range(150)]
    corpus = make_corpus(
        spark, {n: " ".join([f"own{n}"] * n + words) for n in range(5)}
    )
    expected = Counter(
        (" ".join(words[start:end]), end - start, 5)
        for end in range(151)
        for start in range(end - 1)
    )
    assert Counter(collect_sorted_tuples(frequent_phrases(corpus, 5, 0))) == expected


def test_term_document_matrix_values(rows_of):
    rows = rows_of(indexing.term_document_matrix, "term", "measure", "d2", "d3", "d4")
    log_tf = 1 + math.log10(2)
    cells = [
        2,
        log_tf,
        log_tf * math.log10(5 / 4),
        mean_vector("2.txt")[DENSE_INDEX.column["fox"]],
    ]
    assert len(rows) == 4 * len(DENSE_INDEX.df)
    assert [row[1:] for row in rows if row[0] == "fox"] == approx_rows(
        (measure, cell, 0, 0)
        for measure, cell in zip(["tf", "log_tf", "tf_idf", "weight"], cells)
    )


def test_index_history_for_single_file(rows_of):
    offset_seconds = [
        unix_seconds(column) - START_TIME.timestamp()
        for column in ("valid_from", "valid_to")
    ]
    rows = rows_of(
        indexing.index_history, "file_name", "term", "version_no", *offset_seconds
    )
    assert [row[1:] for row in rows if row[0] == "1.txt"] == [
        ("blue", 1, 1, 5),
        ("fox", 1, None, None),
        ("red", 1, None, 1),
        ("red", 2, 5, None),
        ("runs", 1, None, 1),
    ]
