"""Worked examples of weights and rankings, consistent across raw text, index text and stored tables."""

from __future__ import annotations

import pytest

from termweave import (
    Index,
    TextIndex,
    search,
    search_one,
)
from termweave.scaling.settings import BROADCAST_BYTES
from tests.support import (
    make_corpus,
    make_queries,
    capture_return_values,
    settings,
    collect_sorted_tuples,
)

PLAYS = {
    "1.txt": "antony brutus caeser cleopatra mercy worser",
    "2.txt": "antony brutus caeser calpurnia ",
    "3.txt": "mercy worser",
    "4.txt": "brutus caeser mercy worser",
    "5.txt": "caeser mercy worser",
    "6.txt": "antony caeser mercy ",
    "7.txt": "angels fools fear in rush to tread where",
    "8.txt": "angels fools fear in rush to tread where",
    "9.txt": "angels fools in rush to tread where",
    "10.txt": "fools fear in rush to tread where",
}
# Positional index of the ten documents above, in text format.
PLAY_INDEX = """\
<angels : 7.txt: 1 ; 8.txt: 1 ; 9.txt: 1>
<antony : 1.txt: 1 ; 2.txt: 1 ; 6.txt: 1>
<brutus : 1.txt: 2 ; 2.txt: 2 ; 4.txt: 1>
<caeser : 1.txt: 3 ; 2.txt: 3 ; 4.txt: 2 ; 5.txt: 1 ; 6.txt: 2>
<calpurnia : 2.txt: 4>
<cleopatra : 1.txt: 4>
<fear : 10.txt: 2 ; 7.txt: 3 ; 8.txt: 3>
<fools : 10.txt: 1 ; 7.txt: 2 ; 8.txt: 2 ; 9.txt: 2>
<in : 10.txt: 3 ; 7.txt: 4 ; 8.txt: 4 ; 9.txt: 3>
<mercy : 1.txt: 5 ; 3.txt: 1 ; 4.txt: 3 ; 5.txt: 2 ; 6.txt: 3>
<rush : 10.txt: 4 ; 7.txt: 5 ; 8.txt: 5 ; 9.txt: 4>
<to : 10.txt: 5 ; 7.txt: 6 ; 8.txt: 6 ; 9.txt: 5>
<tread : 10.txt: 6 ; 7.txt: 7 ; 8.txt: 7 ; 9.txt: 6>
<where : 10.txt: 7 ; 7.txt: 8 ; 8.txt: 8 ; 9.txt: 7>
<worser : 1.txt: 6 ; 3.txt: 2 ; 4.txt: 4 ; 5.txt: 3>
"""
PLAY_RANKINGS = {
    "fools fear in": [(10, 0.694479), (7, 0.627864), (8, 0.627864)],
    "'antony' AND 'brutus'": [(2, 0.577877), (1, 0.538393)],
    "'angels' AND NOT 'fools'": [],
    "'angels fools' AND NOT 'mercy'": [(9, 0.594034), (7, 0.537054), (8, 0.537054)],
    "mercy": [
        (3, 0.603298),
        (5, 0.516570),
        (6, 0.446453),
        (4, 0.384486),
        (1, 0.219176),
    ],
    "caeser AND NOT brutus": [(5, 0.516570), (6, 0.446453)],
    "mercy AND NOT antony AND NOT brutus": [(3, 0.603298), (5, 0.516570)],
    "fools AND NOT 'fools fear'": [(9, 0.359756)],
    "antony AND NOT zzz": [(6, 0.775474), (2, 0.408621), (1, 0.380701)],
    "fools in": [(9, 0.508772)],
    "'fools fear' AND fools": [(10, 0.589028), (7, 0.532528), (8, 0.532528)],
    "fools": [(9, 0.359756), (10, 0.359756), (7, 0.325248), (8, 0.325248)],
    "fear fools": [],
    "antony AND zzz": [],
    "NOT mercy": [],
}
EDGE_CASE_TEXTS = {
    1: "x a a a b",
    2: "X b\na",
    3: "x",
    4: "",
    5: " \t\n",
    6: "x a, b",
    7: "x a  b ",
    8: None,
}
EDGE_CASE_RANKINGS = {
    "x": [(1, 0), (2, 0), (3, 0), (6, 0), (7, 0)],
    "a a": [(1, 0.958946)],
    "a a a a": [],
    "a b": [(7, 1), (1, 0.992283)],
    "b a": [(2, 1)],
    "a,": [(6, 0.990525)],
    "a AND NOT 'a b'": [(2, 0.916383)],
}


def collect_rankings(
    index: Index, queries: list[str]
) -> dict[str, list[tuple[int, float]]]:
    rankings = {query: [] for query in queries}
    for row in (
        search(index, make_queries(index.spark, queries)).orderBy("rank").collect()
    ):
        rankings[row.query].append(
            (int(str(row.doc_id).removesuffix(".txt")), round(row.score, 6))
        )
    return rankings


def test_groups_only_candidate_postings(spark, monkeypatch):
    texts = {n: "common often" + " rare" * (n in (5, 50)) for n in range(200)}
    index = Index(TextIndex(make_corpus(spark, texts)).postings)
    entry_dfs = capture_return_values(monkeypatch, Index, "entries_for")
    assert collect_sorted_tuples(
        search_one(index, "common AND rare AND often"), "doc_id"
    ) == [(5,), (50,)]
    assert collect_sorted_tuples(entry_dfs[0], "doc_id") == [(5,), (50,)]
    plan = entry_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "options", [{}, {BROADCAST_BYTES: "1500"}], ids=["small log", "large log"]
)
def test_search_with_limit_does_not_checkpoint_all_matches(spark, monkeypatch, options):
    words = " ".join(f"w{n}" for n in range(30))
    corpus = make_corpus(spark, {n: f"{words} other{n % 7}" for n in range(100)})
    queries = make_queries(spark, [f"w0 AND {word}" for word in words.split()])
    checkpoints = capture_return_values(monkeypatch, type(corpus), "checkpoint")
    with settings(spark, options):
        assert search(TextIndex(corpus), queries, limit=2).count() == 60
    assert max(df.count() for df in checkpoints) <= 100


def test_ranking_handles_repeated_terms_blank_texts_and_zero_norms(spark):
    assert (
        collect_rankings(
            TextIndex(make_corpus(spark, EDGE_CASE_TEXTS)), list(EDGE_CASE_RANKINGS)
        )
        == EDGE_CASE_RANKINGS
    )


def test_long_phrase_query_requires_all_terms_in_order(spark):
    words = [f"w{n}" for n in range(1200)]
    swapped = [*words[:-2], words[-1], words[-2]]
    texts = {
        1: " ".join(words),
        2: " ".join(swapped),
        3: " ".join(words[1:]),
        4: "other",
    }
    assert collect_sorted_tuples(
        search_one(TextIndex(make_corpus(spark, texts)), texts[1]), "doc_id"
    ) == [(1,)]
