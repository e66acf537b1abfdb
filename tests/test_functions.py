"""Example-based and property-based tests for token, clause, file name and position functions."""

from __future__ import annotations

import sys
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import map_from_entries, struct

from termweave.functions.arrays import term_counts, term_positions, word_bigrams
from termweave.functions.clauses import parse_query
from termweave.functions.names import is_document, label, natural_sort_key
from termweave.functions.positions import phrase_starts, shortest_covering_span
from termweave.functions.text import WHITE_SPACE, has_token, terms, trim_white_space
from tests.brute_force import natural
from tests.support import frame

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
word_lists = st.lists(st.sampled_from("abc"), max_size=14)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x``, preserving input order."""
    df = frame(spark, enumerate(values), f"n int, x {data_type}").select(
        "n", expression
    )
    return [row[1] for row in sorted(df.collect(), key=lambda row: row.n)]


def test_whitespace_matches_python_isspace(spark):
    assert WHITE_SPACE == "".join(
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    )
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF)]
    assert evaluate_expression(spark, has_token("x"), characters) == [
        not c.isspace() for c in characters
    ]
    assert evaluate_expression(
        spark, trim_white_space("x"), [f"{WHITE_SPACE}a b{WHITE_SPACE}"]
    ) == ["a b"]


def test_terms_use_full_unicode_lowercase_mapping(spark):
    texts = ["İSTANBUL ΟΔΟΣ Straße", " The, the\r\nTHE ", "", " "]
    assert evaluate_expression(spark, terms("x"), [*texts, None]) == [
        t.lower().split() for t in texts
    ] + [[]]


def test_parses_query_clauses(spark):
    expected = {
        "a and B": [(False, ["a", "and", "b"])],
        "'a AND b'": [(False, ["a"]), (False, ["b"])],
        "a OR b NOT c": [(False, ["a", "or", "b", "not", "c"])],
        "NOT b AND \"'a": [(True, ["b"]), (False, ["a"])],
        "'NOT a'": [(False, ["not", "a"])],
        "a AND NOT ": [(False, ["a"]), (False, ["not"])],
        "a AND NOT NOT b": [(False, ["a"]), (True, ["not", "b"])],
        "a AND  NOT \t''": [(False, ["a"]), (True, [])],
        "a\tAND b": [(False, ["a", "and", "b"])],
        "' 'a' '": [(False, ["'a'"])],
        "a AND ": [(False, ["a"]), (False, [])],
        "": [(False, [])],
        None: [],
    }
    assert evaluate_expression(spark, parse_query("x"), list(expected)) == list(
        expected.values()
    )


def test_document_name_filter_and_labels(spark):
    names = ["7.txt", "a.txt.txt", "a.TXT", ".a.txt", "_a.txt", "a.txt.bak"]
    assert evaluate_expression(spark, is_document("x"), names) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, label("x"), names[:3]) == ["d7", "da", "da.TXT"]
    assert evaluate_expression(spark, label("x"), [7], "bigint") == ["d7"]


@batch_settings
@given(
    st.lists(
        st.text("00129aA.É- \0", max_size=14), min_size=60, max_size=120, unique=True
    )
)
def test_natural_sort_order(spark, names):
    names = [*names, "9" * 9, "1" + "0" * 9, "1" + "0" * 30]
    keys = evaluate_expression(spark, natural_sort_key("x"), names)
    assert [name for _, name in sorted(zip(keys, names))] == sorted(names, key=natural)


@batch_settings
@given(st.lists(word_lists, min_size=30, max_size=60))
def test_term_counts_positions_and_bigrams(spark, texts):
    expression = struct(
        term_counts("x"),
        term_positions("x"),
        term_positions("x", "!= 'b'"),
        word_bigrams("x"),
    )
    for words, actual in zip(
        texts, evaluate_expression(spark, expression, texts, "array<string>")
    ):
        positions = [
            (w, [i + 1 for i, x in enumerate(words) if x == w])
            for w in sorted(set(words))
        ]
        assert actual == (
            sorted(Counter(words).items()),
            positions,
            [entry for entry in positions if entry[0] != "b"],
            [f"{a} {b}" for a, b in zip(words, words[1:])],
        )


@batch_settings
@given(
    st.lists(
        st.tuples(word_lists, st.lists(st.sampled_from("abc"), max_size=3)), min_size=40
    )
)
def test_phrase_starts_and_shortest_covering_span(spark, cases):
    df = (
        frame(spark, cases, "words array<string>, phrase array<string>")
        .withColumn("positions", map_from_entries(term_positions("words")))
        .select(
            "words",
            "phrase",
            phrase_starts("phrase"),
            shortest_covering_span("map_keys(positions)"),
        )
    )
    for words, phrase, starts, shortest_span in df.collect():
        offsets = range(len(words))
        assert starts == [
            i + 1 for i in offsets if phrase and words[i : i + len(phrase)] == phrase
        ]
        spans = [(j - i + 1, i + 1) for i in offsets for j in offsets[i:]]
        covering_spans = [
            (n, start)
            for n, start in spans
            if set(words[start - 1 :][:n]) == set(words)
        ]
        assert shortest_span == min(covering_spans, default=None)
