"""Check that estimates stay within their documented error bounds of the exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from termweave import TextIndex
from termweave.operators.estimates import hit_counts
from termweave.plans import estimates
from termweave.plans.searching_sql import RANKED_LABEL_LISTS
from tests.brute_force import read_rows
from tests.support import make_queries, run_sql, collect_sorted_tuples


def test_vocabulary_size(spark, data_dir, dense):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "corpus_files"):
        if row["file_name"] in dense.words:
            for group in ((False, row["feed"] or ""), (True, "")):
                groups[group].append(dense.words[row["file_name"]])
    rows = estimates.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for is_total, feed, n_tokens, n_terms, n_bigrams in rows:
        texts = groups[is_total, feed]
        terms = {term for words in texts for term in words}
        bigrams = {bigram for words in texts for bigram in zip(words, words[1:])}
        assert n_tokens == sum(map(len, texts))
        assert abs(n_terms - len(terms)) <= 0.05 * len(terms) + 2
        assert abs(n_bigrams - len(bigrams)) <= 0.05 * len(bigrams) + 2


def test_heavy_phrases(spark, data_dir, dense):
    counts = Counter(
        bigram for words in dense.words.values() for bigram in zip(words, words[1:])
    )
    total = counts.total()
    heavy_hitters = {
        (a, b): n
        for a, b, n in estimates.approx_heavy_phrases(spark, data_dir).collect()
    }
    assert {bigram for bigram, n in counts.items() if n >= 0.0005 * total} <= set(
        heavy_hitters
    )
    assert heavy_hitters
    for bigram, n in heavy_hitters.items():
        assert counts[bigram] >= 0.0004 * total
        assert 0 <= n - counts[bigram] <= 0.0001 * total


def test_index_quantiles(spark, data_dir, dense):
    values = {
        "tokens": np.array([len(words) for words in dense.words.values()]),
        "df": np.array(list(dense.df.values())),
        "tf": np.array(
            [tf for words in dense.words.values() for tf in Counter(words).values()]
        ),
    }
    rows = estimates.approx_index_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 15
    for measure, permille, n_values, estimate in rows:
        assert n_values == len(values[measure]) and estimate in values[measure]
        n_below = (values[measure] < estimate).sum()
        n_at_or_below = (values[measure] <= estimate).sum()
        assert n_below * 1000 < permille * n_values <= n_at_or_below * 1000


def test_hit_counts_are_exact_on_a_small_corpus(spark, data_dir):
    label_lists = run_sql(RANKED_LABEL_LISTS, data_dir).to_pylist()
    expected = [(row["saved_id"], row["n_matches"]) for row in label_lists]
    assert collect_sorted_tuples(
        estimates.approx_hit_counts(spark, data_dir)
    ) == sorted(expected)


def test_hit_counts_are_exact_on_a_large_corpus(spark):
    n_documents = 300_000
    text_expr = "if(id % 2 = 0, 'a b', 'b a') || if(id % 100 = 0, ' c', '') || if(id = 7, ' d', '')"
    corpus = spark.range(n_documents).selectExpr("id AS doc_id", f"{text_expr} AS text")
    expected = {
        "a b": 150_000,
        "b c": 3000,
        "a AND NOT c": 297_000,
        "c a": 0,
        "d": 1,
        "NOT a": 0,
    }
    counts = hit_counts(TextIndex(corpus), make_queries(spark, expected))
    assert dict(collect_sorted_tuples(counts, "query", "n_matches")) == expected


def test_estimates_on_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(
        estimates.approx_vocabulary_size(spark, empty_dir)
    ) == [(True, "", 0, 0, 0)]
    assert collect_sorted_tuples(estimates.approx_heavy_phrases(spark, empty_dir)) == []
    assert (
        collect_sorted_tuples(estimates.approx_index_quantiles(spark, empty_dir)) == []
    )
    assert collect_sorted_tuples(estimates.approx_hit_counts(spark, empty_dir)) == []
