"""Check that statistics and broad searches scan the corpus once, regardless of its size."""

from __future__ import annotations

import random

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, left, lit

from termweave import Index, TextIndex, build_postings
from termweave.functions.text import WHITE_SPACE
from termweave.operators.matching import Matcher
from termweave.operators.ranking import cosine_scores
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_table,
    make_corpus,
    frame,
    make_queries,
    settings,
)

N_DOCUMENTS = 60
parametrize_plans = pytest.mark.parametrize(
    "options", [{}, LARGE_INPUT_CONF], ids=["small", "large"]
)


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    # Synthetic data: each text samples a small shared vocabulary and adds one unique word.
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(12)]
    texts = (" ".join(rng.choices(vocabulary, k=20)) for _ in range(N_DOCUMENTS))
    return make_corpus(
        spark, {f"{n}.txt": f"{text} own{n}" for n, text in enumerate(texts)}
    )


@pytest.fixture(scope="module")
def awkward(spark, corpus) -> DataFrame:
    # Synthetic data: duplicate and null IDs, blank texts, unusual whitespace and invalid UTF-8.
    rows = [
        *[("1.txt", "w1 w2 again"), (None, "w1 w2"), (None, "w1 nameless")],
        *[
            ("null.txt", None),
            ("blank.txt", " "),
            ("spaces.txt", "w1".join(WHITE_SPACE)),
        ],
        ("case.txt", "İ ΟΔΟΣ W1 w2 a\u200bb \0"),
    ]
    invalid_utf8_df = spark.sql(
        "SELECT 'broken.txt' AS doc_id, string(X'61FF206120C3') AS text"
    )
    return corpus.union(frame(spark, rows, "doc_id string, text string")).union(
        invalid_utf8_df
    )


def with_read_counter(corpus: DataFrame) -> tuple[DataFrame, Accumulator]:
    rows_read = corpus.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return corpus.mapInArrow(count_rows, corpus.schema), rows_read


@parametrize_plans
def test_weights_and_lengths_scan_corpus_once(spark, corpus, options):
    instrumented_df, rows_read = with_read_counter(corpus)
    with settings(spark, options):
        index = TextIndex(instrumented_df)
        sum_of_squares = index.weights.agg(expr("sum(weight * weight)")).first()[0]
        assert sum_of_squares == pytest.approx(index.documents.n_rows)
    assert rows_read.value == N_DOCUMENTS


@parametrize_plans
def test_text_index_statistics_match_postings_index(spark, awkward, options):
    corpus_with_feed = awkward.withColumn("feed", left("doc_id", lit(1)))
    with settings(spark, options):
        index = TextIndex(corpus_with_feed)
        weights = index.weights.toArrow()
        documents = index.documents.frame.toArrow()
    postings_index = Index(build_postings(corpus_with_feed), terms=index.terms)
    assert index.n_documents == N_DOCUMENTS + 6
    assert_same_table(
        index.terms.frame.drop("idf"),
        Index(postings_index.postings).terms.frame.drop("idf"),
    )
    assert_same_table(documents, postings_index.documents.frame)
    expected = (
        postings_index.counts.join(index.terms.frame, "term")
        .selectExpr("*", "1 + log10(tf) AS log_tf", "log_tf * idf AS tf_idf")
        .selectExpr(
            "*", "sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY doc_id)) AS doc_length"
        )
        .selectExpr("*", "tf_idf / doc_length AS weight")
    )
    assert_same_table(weights, expected)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}], ids=["no rows", "no tokens"])
def test_corpus_without_tokens_has_no_weights(spark, texts):
    index = TextIndex(make_corpus(spark, texts))
    assert (index.n_documents, index.documents.n_rows, index.weights.count()) == (
        0,
        0,
        0,
    )


@parametrize_plans
def test_batched_scoring_matches_per_document_scoring(spark, awkward, options):
    query_texts = [
        "w1",
        "w2",
        "w1 w2",
        "w3 w3",
        "w4 AND w4 AND NOT w1 w2",
        "w5 AND NOT ''",
    ]
    queries = make_queries(
        spark, [*query_texts, "ΟΔΟΣ w1", "w1 AND unknown", "w1 AND ", "NOT w1", None]
    )
    per_document_scores = cosine_scores(
        Matcher(TextIndex(awkward), queries), col("positions")
    )
    with settings(spark, options):
        batched_scores = cosine_scores(Matcher(TextIndex(awkward), queries))
    assert_same_table(batched_scores, per_document_scores.drop("positions"))
