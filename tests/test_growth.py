"""Check that full-corpus jobs shuffle at most documents, not a row per posting, match or pair."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from termweave import TextIndex, build_postings
from termweave.functions.text import WHITE_SPACE
from termweave.operators.corpus import all_postings, count_terms
from termweave.operators.diversity import diversify
from termweave.operators.history import document_versions, posting_history
from termweave.operators.spellings import term_spellings
from termweave.plans import (
    indexing,
    indexing_sql,
    inputs,
    searching,
    searching_sql,
)
from termweave.scaling.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests import made_up_tables
from tests.made_up_tables import START_TIME, write_rows
from tests.support import (
    assert_same_table,
    make_corpus,
    make_queries,
    run_sql,
    settings,
    run_with_shuffle_metrics,
)

N_DOCUMENTS, N_WORDS = 400, 120
N_POSTINGS = N_DOCUMENTS * N_WORDS


@pytest.fixture(scope="module")
def texts() -> dict[str, str]:
    # Synthetic data: each text samples a shared vocabulary with two spellings per word.
    rng = random.Random(1)
    vocabulary = [f"w{n}{suffix}" for n in range(150) for suffix in ("", ",")]
    return {
        f"{n}.txt": " ".join(rng.sample(vocabulary, N_WORDS))
        for n in range(N_DOCUMENTS)
    }


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory, texts) -> str:
    """Write the input tables, splitting the corpus into one Parquet file per core."""
    data_dir = tmp_path_factory.mktemp("split")
    files = [(name, None, START_TIME, text) for name, text in texts.items()]
    for n in range(4):
        write_rows(
            data_dir / f"corpus_files.parquet/{n}.parquet", "corpus_files", files[n::4]
        )
    query_texts = ["w1 AND w2 AND w3", "w4 w5", "unknown"]
    tables = {
        "file_changes": [(1, "5.txt", "put", None, START_TIME, START_TIME, "w4 w5")],
        "query_log": [
            (n, 1, n % 2, START_TIME, START_TIME, query)
            for n, query in enumerate(query_texts)
        ],
        "saved_queries": [(n, query, False) for n, query in enumerate(query_texts)],
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward(spark):
    # Synthetic data: every whitespace character, non-whitespace lookalikes and invalid UTF-8.
    texts = [
        None,
        "",
        " ",
        "x".join(WHITE_SPACE),
        "a\u200bb \u180e \ufeff \0",
        "İ ΟΔΟΣ b  B",
    ]
    invalid_utf8_df = spark.sql("SELECT -1L AS doc_id, string(X'61FF206120C3') AS text")
    long_texts = ["a" * 999 + " b" + (" " + "c" * 999) * 700] * 3
    return (
        make_corpus(spark, dict(enumerate([*texts, *long_texts, None])))
        .union(invalid_utf8_df)
        .coalesce(1)
    )


def test_batched_term_counts_match_postings(awkward):
    assert_same_table(count_terms(awkward), build_postings(awkward).drop("positions"))


def test_batched_postings_match_per_document_postings(awkward):
    assert_same_table(all_postings(awkward, 3), build_postings(awkward))


def test_term_spellings_counts_documents_map_side(spark, texts):
    index = TextIndex(make_corpus(spark, texts))
    actual, shuffle_rows, _ = run_with_shuffle_metrics(
        spark, lambda: term_spellings(index)
    )
    assert shuffle_rows < N_POSTINGS / 4
    n_missed = sum(
        {"w1", "w1,"} & set(text.split()) == {"w1,"} for text in texts.values()
    )
    assert [row["n_missed"] for row in actual.to_pylist() if row["term"] == "w1"] == [
        n_missed
    ]


def test_save_and_reopen_avoids_per_posting_shuffle(spark, split_dir):
    job = indexing.save_and_reopen_index
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        actual, shuffle_rows, _ = run_with_shuffle_metrics(
            spark, lambda: job(spark, split_dir)
        )
    assert shuffle_rows < N_POSTINGS / 4
    assert_same_table(actual, run_sql(indexing_sql.SAVE_AND_REOPEN_INDEX, split_dir))


@pytest.mark.parametrize("with_busy_file", [False, True])
def test_history_shuffles_postings_only_for_frequently_changed_files(
    spark, texts, tmp_path, with_busy_file
):
    names = [*texts, *["0.txt"] * 12 * with_busy_file]
    changes = [
        (
            n,
            name,
            "put",
            None,
            START_TIME + timedelta(hours=n),
            START_TIME,
            f"v{n % 3} {texts[name]}",
        )
        for n, name in enumerate(names)
    ]
    files = [(name, None, START_TIME, f"v0 {text}") for name, text in texts.items()]
    data_dir = made_up_tables.write(
        tmp_path, {"corpus_files": files, "file_changes": changes}
    )
    versions = document_versions(
        inputs.files(spark, data_dir), inputs.changes(spark, data_dir)
    )
    with settings(spark, {ROWS_PER_TASK: "500"}):
        actual, shuffle_rows, _ = run_with_shuffle_metrics(
            spark, lambda: inputs.select_with_file_name(posting_history(versions), "*")
        )
    assert shuffle_rows < N_POSTINGS / 4
    assert_same_table(actual, run_sql(indexing_sql.INDEX_HISTORY, data_dir))


def test_weights_shuffle_only_rare_terms_for_large_vocabulary(spark, texts):
    corpus = make_corpus(
        spark, {name: f"{text} {name} ({name})" for name, text in texts.items()}
    )
    expected = TextIndex(corpus).weights.toArrow()
    with settings(
        spark, {BROADCAST_BYTES: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        index = TextIndex(corpus)
        actual, shuffle_rows, _ = run_with_shuffle_metrics(spark, lambda: index.weights)
        assert not index.terms.is_small
    assert shuffle_rows < N_POSTINGS / 4
    assert_same_table(actual, expected)


def test_upsert_avoids_per_posting_shuffle(spark, split_dir):
    job = indexing.upsert_index_changes
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        actual, shuffle_rows, _ = run_with_shuffle_metrics(
            spark, lambda: job(spark, split_dir)
        )
    assert shuffle_rows < N_POSTINGS / 4
    assert_same_table(actual, run_sql(indexing_sql.UPSERT_INDEX_CHANGES, split_dir))


def test_diversify_compares_candidate_vectors_within_partitions(spark, texts):
    index = TextIndex(make_corpus(spark, texts))
    query_texts = [f"w{n}" for n in range(12)]
    queries = make_queries(spark, query_texts)
    actual, _, shuffle_bytes = run_with_shuffle_metrics(
        spark, lambda: diversify(index, queries, 2, 0.7, 0.3, 2)
    )
    assert shuffle_bytes < 30 * N_POSTINGS
    assert_same_table(actual, diversify(index, queries, 2, 0.7, 0.3, N_DOCUMENTS))


def test_numbered_runs_do_not_shuffle_text_of_partitioned_corpus(
    spark, split_dir, texts
):
    job = searching.write_numbered_runs
    actual, _, shuffle_bytes = run_with_shuffle_metrics(
        spark, lambda: job(spark, split_dir)
    )
    assert shuffle_bytes < sum(map(len, texts.values()))
    assert_same_table(actual, run_sql(searching_sql.WRITE_NUMBERED_RUNS, split_dir))
