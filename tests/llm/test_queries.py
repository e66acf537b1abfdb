"""Tests for the predefined queries on the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from termweave.llm import queries, queries_sql
from termweave.llm.subwords import ID_TYPE
from tests.llm.support import sha256
from tests.llm.test_passage_dedup import (
    reference_duplicate_spans,
    reference_duplicate_passages,
)
from tests.support import assert_same_table, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS),
        (queries.embedding_components, queries_sql.EMBEDDING_COMPONENTS),
        (queries.fill_in_middle_digests, queries_sql.FILL_IN_MIDDLE_DIGESTS),
    ],
    ids=["urls", "inner_products", "embeddings", "fill_in_middle"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_same_table(query(spark, sample_dir), run_sql(sql, sample_dir))


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert predicted[toxic == 1].mean() > 0.6
    assert predicted[toxic == 0].mean() < 0.05


def test_language_model_scores(spark, sample_dir, texts):
    rows = queries.language_model_scores(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [
        len(t.encode().split()) + 1 for t in texts.values()
    ]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    per_token_scores = [
        (r.score / r.n_tokens, r.base_score / r.n_tokens) for r in rows if r.held_out
    ]
    assert np.corrcoef(np.transpose(per_token_scores))[0, 1] > 0.5


def test_token_file_contents(spark, sample_dir, texts, tokenizer):
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 1], ID_TYPE) for encoding in encoded]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(texts, offsets, map(len, ids), map(zlib.crc32, ids))
    assert collect_sorted_tuples(
        queries.token_file_contents(spark, sample_dir)
    ) == list(expected)


def test_sentencepiece_digests(spark, sample_dir, texts, piece_model_path):
    processor = SentencePieceProcessor(model_file=piece_model_path)
    assert collect_sorted_tuples(queries.sentencepiece_digests(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]


def test_main_texts_extracts_article_content(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.main_texts(spark, sample_dir)
    assert collect_sorted_tuples(
        result_df, "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_embedding_components_with_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(30, 16)).repeat(4, axis=0) + rng.normal(
        0, 0.35, (120, 16)
    )
    table = pa.table(
        {"vec_id": np.arange(120), "embedding": list(matrix.astype(np.float32))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(queries_sql.EMBEDDING_COMPONENTS, str(tmp_path))
    assert {0, 1, 2, 3} <= set(expected["n_links"].to_pylist())
    assert_same_table(queries.embedding_components(spark, str(tmp_path)), expected)


def test_simhash_hex_fingerprints_match_reference(spark, sample_dir, texts):
    def compute_hex_fingerprint(text: str) -> str:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], ">u8")
        bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
        return np.packbits(2 * bit_counts * bool(words) > len(shingles)).tobytes().hex()

    actual = collect_sorted_tuples(
        queries.simhash_components(spark, sample_dir), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, compute_hex_fingerprint(text)) for doc_id, text in texts.items()
    ]


def test_packed_pieces_cover_each_document_with_correct_checksums(
    spark, sample_dir, texts, tokenizer
):
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {doc_id: np.array([*e.ids, 1], ID_TYPE) for doc_id, e in zip(texts, encoded)}
    offsets = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        assert piece.start == offsets[piece.doc_id]
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_repeated_passage_report(spark, texts, tmp_path):
    # Sort by text so that exact and near-duplicates are adjacent.
    rows = sorted(texts.items(), key=lambda row: row[1])[:150]
    table = pa.table(list(zip(*rows)), names=["doc_id", "text"])
    pq.write_table(table, tmp_path / "documents.parquet")
    passages = dict(reference_duplicate_passages(rows, 51).keys())
    expected = sorted(
        (doc_id, n, n - len(deduplicated), len(spans), sha256(deduplicated))
        + (len(passages[doc_id]), sum(end - start for start, end in passages[doc_id]))
        for doc_id, n, spans, deduplicated in reference_duplicate_spans(rows, 400)
    )
    assert any(row[2] for row in expected)
    assert (
        collect_sorted_tuples(queries.repeated_passage_report(spark, str(tmp_path)))
        == expected
    )
