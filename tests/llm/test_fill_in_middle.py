"""Tests for fill-in-the-middle (FIM) against a string-slicing reference, including round trips."""

from __future__ import annotations

from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm import fill_in_middle as module
from termweave.llm.fill_in_middle import (
    ChunkCache,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from termweave.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    counted,
    documents,
    random_text,
    sha256,
)
from tests.support import get_physical_plan

LONG_SENTINELS = Sentinels("<｜pré｜>", "<|fim_suffix|>", "¶")
TEXT_FRAGMENTS = [
    "<",
    ">",
    "P",
    "S>",
    "<M",
    "<｜pré",
    "｜>",
    "é",
    "漢",
    "🙂",
    "some words ",
    "\0",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


def reference_fim_row(
    doc_id, text, seed=1, fim_pct=90, spm_pct=20, sentinels=Sentinels()
) -> tuple:
    text, digest = text or "", sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(s in text for s in astuple(sentinels))
        or draws[2] % 100 >= fim_pct
    ):
        return doc_id, len(text), "plain", None, None, text, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = sentinels.prefix + text[:start]
    suffix = sentinels.suffix + text[end:]
    form, head = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < spm_pct
        else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(text),
        form,
        start,
        end - start,
        head + sentinels.middle + text[start:end],
        text,
    )


def as_bytes(texts: list[str]) -> RaggedArray:
    return RaggedArray.of_binary(pa.array(texts, pa.string()))


@given(
    st.lists(
        st.lists(
            st.tuples(edge_case_texts, st.integers(0, 999)), min_size=1, max_size=4
        ),
        max_size=3,
    ),
    st.sampled_from([Sentinels(), LONG_SENTINELS]),
    st.sampled_from([2, 5, 16, 256]),
)
@settings(max_examples=300, deadline=None)
def test_chunk_summaries_report_lengths_sentinels_and_byte_offsets(
    batches, sentinels, chunk_bytes
):
    cache = ChunkCache(sentinels, chunk_bytes)
    for batch in batches * 2:
        texts, splits = [text for text, _ in batch], [
            draw % (len(text) + 1) for text, draw in batch
        ]
        chunked = cache.chunked(as_bytes(texts))
        assert chunked.n_chars().tolist() == list(map(len, texts))
        has_sentinel = [any(s in text for s in astuple(sentinels)) for text in texts]
        assert chunked.hold_a_sentinel().tolist() == has_sentinel
        offsets = chunked.byte_offsets(np.array(splits)) - chunked.texts.offsets[:-1]
        assert offsets.tolist() == [
            len(text[:split].encode()) for text, split in zip(texts, splits)
        ]


def test_detects_sentinel_across_chunks_but_not_across_texts():
    texts = [f"{random_text(n, 9)}<M>{random_text(n, 3)}" for n in range(200)]
    chunked = ChunkCache(Sentinels(), 4).chunked(
        as_bytes([*texts, "ends <", "M> starts"])
    )
    assert chunked.summaries.values["marked"].sum() < 190
    assert chunked.hold_a_sentinel().tolist() == [True] * 200 + [False, False]


def test_shared_text_is_summarised_once_at_any_offset(monkeypatch):
    original_summarise = module.summarise
    byte_counts = []

    def spy_summarise(sentinels: Sentinels, contents: pa.Array) -> RaggedArray:
        byte_counts.append(len(RaggedArray.of_binary(contents).values))
        return original_summarise(sentinels, contents)

    monkeypatch.setattr(module, "summarise", spy_summarise)
    cache = ChunkCache(Sentinels(), 256)
    shared_text = random_text(0, 20_000)
    for n in range(1, 11):
        cache.chunked(as_bytes([f"{random_text(n, n)} {shared_text}"] * 2))
    assert sum(byte_counts) < 1.1 * len(shared_text.encode())


@pytest.mark.parametrize(
    "options", [(1, 90, 20, Sentinels()), (7, 100, 50, LONG_SENTINELS)]
)
def test_edge_cases_match_reference_and_round_trip(spark, options):
    short_rows = [
        (n, ["x", "<é>", "S><", "a<S>b", "a¶"][n % 5]) for n in range(100, 300)
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *short_rows, (8, "🙂" * 1_000_000)]
    docs = documents(spark, rows, "Form", "output", "a.b")
    fim_df = fill_in_middle(
        docs, *options, keep=["doc_id", "Form", "a.b"], chunk_bytes=32
    )
    restored_df = fim_df.drop(fim_df["`a.b`"]).select(
        "*", restore_text(sentinels=options[3])
    )
    expected = Counter(reference_fim_row(*row, *options) for row in rows)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert counted(restored_df) == expected


def test_empty_input_and_no_shuffle(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    assert fill_in_middle(empty_df).count() == 0
    assert "Exchange" not in get_physical_plan(fill_in_middle(empty_df))


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("aa", "b")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)
