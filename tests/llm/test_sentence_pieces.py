"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from termweave.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import frame, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aet .-=*\r\n\t1▁é漢🙂\ufffd\x00",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    ");",
    "aaaa",
]


@pytest.fixture(scope="module")
def library(piece_model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model_path)


@pytest.fixture(scope="module")
def codec(piece_model_path) -> PieceCodec:
    return PieceCodec(Path(piece_model_path).read_bytes())


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(max_examples=400, deadline=None)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(
        texts, num_threads=1
    )


def test_encode_handles_merge_ties_in_repeated_text(codec, library):
    runs = [unit * n for unit in (" ", "-", "a", "ha") for n in range(70)]
    texts = [*runs, *(f"{run}x" for run in runs)]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(
        texts, num_threads=1
    )


def test_encode_handles_concatenated_random_pieces(codec, library):
    random_ids = np.random.default_rng(0).integers(259, 32_000, (5000, 4)).tolist()
    texts = [
        "".join(map(library.id_to_piece, ids)).replace("▁", "") for ids in random_ids
    ]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(
        texts, num_threads=1
    )


@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(0, 280)
        | st.integers(0, 31_999)
        | st.just(28_705)
    )
)
@settings(max_examples=400, deadline=None)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids, int)) == library.decode(ids)


def test_encode_pieces_handles_edge_cases(spark, library, piece_model_path):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "unbroken" * 20_000)]
    docs_df = documents(spark, rows, "ids", "decoded")
    actual = encode_pieces(
        docs_df, piece_model_path, ["doc_id", "IDS"], decode_again=True
    ).collect()
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in encoded)


def test_decode_pieces_handles_null_empty_and_invalid_ids(
    spark, library, piece_model_path
):
    id_lists = [library.encode(" so it goes"), None, [], [None, -1, 32_000]]
    encoded_df = frame(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded_df = decode_pieces(encoded_df, piece_model_path)
    assert collect_sorted_tuples(decoded_df) == list(
        enumerate([" so it goes", "", "", library.decode([0, 0, 0])])
    )


def test_empty_input(spark, piece_model_path):
    assert encode_pieces(documents(spark, []), piece_model_path).count() == 0
