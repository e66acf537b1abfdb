"""Test that per-word encoding matches full-text encoding by the tokenizers library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from termweave.llm import segments
from termweave.llm.subwords import SubwordEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS

TEXT_FRAGMENTS = [
    *"aJtT.,' \n\t\x0b\x1c\xa01éÉßö÷ǅΐ\u030c\u0301Σİ漢",
    "'s",
    "<|endoftext|>",
    "The",
]
texts = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> SubwordEncoder:
    return SubwordEncoder(Path(tokenizer_path).read_text())


def assert_matches_tokenizer(
    encoder: SubwordEncoder, tokenizer: Tokenizer, batch: list
) -> None:
    ids = encoder.encode(pa.array(batch, pa.string()), end_id=1)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in batch
    ]
    assert [row.tolist() for row in ids] == expected


@given(texts)
@settings(max_examples=400, deadline=None)
def test_encode_matches_tokenizer(encoder, tokenizer, batch):
    assert encoder.goes_by_words
    assert_matches_tokenizer(encoder, tokenizer, batch)


def test_encodes_common_characters_at_each_word_position(encoder, tokenizer):
    words = [f"{c} {c}ab a{c}b ab{c} {c}{c}" for c in map(chr, range(1, 0x560))]
    assert_matches_tokenizer(encoder, tokenizer, words)


def test_supports_model_without_end_of_word_suffix():
    vocabulary = {"?": 0, "end": 1, "a": 2, "##b": 3}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="?"))
    tokenizer.normalizer = normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    assert_matches_tokenizer(
        SubwordEncoder(tokenizer.to_str()), tokenizer, ["Abb a, c", None, "ab"]
    )


def test_encode_matches_tokenizer_after_cache_eviction(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(segments, "_CACHE_BYTES", 100)
    for _, text in EDGE_CASE_DOCUMENTS:
        assert_matches_tokenizer(encoder, tokenizer, [text, text])


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, "byte_bpe_50k.json").read_text()
    encoder = SubwordEncoder(tokenizer_json)
    assert not encoder.goes_by_words
    assert_matches_tokenizer(
        encoder, Tokenizer.from_str(tokenizer_json), [t for _, t in EDGE_CASE_DOCUMENTS]
    )


@given(texts)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(batch):
    words = segments.split_lowercase_words(
        pa.array(["skipped", *batch], pa.string()).slice(1)
    )
    actual = [words.distinct.take(codes).to_pylist() for codes in words.codes]
    assert actual == [(text or "").encode().lower().split() for text in batch]
