"""Tokenizer fixtures for the training-data operator tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from termweave.llm.queries import SENTENCEPIECE_FILE, SUBWORD_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_dir: str) -> str:
    return os.path.join(tokenizer_dir, SUBWORD_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def piece_model_path(tokenizer_dir: str) -> str:
    return os.path.join(tokenizer_dir, SENTENCEPIECE_FILE)
