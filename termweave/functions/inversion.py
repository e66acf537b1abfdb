"""Vectorized Arrow UDFs that tokenize batches of texts and aggregate each text by term.

Spark interprets the lambdas in ``termweave.functions.arrays`` one token at a time. These functions
are faster when every term of every document is needed, and return the same entries in unspecified
order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, make_valid_utf8

from termweave.scaling.shipping import ship_package

MAX_CHUNK_BYTES = 2**20

TermAggregator = Callable[[np.ndarray, np.ndarray], pa.Array]


def extract_term_counts(spark: SparkSession, text: str) -> Column:
    """Count each distinct term in a text, returning ``array<struct<term, tf>>``."""
    return _aggregate_by_term(
        spark, text, "tf", "bigint", lambda offsets, _: pa.array(np.diff(offsets))
    )


def extract_term_positions(spark: SparkSession, text: str) -> Column:
    """Collect each distinct term's 1-based positions as ``array<struct<term, positions>>``."""

    def collect_positions(offsets: np.ndarray, positions: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets, positions.astype(np.int32))

    return _aggregate_by_term(spark, text, "positions", "array<int>", collect_positions)


def normalize_text(text: str) -> Column:
    """Normalize text to non-null, lowercase, valid UTF-8 for ``tokenize_texts``."""
    # Lowercase in Spark to match query normalization; Arrow's case mapping rules differ.
    return make_valid_utf8(lower(coalesce(text, lit(""))))


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens in order, and the index of each token's source text."""
    token_lists = pc.utf8_split_whitespace(texts)
    is_token = pc.not_equal(token_lists.flatten(), "")
    doc_indices = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    return token_lists.flatten().filter(is_token), doc_indices


def _aggregate_by_term(
    spark: SparkSession,
    text: str,
    field_name: str,
    field_type: str,
    aggregator: TermAggregator,
) -> Column:
    @arrow_udf(f"array<struct<term: string, {field_name}: {field_type}>>")
    def invert(texts: pa.Array) -> pa.Array:
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // MAX_CHUNK_BYTES
        offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        chunks = (texts[start:stop] for start, stop in zip(offsets, offsets[1:]))
        return pa.concat_arrays(
            [_entries(chunk, field_name, aggregator) for chunk in chunks]
        )

    ship_package(spark)
    return invert(normalize_text(text))


def _entries(texts: pa.Array, field_name: str, aggregator: TermAggregator) -> pa.Array:
    tokens, doc_indices = tokenize_texts(texts)
    encoded_tokens = tokens.dictionary_encode()
    keys = doc_indices << 32 | encoded_tokens.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    doc_range = np.arange(len(texts) + 1)
    positions = order - np.searchsorted(doc_indices, doc_range)[doc_indices] + 1
    terms = encoded_tokens.take(order[run_starts]).dictionary_decode()
    aggregates = aggregator(np.append(run_starts, len(order)), positions)
    entries = pa.StructArray.from_arrays([terms, aggregates], ["term", field_name])
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[run_starts], doc_range), entries
    )
