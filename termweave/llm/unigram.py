"""A smoothed unigram model over exact corpus counts, used as a language model baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from termweave.llm.segments import split_lowercase_words
from termweave.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_column,
    quote_identifiers,
    shared,
    exclude_column_names,
)
from termweave.scaling import Sized, checkpoint, sized

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_WORDS_PER_MERGE = 2**19
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score")


def count_words(docs: DataFrame) -> Sized:
    """Return each UTF-8 ``word`` in ``text`` and its count ``n``, with the total ``n_tokens``.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every row, including null and empty
    texts, also contributes one end-of-text token, counted as the empty word.
    """
    partial_counts = map_batches(
        docs.select("text"), _count_partition_words, "word binary, n long"
    )
    return sized(
        partial_counts.groupBy("word").agg(expr("sum(n) AS n")),
        n_tokens="coalesce(sum(n), 0)",
    )


def unigram_scores(
    docs: DataFrame,
    counts: Sized,
    keep: Sequence[str] = ("doc_id",),
    pseudo_count: float = 0.1,
    frequent_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known`` and ``base_score`` for each row.

    Given N tokens and vocabulary size V in ``counts``, a token with count c scores
    log10((c + pseudo_count) / (N + pseudo_count * (V + 1))), and is known if c > 0. The most
    frequent words that fit in ``frequent_bytes`` are broadcast for map-side lookup. Only the rest
    are shuffled for an exact join with the counts, which avoids skew from common words.

    A null or empty text has only the end-of-text token. Rows are scored independently, so null ids
    and duplicates are preserved. Other columns are ignored, and empty input produces no rows.
    """
    min_count = _find_frequency_threshold(counts.frame, frequent_bytes)
    is_frequent = f"(n >= {min_count} OR length(word) = 0)"
    frequent_counts = counts.frame.where(is_frequent).toArrow().combine_chunks()
    get_frequent_counts = shared(docs.sparkSession, frequent_counts)
    partial_scores = checkpoint(
        map_column(
            docs.select(
                struct(
                    *quote_identifiers(exclude_column_names(keep, _RESULT_COLUMNS))
                ).alias("kept"),
                "text",
            ),
            "text",
            lambda texts: _score_frequent_words(
                texts, get_frequent_counts(), pseudo_count
            ),
            "n_tokens long, n_known long, gain double, rare array<binary>",
            ["kept"],
        ).withColumn("row_number", monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.selectExpr("row_number", "explode(rare) AS word")
        .join(counts.where(f"NOT {is_frequent}").join_side(), "word")
        .groupBy("row_number")
        .agg(
            expr("count(1) n_rare"),
            expr(f"sum(log10(1 + n / {pseudo_count}D)) rare_gain"),
        )
    )
    smoothed_total = counts.totals["n_tokens"] + pseudo_count * (counts.n_rows + 1)
    oov_log_prob = math.log10(pseudo_count / smoothed_total)
    return partial_scores.join(rare_word_scores, "row_number", "left").selectExpr(
        "kept.*",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"n_tokens * {oov_log_prob!r}D + gain + coalesce(rare_gain, 0) AS base_score",
    )


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    words, counts = [], []
    for chunk in chunks(batches, "text"):
        tokenized = split_lowercase_words(chunk["text"])
        words += [tokenized.distinct, pa.array([_END_TOKEN], tokenized.distinct.type)]
        counts += [np.bincount(tokenized.codes.values), [len(chunk)]]
        if sum(map(len, words)) >= _WORDS_PER_MERGE:
            yield _merge_word_counts(words, counts)
            words, counts = [], []
    if words:
        yield _merge_word_counts(words, counts)


def _merge_word_counts(words: list[pa.Array], counts: list[Sequence[int]]) -> Columns:
    encoded = pa.concat_arrays(words).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals


def _find_frequency_threshold(counts: DataFrame, byte_budget: int) -> int:
    """Return the smallest power of two such that words at least that frequent fit the budget."""
    size_histogram = counts.groupBy(expr("length(bin(n))")).agg(
        expr("sum(length(word) + 12L)")
    )
    for n_bits, size in sorted(size_histogram.collect(), reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            return 2**n_bits
    return 1


def _score_frequent_words(
    texts: pa.Array, frequent: pa.Table, pseudo_count: float
) -> Columns:
    """Score each text against the frequent-word table.

    Returns the token count, the frequent-token count, the log-probability gain of those tokens
    over out-of-vocabulary tokens, and the remaining words.
    """
    words = split_lowercase_words(texts)
    vocab = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([_END_TOKEN])])
    indices = (
        pc.index_in(frequent["word"].cast(pa.binary()), vocab).fill_null(-1).to_numpy()
    )
    counts = np.zeros(len(vocab), np.int64)
    counts[indices[indices >= 0]] = frequent["n"].to_numpy()[indices >= 0]
    gains = np.log10(1 + counts / pseudo_count)
    codes = words.codes
    rare_indices = np.flatnonzero(counts[codes.values] == 0)
    rare_offsets = np.searchsorted(rare_indices, codes.offsets).astype(np.int32)
    return (
        codes.lengths + 1,
        codes.lengths - np.diff(rare_offsets) + (counts[-1] > 0),
        codes.with_values(gains[codes.values]).sums() + gains[-1],
        pa.ListArray.from_arrays(rare_offsets, vocab.take(codes.values[rare_indices])),
    )
