"""Tests for passage deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termweave.llm import passage_dedup, suffix_sort
from termweave.llm.passage_dedup import remove_repeated_passages, find_repeated_passages
from termweave.llm.ragged import RaggedArray
from termweave.llm.stretches import AnchorSpans
from termweave.llm.suffix_sort import SuffixArray
from termweave.scaling import checkpoint, joins
from tests.llm.support import EDGE_CASE_DOCUMENTS, counted, documents, random_text
from tests.support import capture_return_values, count_shuffled_rows

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"\xff", b"abcabcabd", b"a" * 20]
repetitive_bytes = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join)


def reference_duplicate_spans(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        cleaned = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[doc_id, len(text), spans, cleaned] += 1
    return results


def spark_duplicate_spans(spark, rows: list[tuple], window: int, **options) -> Counter:
    result_df = find_repeated_passages(
        documents(spark, rows, "spans", "row", "bytes"), window, **options
    )
    return Counter(
        (*r[:2], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result_df.collect()
    )


@given(
    repetitive_bytes,
    st.integers(1, 40),
    st.sampled_from([2, 4096]),
    st.sampled_from([1, 257, 65539]),
)
@settings(max_examples=300, deadline=None)
def test_suffix_array_sorts_suffixes_and_finds_repeats(
    text, depth, suffixes_per_sort, scale
):
    data = np.frombuffer(text, np.uint8).astype(np.min_scalar_type(255 * scale)) * scale
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_PER_SORT", suffixes_per_sort)
        full = SuffixArray(data, len(text))
        depth_limited = SuffixArray(data, depth)
    assert full.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    windows = [text[start : start + depth] for start in range(len(text))]
    eligible = np.arange(len(text)) + depth <= len(text)
    assert depth_limited.repeats(eligible).tolist() == [
        windows.count(w) > 1 for w in windows
    ]


@given(st.lists(repetitive_bytes, max_size=4), st.integers(1, 6), st.integers(0, 12))
@settings(deadline=None)
def test_spans_cover_each_window_once_and_equal_windows_share_anchor(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    rows = RaggedArray.of_binary(pa.array(texts, pa.binary()))
    spans = AnchorSpans.of(rows, window, ngram_size)
    covered = []
    anchors = defaultdict(set)
    ends = spans.start + spans.n_windows + window - 1
    for n, content in enumerate(rows.cut_out(spans.row, spans.start, ends)):
        windows = [content[i : i + window] for i in range(spans.n_windows[n])]
        assert spans.may_repeat[n] or len(set(windows)) == len(windows)
        covered += [
            (spans.row[n], spans.start[n] + i, w) for i, w in enumerate(windows)
        ]
        for w in windows:
            anchors[w].add(spans.anchor[n])
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())
    assert covered == [
        (row, start, text[start : start + window])
        for row, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_edge_cases_and_duplicates_at_length_threshold(spark, as_if_large):
    digits = "".join(map(str, range(1000, 1400)))
    at_threshold = digits[:400]
    below_threshold = digits[400:799]
    split_passage = digits[800:1300]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [
                f"a{at_threshold}b{below_threshold}c",
                f"d{below_threshold}e{at_threshold}",
            ],
            10,
        ),
        *enumerate([split_passage[:250], split_passage[250:], split_passage], 12),
        *enumerate(
            [
                "x" * 400,
                "y" * 401,
                "so on " * 30_000,
                random_text(7, 30_000)[90_000:91_000],
            ],
            20,
        ),
    ]
    assert spark_duplicate_spans(spark, rows, 400) == reference_duplicate_spans(
        rows, 400
    )


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch):
    line = random_text(1000, 8)
    passage = random_text(1001, 30)
    texts = [
        f"{random_text(n, 25)} {passage} {random_text(100 + n, 25)} {line} {random_text(n % 50, 9)}"
        for n in range(70)
    ]
    rows = list(enumerate([*texts, *[random_text(1002, 60)] * 50]))
    monkeypatch.setattr(passage_dedup, "_STRETCHES_PER_PART", 20)
    assert spark_duplicate_spans(
        spark, rows, 128, anchor_bytes=1000
    ) == reference_duplicate_spans(rows, 128)


def test_shuffles_texts_once_when_spans_cannot_be_broadcast(
    spark, as_if_large, monkeypatch
):
    checkpoints = capture_return_values(monkeypatch, joins, "checkpoint_by")
    rows = [
        (n, f"{random_text(n, 20)} {random_text(500 + n // 2, 20)}") for n in range(40)
    ]
    rows += [(None, random_text(900, 20))] * 21 + [(41, None), (42, "")]
    result_df = find_repeated_passages(checkpoint(documents(spark, rows)), 64)
    assert count_shuffled_rows(result_df, "text") == 0 and len(checkpoints) == 1
    actual = Counter(
        (*r[:2], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result_df.collect()
    )
    assert actual == reference_duplicate_spans(rows, 64)


def test_removal_preserves_utf8_boundaries_and_all_columns(spark):
    # The duplicate span starts and ends mid-character: ä and Ĥ share their last byte, é and è their first.
    rows = [(1, "Aä shared words é!"), (2, "BĤ shared words è?"), (3, " shared words ")]
    docs = documents(
        spark, [*rows, (None, "alone"), (5, None), (6, "")], "rest", "spans", "a.b"
    )
    cleaned_df = remove_repeated_passages(docs, min_bytes=10)
    assert cleaned_df.columns == docs.columns
    assert counted(cleaned_df, "doc_id", "text") == Counter(
        [(1, "A!"), (2, "B?"), (None, "alone"), (5, None), (6, "")]
    )


def reference_duplicate_passages(rows: list[tuple], n_words: int) -> Counter:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        ngrams = zip(*(words[n:] for n in range(n_words)))
        return [
            (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]

    ngrams_by_row = [extract_ngrams(text) for _, text in rows]
    counts = Counter(words for ngrams in ngrams_by_row for words, _, _ in ngrams)
    results = Counter()
    for (doc_id, _), ngrams in zip(rows, ngrams_by_row):
        spans = []
        for start, end in (bounds for words, *bounds in ngrams if counts[words] > 1):
            spans.append(
                (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
            )
        results[doc_id, tuple(spans)] += 1
    return results


def test_finds_word_level_and_byte_level_duplicates(spark, monkeypatch):
    at_threshold, below_threshold = (
        " ".join(map(str, range(n, n + size))) for n, size in ((100, 51), (200, 50))
    )
    respaced = at_threshold.replace(" ", "\n ", 9)
    rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        *enumerate(
            [
                f"a {at_threshold} b {below_threshold} c",
                f" {below_threshold}\t{respaced} ",
                f"x{at_threshold}",
                "la " * 52,
            ],
            10,
        ),
        *(
            (
                20 + n,
                f"{random_text(n, 30)} {random_text(-99, 60)} {random_text(50 + n, 30)}",
            )
            for n in range(25)
        ),
    ]
    monkeypatch.setattr(passage_dedup, "_STRETCHES_PER_PART", 20)
    results = find_repeated_passages(
        documents(spark, rows, "kind"), 400, 14_000, min_words=51
    ).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.passages))) for r in results) == (
        reference_duplicate_passages(rows, 51)
    )
    assert Counter(
        (*r[:2], tuple(map(tuple, r.spans)), bytes(r.kept)) for r in results
    ) == (reference_duplicate_spans(rows, 400))


def test_removal_scales_to_large_text_with_thousands_of_spans(spark):
    noise = np.random.default_rng(0).bytes(6_000_000).hex()
    unique_segments = [
        f"{n:05}{noise[600 * n : 600 * (n + 1)]}{n:05}" for n in range(20_000)
    ]
    repeated_passage = f" {'-' * 7} the very same seven words {'=' * 7} "
    docs = documents(spark, [(1, repeated_passage.join(unique_segments))])
    cleaned_df = remove_repeated_passages(docs, min_words=7)
    start_time = time.perf_counter()
    assert cleaned_df.first().text == "  ".join(unique_segments)
    # Copying the text once per span would move 250 GB.
    assert time.perf_counter() - start_time < 20


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, []), min_words=51).count() == 0
    assert find_repeated_passages(documents(spark, [])).count() == 0
