"""Tests that sequence packing emits each token exactly once and matches first-fit decreasing."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from termweave.llm.packing import (
    FirstFitPacker,
    RepeatCounter,
    assemble_sequences,
    pack_documents,
)
from termweave.llm.subwords import ID_TYPE
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import frame


def reference_first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


@given(st.lists(st.integers(1, 20), max_size=80))
def test_first_fit_packer_matches_reference(sizes):
    packer = FirstFitPacker(20)
    assert [packer.place(size) for size in sizes] == reference_first_fit(sizes, 20)


def test_packs_edge_cases_across_multiple_groups(spark, tokenizer, tokenizer_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, random_text(n, n)) for n in range(150)),
        *[(9, "again")] * 80,
    ]
    docs = documents(spark, rows, "group", "length", "ids")
    pieces = pack_documents(
        docs, tokenizer_path, 1, capacity=256, group_docs=60
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for start in range(0, len(ids), 256):
            piece_ids = ids[start : start + 256]
            expected[doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes()] += 1
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == expected

    groups = defaultdict(list)
    for piece in pieces:
        group_id, bin_index = divmod(piece.sequence_id, 2**32)
        groups[group_id].append((piece.length, bin_index, piece.offset))
    for placements in groups.values():
        placements.sort(key=lambda piece: (-piece[0], *piece[1:]))
        assert [piece[1:] for piece in placements] == reference_first_fit(
            [p[0] for p in placements], 256
        )
    assert {piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 9} == set(
        range(5)
    )


def test_packing_is_efficient_and_independent_of_partitioning(spark, tokenizer_path):
    docs = documents(spark, [(n, random_text(n, n % 97)) for n in range(600)])
    pieces, repartitioned_pieces = (
        sorted(
            pack_documents(
                docs.repartition(n_partitions), tokenizer_path, 1, 256
            ).collect()
        )
        for n_partitions in (1, 4)
    )
    assert pieces == repartitioned_pieces
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * n_sequences


def test_pads_sequences_unless_length_is_power_of_two(spark):
    placements = [(0, 1, [8, 9]), (0, 0, [7]), (1, 0, [3, 4, 5, 6])]
    rows = [
        (s, offset, len(ids), np.array(ids, ID_TYPE).tobytes())
        for s, offset, ids in placements
    ]
    pieces_df = frame(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    pieces_df = pieces_df.selectExpr("*", "NULL AS parts", "'extra' AS n_tokens")
    assert assemble_sequences(pieces_df.limit(0), pad_id=300).count() == 0
    sequences = sorted(assemble_sequences(pieces_df, pad_id=300, capacity=6).collect())
    assert [
        (*row[:3], np.frombuffer(row.ids, ID_TYPE).tolist()) for row in sequences
    ] == [
        (0, 3, [0, 1], [7, 8, 9, 300, 300, 300]),
        (1, 4, [0], [3, 4, 5, 6]),
    ]


def test_empty_input(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 1).count() == 0


def test_repeat_counter_retains_hot_key_and_evicts_others():
    counter = RepeatCounter(n_remembered=8)
    occurrence_indices = []
    for n in range(1000):
        assert counter.number(n) == counter.number(-1 - n) == 0
        occurrence_indices.append(counter.number("frequent"))
        assert len(counter.counts) <= 16
    assert occurrence_indices == list(range(1000))
