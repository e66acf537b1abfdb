"""Test that token files round-trip losslessly and in order."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termweave.errors import MissingInputError
from termweave.llm import stream_vbyte
from termweave.llm.subwords import ID_TYPE
from termweave.llm.token_files import read_shard, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((300 - n, random_text(n, n)) for n in range(100)),
    *[(9, random_text(9, 50))] * 80,
]


def test_stream_vbyte_single_group_layout():
    control, data = stream_vbyte.encode(np.array([0x07, 0x0201, 0x050403, 0x0B0A0908]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [7, 1, 2, 3, 4, 5, 8, 9, 10, 11]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_stream_vbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert stream_vbyte.decode(*stream_vbyte.encode(values)).tolist() == values.tolist()


@pytest.fixture(scope="module")
def folder(spark, tokenizer_path, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    docs_df = documents(spark, ROWS, "shard", "id", "tokens")
    write_token_files(docs_df, str(path), tokenizer_path, end_id=1, shard_tokens=4000)
    return path


def test_edge_cases_round_trip_in_doc_id_order(spark, tokenizer, folder):
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, ID_TYPE)) for row in actual
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in ROWS
    )
    doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_shards_are_balanced_compact_and_frequency_ranked(folder):
    ranking = np.fromfile(folder / "ranking.bin", ID_TYPE)
    contents = [file.read_bytes() for file in folder.glob("shards/shard=*/part-*")]
    shards = [
        np.concatenate([ids.values for *_, ids in read_shard(c, ranking)])
        for c in contents
    ]
    token_counts = np.bincount(np.concatenate(shards))
    assert (np.diff(token_counts[ranking]) <= 0).all()
    assert sum(map(len, contents)) < 1.4 * token_counts.sum()
    # Only the single long document produces an oversized shard; the skewed doc_id does not.
    assert sorted(map(len, shards))[-2] < 6000


def test_documents_are_sharded_by_start_offset(folder):
    ranking = np.fromfile(folder / "ranking.bin", ID_TYPE)
    for shard in folder.glob("shards/shard=*"):
        (file,) = shard.glob("part-*")
        for _, start, ids in read_shard(file.read_bytes(), ranking):
            assert {
                f"shard={offset // 4000}" for offset in start + ids.offsets[:-1]
            } == {shard.name}


def test_rejects_truncated_shard(folder):
    content = next(folder.glob("shards/shard=*/part-*")).read_bytes()
    with pytest.raises(ValueError, match="cut off"):
        list(read_shard(content[:-5], np.fromfile(folder / "ranking.bin", ID_TYPE)))


def test_missing_and_empty_input(spark, tokenizer_path, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
