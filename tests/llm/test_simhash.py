"""Test SimHash clustering against a brute-force pairwise comparison in pure Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from termweave.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    find_simhash_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    counted,
    documents,
    random_text,
    component_min_ids,
)
from tests.support import frame, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = [
        sum(n for h, n in hash_counts.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_clusters_edge_cases_and_near_duplicates(spark, as_if_large):
    near_duplicates = [
        (100 + n, f"{random_text(n % 3, 150)} {random_text(n, n // 6)}")
        for n in range(45)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        *((200 + n, "Many copies of this") for n in range(60)),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert {(fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in edges} == {
        0,
        1,
        2,
    }
    components_df = find_simhash_duplicates(
        documents(spark, rows, "node", "fingerprint", "component_id")
    )
    assert counted(components_df, "doc_id", "fingerprint", "component_id") == Counter(
        zip(ids, map(signed, fingerprints), component_min_ids(ids, edges))
    )


def test_fingerprint_avoids_counter_overflow_on_long_text():
    text = "to and fro " * 50_000
    assert fingerprint(text.encode(), 3) == signed(reference_fingerprint(text))


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 16)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = {
        base
        ^ sum(1 << bit for bit in rng.sample([0, 1, 2, 3, 30, 60, 61, 62, 63], n_flips))
        for base in (0, 2**64 - 1, rng.getrandbits(64))
        for n_flips in rng.choices(range(5), k=60)
    }
    expected = {
        tuple(sorted([signed(a), signed(b)]))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }
    nodes_df = frame(spark, [(signed(value),) for value in fingerprints], "node long")
    assert (
        set(
            collect_sorted_tuples(
                find_near_duplicate_pairs(nodes_df, distance, segment_bits)
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c, d = (random_text(seed, 60) for seed in range(4))
    uppercase_a = re.sub("[a-z]", lambda m: m[0].upper(), a)
    rows = [
        (3, a),
        (2, uppercase_a),
        (None, a),
        (5, b),
        (5, b),
        (None, c),
        (None, c),
        (2, d),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (8, None), (9, "")], "row", "root", "a.b")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "root", "a.b"]
    expected = [(2, uppercase_a), (5, b), (None, c), (2, d), (8, None)]
    assert counted(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_input(spark):
    assert find_simhash_duplicates(documents(spark, [])).count() == 0
