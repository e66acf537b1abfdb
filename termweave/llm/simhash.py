"""SimHash near-duplicate detection, using a join on the bit counts of fingerprint segments.

Each fingerprint is split into segments and mapped to a point whose coordinates are their bit
counts. Flipping a bit moves that point by one step, so the Manhattan distance between two points is
a lower bound on the fingerprints' Hamming distance. A range join on the grid of these points finds
all candidate pairs, which are then filtered by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from termweave.llm.components import label_components
from termweave.llm.row_keys import ROW_KEY, with_row_keys
from termweave.llm.tasks import Columns, map_column
from termweave.scaling import checkpoint, lookup, sized, top_rows
from termweave.scaling.settings import task_count

_HASH_SEED = 42
# The most shingles that can be summed without overflowing a 16-bit counter.
_SHINGLES_PER_SUM = 2**16 - 1


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``component_size`` per row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Wider segments (4, 8 or 16 bits)
    mean fewer grid cells per fingerprint but more candidate pairs; they suit large distances.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows each get
    an output row. Null ids are ignored when choosing ``component_id``, which is null only if every
    id in the component is null. Long texts are hashed whole, so memory use grows with text length.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    components = _assign_components(
        docs, ["doc_id"], shingle_words, max_distance, segment_bits
    )
    return components.selectExpr(
        "doc_id", "node AS fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_simhash_duplicates`` component, with all columns.

    The row with the smallest id is kept, with ties broken by smallest text. Exact duplicates are
    reduced to one row. Null, blank and long texts are handled as in ``find_simhash_duplicates``, so
    all texts without words share one component. Input column names cannot collide with internal
    ones, and empty input returns an empty DataFrame.
    """
    keyed_docs = with_row_keys(docs)
    duplicates = sized(
        _assign_components(
            keyed_docs, [*ROW_KEY, "doc_id"], shingle_words, max_distance, segment_bits
        )
        .where("component_size > 1")
        .selectExpr(*ROW_KEY, "root", "doc_id <=> component_id AS leads")
        .distinct()
    )
    keyed_docs = keyed_docs.select(*ROW_KEY, "row")
    unique_docs = lookup(keyed_docs, duplicates, ROW_KEY, "left_anti")
    canonical_docs = top_rows(
        lookup(keyed_docs, duplicates.where("leads"), ROW_KEY),
        ["root"],
        ["row.text"],
        1,
    )
    return unique_docs.select("row.*").union(canonical_docs.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text from XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words forms a single shingle. A bit is set if it is set in more than half of the hashes.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Return the pairs ``a < b`` of distinct ``node`` fingerprints within ``max_distance`` bits.

    Two points are within Manhattan distance d if and only if some cell is at most half of d steps
    from each, so the range join becomes an equi-join on neighboring cells. Only nearby points map
    to a given cell, so even a very large cluster of near-duplicates is spread over many small
    cells. A pair is emitted once for each cell it matches on.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segment_bits must be 2, 4, 8 or 16, and max_distance at least 0"
        )
    count_exprs = (
        f"shiftleft(bigint(bit_count({_bit_field_sql('node', shift, segment_bits)})), {shift})"
        for shift in range(0, 64, segment_bits)
    )
    points = nodes.selectExpr("node", f"{' | '.join(count_exprs)} AS cell")
    # Each point explodes into dozens of cells, so use more partitions than the input size suggests.
    points = points.repartition(task_count(nodes.sparkSession), "node")
    left = _expand_neighbor_cells(points, (max_distance + 1) // 2, segment_bits)
    right = _expand_neighbor_cells(points, max_distance // 2, segment_bits)
    return (
        left.selectExpr("cell", "node AS a")
        .join(right.selectExpr("cell", "node AS b").hint("merge"), "cell")
        .where(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        .select("a", "b")
    )


def _assign_components(
    docs: DataFrame,
    keep: Sequence[str],
    shingle_words: int,
    max_distance: int,
    segment_bits: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[fingerprint(text or b"", shingle_words) for text in encoded]]

    hashed_docs = checkpoint(
        map_column(docs, "text", compute_fingerprints, "node long", keep)
    )
    nodes = checkpoint(
        hashed_docs.groupBy("node").agg(
            expr("min(doc_id) AS first_id"), expr("count(1) AS copies")
        )
    )
    duplicate_nodes = sized(
        label_components(
            nodes, find_near_duplicate_pairs(nodes, max_distance, segment_bits)
        )
        .where("component_size > 1")
        .select("node", "root", "component_id", "component_size")
    )
    return lookup(hashed_docs, duplicate_nodes, ["node"], "left").selectExpr(
        *hashed_docs.columns,
        "root",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_size, 1L) AS component_size",
    )


def _expand_neighbor_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into the cells within ``radius`` steps; a cell packs its counts in a long.

    Move 2i decrements count i, move 2i + 1 increments it, and the last move is a no-op. Applying
    moves in ascending order avoids generating a cell from several permutations of the same moves.
    """
    noop_move = 2 * (64 // segment_bits)
    cells = points.selectExpr("*", "0 AS move")
    for _ in range(radius):
        cells = (
            cells.selectExpr(
                "node", "cell", f"explode(sequence(move, {noop_move})) AS move"
            )
            .selectExpr("*", f"int(move % {noop_move} div 2) * {segment_bits} AS shift")
            .selectExpr("*", f"{_bit_field_sql('cell', 'shift', segment_bits)} AS old")
            .selectExpr(
                "*", f"old + if(move = {noop_move}, 0, move % 2 * 2 - 1) AS new"
            )
            .where(f"new >= 0 AND new <= {segment_bits}")
            .selectExpr("node", "cell ^ shiftleft(old ^ new, shift) AS cell", "move")
        )
    return cells.drop("move")


def _bit_field_sql(value: str, shift: int | str, n_bits: int) -> str:
    return f"(shiftrightunsigned({value}, {shift}) & {2**n_bits - 1}L)"
