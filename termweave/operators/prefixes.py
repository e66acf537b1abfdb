"""Prefix filtering for similarity joins: join unit vectors on their rarest terms.

The number of pairs sharing such a term is quadratic in corpus size, so they are never materialized
as rows. Packs of prefixes are compared in ``cross_reduce_packs``, and each task emits only the
pairs that remain after pruning with two upper bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termweave.operators.pair_products import SparseRows
from termweave.operators.shards import flat, split_by_cost, lookup_indices, spread
from termweave.scaling import sized
from termweave.scaling.packs import pack_rows, cross_reduce_packs
from termweave.scaling.shipping import ship_package

# An outline holds a vector's norm within each of _N_GROUPS term buckets, quantized by rounding up.
# By Cauchy-Schwarz, the dot product of two outlines is an upper bound on that of their vectors.
_N_GROUPS = 256
_N_STEPS = 126
_TOLERANCE = 1e-6


class Prefixes(SparseRows):
    """Vector prefixes with suffix norms (``onward``) and quantized bucket norms (``outline``)."""

    def __init__(self, table: pa.Table):
        super().__init__(table.drop_columns(["onward", "outline"]))
        self.onward = flat(table["onward"])[0].to_numpy()
        self.outlines = flat(table["outline"])[0].to_numpy().reshape(-1, _N_GROUPS)


def prefix_pairs(
    vectors: DataFrame, threshold: float, max_residual: float
) -> DataFrame:
    """Return a superset of the pairs ``doc_a`` < ``doc_b`` whose dot product reaches ``threshold``.

    ``vectors`` has columns ``doc_id``, ``term``, ``df`` and ``weight``. Each dot product is
    accumulated rarest term first, until the remaining terms can add at most ``max_residual``.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_prefixes(batch, max_residual) for batch in filter(len, batches))

    def collect_candidates(left: Prefixes, packs: Iterator[Prefixes]) -> pa.Table:
        empty = pa.table(
            {"doc_a": left.table["doc_id"][:0], "doc_b": left.table["doc_id"][:0]}
        )
        candidates = (
            rows
            for pack in packs
            for rows in _find_candidate_pairs(left, pack, threshold, max_residual)
        )
        return pa.concat_tables([empty, *filter(len, candidates)]).combine_chunks()

    ship_package(vectors.sparkSession)
    id_type = vectors.schema["doc_id"].dataType.simpleString()
    array_fields = "terms array<string>, weights array<float>, onward array<float>, outline array<byte>"
    entry = f"struct(term, df, weight, pmod(hash(term), {_N_GROUPS}) AS group_no)"
    prefixes = sized(
        vectors.groupBy("doc_id")
        .agg(expr(f"collect_list({entry}) AS entries"))
        .mapInArrow(extract_prefixes, f"doc_id {id_type}, {array_fields}")
    )
    packs = pack_rows(prefixes.frame, Prefixes)
    pairs = cross_reduce_packs(
        prefixes,
        Prefixes,
        packs,
        collect_candidates,
        f"doc_a {id_type}, doc_b {id_type}",
    )
    return pairs.where("doc_a < doc_b")


def _build_prefixes(batch: pa.RecordBatch, max_residual: float) -> pa.RecordBatch:
    entries, starts, n_terms = flat(batch["entries"])
    doc = spread(starts, n_terms)[0]
    words = entries.field("term").dictionary_encode()
    df, weights, bucket = (
        entries.field(name).to_numpy() for name in ("df", "weight", "group_no")
    )
    squared_norms = np.bincount(
        doc * _N_GROUPS + bucket, weights**2, len(batch) * _N_GROUPS
    )
    outlines = np.ceil(np.sqrt(squared_norms) * _N_STEPS).astype(np.int8)
    order = np.lexsort(
        (pc.rank(words.dictionary).take(words.indices).to_numpy(), df, doc)
    )
    cum_squares = np.append(0, np.cumsum(weights[order] ** 2))
    suffix_norms = np.sqrt(cum_squares[starts + n_terms][doc] - cum_squares[:-1] + 1e-9)
    in_prefix = suffix_norms >= max_residual
    offsets = np.searchsorted(doc[in_prefix], np.arange(len(batch) + 1))
    columns = {
        "terms": (offsets, entries.field("term").take(order[in_prefix])),
        "weights": (offsets, weights[order[in_prefix]].astype(np.float32)),
        "onward": (offsets, suffix_norms[in_prefix].astype(np.float32)),
        "outline": (np.arange(len(offsets)) * _N_GROUPS, outlines),
    }
    list_arrays = {
        name: pa.ListArray.from_arrays(*column) for name, column in columns.items()
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **list_arrays})


def _find_candidate_pairs(
    left: Prefixes, right: Prefixes, threshold: float, max_residual: float
) -> Iterator[pa.Table]:
    # Sort by term, then by descending suffix norm, so each entry's matches are a contiguous range.
    keys = 2.0 * right.words.indices.to_numpy() - right.onward
    order = np.argsort(keys)
    keys, weights = keys[order], right.weights[order]
    right_doc = spread(right.first, right.n_terms)[0][order]
    vocabulary, (left_doc, _) = right.words.dictionary, spread(left.first, left.n_terms)
    term = lookup_indices(left.words, vocabulary)
    starts = np.searchsorted(keys, 2.0 * np.arange(-1, len(vocabulary)) - 1.5)[term + 1]
    n_matches = (
        np.searchsorted(keys, 2.0 * term - max_residual / left.onward + _TOLERANCE)
        - starts
    )
    costs = np.bincount(left_doc, n_matches, len(left.table))
    for doc_batch in split_by_cost(np.flatnonzero(costs), costs[costs > 0]):
        _, entry = spread(left.first[doc_batch], left.n_terms[doc_batch])
        left_idx, right_idx = spread(starts[entry], n_matches[entry])
        pairs = pa.array(
            left_doc[entry][left_idx] << 32 | right_doc[right_idx]
        ).dictionary_encode()
        partial_scores = np.bincount(
            pairs.indices.to_numpy(), left.weights[entry][left_idx] * weights[right_idx]
        )
        candidates = pairs.dictionary.to_numpy()[
            partial_scores + max_residual >= threshold - _TOLERANCE
        ]
        for pair_batch in split_by_cost(
            candidates, np.full(len(candidates), _N_GROUPS)
        ):
            a, b = np.divmod(pair_batch, 2**32)
            bounds = np.einsum(
                "ij,ij->i", left.outlines[a], right.outlines[b], dtype=np.int32
            )
            if (is_candidate := bounds >= (threshold - _TOLERANCE) * _N_STEPS**2).any():
                ids = left.table["doc_id"].take(a[is_candidate]), right.table[
                    "doc_id"
                ].take(b[is_candidate])
                yield pa.table(list(ids), names=["doc_a", "doc_b"])
