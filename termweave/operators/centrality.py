"""TextRank (Mihalcea and Tarau, 2004): PageRank on each document's graph of neighbouring terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termweave.functions.text import has_token, terms

# Intermediate arrays use on the order of a hundred bytes per token.
TOKENS_PER_BATCH = 2**16


def term_centrality(
    corpus: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``n_neighbours`` and ``centrality`` for each term in each document.

    Each graph covers a single document, so all iterations run within its partition without a
    shuffle. Documents are processed in batches of about ``TOKENS_PER_BATCH`` tokens.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
                // TOKENS_PER_BATCH
            )
            _, starts, n_rows = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, n_rows)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = batch["terms"].flatten().dictionary_encode()
            n_words = len(words.dictionary)
            doc_idx = pc.list_parent_indices(batch["terms"]).to_numpy()
            nodes, node_idx = np.unique(
                doc_idx * n_words + words.indices.to_numpy(), return_inverse=True
            )
            n_nodes = len(nodes)
            is_edge = (doc_idx[:-1] == doc_idx[1:]) & (node_idx[:-1] != node_idx[1:])
            left = node_idx[:-1][is_edge]
            right = node_idx[1:][is_edge]
            edges = pc.unique(
                np.concatenate([left * n_nodes + right, right * n_nodes + left])
            )
            source, target = np.divmod(edges.to_numpy(), n_nodes)
            n_neighbours = np.bincount(source, minlength=n_nodes)
            edge_weights = damping / n_neighbours[source]
            centrality = np.ones(n_nodes)
            for _ in range(n_iterations):
                centrality = (
                    1
                    - damping
                    + np.bincount(target, centrality[source] * edge_weights, n_nodes)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(nodes // n_words),
                    "term": words.dictionary.take(nodes % n_words),
                    "n_neighbours": n_neighbours,
                    "centrality": centrality,
                }
            )

    documents = corpus.where(has_token("text")).select(
        "doc_id", terms("text").alias("terms")
    )
    id_type = corpus.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        rank_batches,
        f"doc_id {id_type}, term string, n_neighbours bigint, centrality double",
    )
