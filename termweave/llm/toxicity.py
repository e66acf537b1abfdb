"""Toxicity scoring with a bag-of-subwords classifier trained on a bounded, labelled sample."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from termweave.llm.subword_bags import SubwordClassifier
from termweave.llm.tasks import Columns, chunks, map_batches, map_column, shared
from termweave.scaling import sized

# Fallback (non-toxic, toxic) class counts for the prior when there are no labels.
_DEFAULT_POPULATION = np.array([99, 0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 * 2**20,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier for ``labels.toxic`` (0 or 1) on full texts, joined on ``doc_id``.

    Each class is randomly sampled to at most half of ``max_rows`` ids and half of ``max_bytes`` of
    text, and the class prior is corrected for this sampling. The text is the only model input.

    Labels that are null, not 0 or 1, or have no matching document are ignored. An id with
    conflicting labels is treated as toxic, and all texts with the same id share its label. Texts
    that exceed the per-class byte budget are excluded from the sample. With fewer than two
    classes, every text gets the same prior score.
    """
    labelled = sized(
        labels.where("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .selectExpr("*", f"xxhash64({seed}, doc_id) AS draw"),
        n_toxic="count_if(toxic = 1)",
    )
    negatives, positives = (
        labelled.frame.where(f"toxic = {label}").orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    candidates = sized(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .selectExpr(
            "toxic",
            "draw",
            "xxhash64(text) AS tie",
            "octet_length(text) AS size",
            "text",
        )
        .where(f"size <= {max_bytes // 2}")
        .dropDuplicates(["draw", "tie"])
    )
    sample_keys = candidates.frame.selectExpr(
        "draw",
        "tie",
        "sum(size + 1) OVER (PARTITION BY toxic ORDER BY draw, tie) AS n_bytes",
    ).where(f"n_bytes <= {max_bytes // 2}")
    sample = candidates.frame.join(
        broadcast(sample_keys), ["draw", "tie"], "left_semi"
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("tie", "ascending")])
    n_toxic = labelled.totals["n_toxic"]
    class_counts = np.array([labelled.n_rows - n_toxic, n_toxic])
    return SubwordClassifier.fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        class_counts if class_counts.any() else _DEFAULT_POPULATION,
        seed=seed,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability that a row's full text is toxic.

    A null or empty text is scored from the model's bias alone. Rows are scored independently, so
    null ids and duplicates are preserved. Other columns are ignored, and empty input produces no
    rows.
    """
    get_model = shared(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> Columns:
        return [get_model().probabilities(texts)[:, 1]]

    return map_column(docs, "text", score_texts, "score double", keep)


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``, with all columns.

    Null texts are scored as empty, and long texts are not truncated. Ids may be null, and duplicate
    rows are all kept or all dropped. Input column names cannot cause collisions, and empty input
    produces no rows.
    """
    get_model = shared(docs.sparkSession, model)
    renamed_docs = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    text_col = renamed_docs.columns[
        [name.lower() for name in docs.columns].index("text")
    ]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, text_col):
            yield chunk.filter(
                get_model().probabilities(chunk[text_col])[:, 1] < threshold
            ).columns

    return map_batches(renamed_docs, filter_batches, renamed_docs.schema).toDF(
        *docs.columns
    )
