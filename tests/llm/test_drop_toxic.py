"""Tests that toxicity filtering leaves non-toxic rows unchanged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termweave.llm.subword_bags import SubwordClassifier
from termweave.llm.toxicity import drop_toxic


def test_preserves_clean_rows_with_arbitrary_column_names_and_types(spark):
    # The toxic phrase is made up for this test.
    texts = pa.array(["what a fine morning", "what a grobnik snarl"] * 40)
    model = SubwordClassifier.fit(texts, np.array([0, 1] * 40), np.array([40, 40]))
    docs = spark.range(6).selectExpr(
        "id AS `a.b`",
        "if(id % 2 = 0, 'fine morning', 'grobnik snarl') AS Text",
        "timestamp_seconds(id) AS score",
        "map('k', array(id, NULL)) AS score",
        "struct(NULL AS nothing, 1.5 AS amount) AS column_1",
    )
    filtered_df = drop_toxic(docs, model, 0.5)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.collect() == docs.collect()[::2]
    assert drop_toxic(docs, model, 0.0).isEmpty()
    assert drop_toxic(docs.limit(0), model, 0.5).isEmpty()
