"""Synthetic documents and helpers for the training-data operator tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = "ka lo mi ne su ta ri vo é ßu 漢 ch".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words determined by the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Synthetic test data: nulls, blanks, duplicates, special characters and one long text.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, "A row Without an id."),
    (None, None),
    (4, random_text(4, 120)),
    (4, random_text(4, 120)),
    (5, random_text(5, 30)),
    (5, random_text(6, 30)),
    (-(2**63), "One"),
    (2**63 - 1, "two Words"),
    (6, "It's <|endoftext|> <|ENDOFTEXT|> J̌ é ́ İΣ a\xa0b \0 \x1c 🙂 ▁x <s> a.'s"),
    (7, random_text(7, 30_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition document DataFrame; ``extra_columns`` must not affect results."""
    docs = frame(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(lit("extra").alias(name) for name in extra_columns))


def counted(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, since rows with nulls cannot be sorted."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component; edges are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[r] for r in members if ids[r] is not None), default=None)
        for members in components
    ]
