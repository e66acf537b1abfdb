"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, remove repeated passages and pack the
remaining text. Each stage takes the Spark session, the previous stage's output and the data
directory.

All stages accept null ids and texts, process long texts without truncation, and return an empty
result for empty input. The first three pass through all other columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from termweave.llm.packing import pack_documents
from termweave.llm.passage_dedup import remove_repeated_passages
from termweave.llm.queries import (
    END_ID,
    MIN_PASSAGE_WORDS,
    MIN_REPEATED_BYTES,
    SEQUENCE_TOKENS,
    SUBWORD_FILE,
    TOXICITY_THRESHOLD,
    get_tokenizer_path,
)
from termweave.llm.simhash import drop_near_duplicates
from termweave.llm.tables import read_documents, read_table
from termweave.llm.toxicity import drop_toxic, train_toxicity
from termweave.scaling import scratch_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Scores at or above the threshold count as toxic. Null text is scored as an empty string, and
    duplicate rows are either all kept or all dropped.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(*training_tables), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each group.

    Texts with no words, including nulls, form a single group. Only one row is kept when rows are
    duplicated or tie on id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and update ``n_chars``.

    Every occurrence is removed, including those in duplicate rows, so no tie-breaking is needed.
    Documents that lose all their words are dropped. Null and empty texts are left unchanged.
    """
    cleaned = remove_repeated_passages(
        docs, MIN_REPEATED_BYTES, min_words=MIN_PASSAGE_WORDS
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Null or empty text yields only the end token, and long texts are split into chunks. Duplicate
    rows are each packed, equal-length chunks are ordered deterministically, and other columns are
    dropped.
    """
    chunks = pack_documents(
        docs, get_tokenizer_path(SUBWORD_FILE), END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``path/<stage>``."""
    path = path or scratch_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
