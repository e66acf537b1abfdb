"""Approximate jobs that accept a bounded error in exchange for speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import estimates
from termweave.plans import inputs


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and bigram counts per feed and in total, before indexing."""
    return estimates.vocabulary_size(inputs.corpus(spark, data_dir), "feed")


def approx_heavy_phrases(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.0005,
    max_error: float = 0.0001,
) -> DataFrame:
    """Find the heavy-hitter bigrams in one pass, without shuffling the bigrams."""
    return estimates.heavy_pairs(inputs.corpus(spark, data_dir), min_share, max_error)


def approx_index_quantiles(
    spark: SparkSession,
    data_dir: str,
    permilles: Sequence[int] = (100, 500, 900, 990, 999),
) -> DataFrame:
    """Profile index skew with quantiles of document size, posting list length and term count."""
    return estimates.index_quantiles(inputs.corpus(spark, data_dir), permilles)


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many documents match each saved query, for an "about n results" line."""
    counts = estimates.hit_counts(*inputs.index_and_saved_queries(spark, data_dir))
    return counts.select("saved_id", "n_matches")
