"""Queries that run each operator on its full input table, given a session and a data directory.

Large outputs are reduced to digests so that two runs can be compared row by row. Tokenizer files
are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from termweave.errors import ConfigurationError
from termweave.llm.embedding_dedup import find_embedding_duplicates
from termweave.llm.fill_in_middle import fill_in_middle, restore_text
from termweave.llm.html_extraction import extract_main_text
from termweave.llm.language_model import train_and_score
from termweave.llm.packing import pack_documents
from termweave.llm.passage_dedup import find_repeated_passages
from termweave.llm.periodic_runs import find_periodic_runs
from termweave.llm.row_keys import ROW_KEY, with_row_keys
from termweave.llm.sentence_pieces import encode_pieces
from termweave.llm.simhash import find_simhash_duplicates
from termweave.llm.tables import read_documents, read_table
from termweave.llm.token_files import read_token_files, write_token_files
from termweave.llm.top_k import top_k_search
from termweave.llm.toxicity import score_toxicity, train_toxicity
from termweave.llm.unigram import count_words, unigram_scores
from termweave.llm.url_filter import apply_url_rules, create_url_rules
from termweave.scaling import scratch_folder

SUBWORD_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
MIN_REPEATED_BYTES = 400
MIN_PASSAGE_WORDS = 51

# Default URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models.

    A tenth of the documents is held out when training both models.
    """
    docs = with_row_keys(read_documents(spark, data_dir)).withColumn(
        "held_out", _in_fold(0, of=10)
    )
    tokenizer_path = get_tokenizer_path(SUBWORD_FILE, tokenizer_dir)
    _, scores = train_and_score(docs, tokenizer_path, ~col("held_out"), keep=ROW_KEY)
    counts = count_words(docs.where("NOT held_out"))
    return (
        unigram_scores(docs, counts, keep=[*ROW_KEY, "doc_id", "held_out"])
        .join(scores.groupBy(*ROW_KEY).agg(expr("max(score) AS score")), list(ROW_KEY))
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{counts.totals['n_tokens']}L AS train_tokens",
            "base_score",
            "score",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate component (Hamming distance <= 2)."""
    groups = find_simhash_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    tokenizer_path = get_tokenizer_path(SUBWORD_FILE, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path, END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, read them back and summarise each document."""
    path = path or scratch_folder(spark, "token-files")
    tokenizer_path = get_tokenizer_path(SUBWORD_FILE, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), path, tokenizer_path, END_ID)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count (cosine similarity >= 0.9), component and ``kept`` flag."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 400-byte substrings and a digest of the rest.

    Repeated passages of over 50 words are usually under 400 bytes, so they are reported as well.
    """
    docs = read_documents(spark, data_dir)
    return find_repeated_passages(
        docs, MIN_REPEATED_BYTES, min_words=MIN_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "bigint(size(passages)) AS n_passages",
        "aggregate(passages, 0L, (total, p) -> total + p.end - p.start) AS n_passage_bytes",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule in ``URL_RULES`` and verdict."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


def sentencepiece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of runs and collapsed text.

    Ties in repetition count are broken by earliest start, then smallest period.
    """
    has_more_repeats = "run.length * best.period > best.length * run.period"
    best_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best))"
    csv_line = "concat_ws(',', run.start, run.length, run.period) || char(10)"
    return (
        find_periodic_runs(docs, min_words=6, min_turns=4)
        .withColumn("best", expr(best_run))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length DIV best.period AS exponent_milli",
            f"sha2(array_join(transform(runs, run -> {csv_line}), ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of output and restored text."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and counts of blocks removed as repeats or based on markup."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated",
        "n_declared",
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a tokenizer file against ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError("pass tokenizer_dir, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
