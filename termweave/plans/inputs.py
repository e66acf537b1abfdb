"""Load the input tables with the schemas that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.operators.corpus import apply_file_changes, select_documents
from termweave.operators.index import TextIndex
from termweave.operators.queries import Queries, logged_queries
from termweave.sources.tables import read_table_for_reuse, read_table


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all corpus files, including non-documents."""
    return read_table(spark, data_dir, "corpus_files", "file_name")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file change log, including duplicate rows."""
    return read_table(spark, data_dir, "file_changes", "change_id")


def files_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files after applying the latest ``put`` or ``delete`` to each."""
    snapshot = read_table_for_reuse(spark, data_dir, "corpus_files", "file_name")
    return apply_file_changes(snapshot, changes(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document files, with ``feed`` (empty if unknown) and ``modified_at``."""
    return select_documents(files(spark, data_dir).fillna({"feed": ""}))


def index(spark: SparkSession, data_dir: str) -> TextIndex:
    """Build the document index."""
    texts = read_table_for_reuse(spark, data_dir, "corpus_files", "file_name").select(
        "file_name", "content"
    )
    return TextIndex(select_documents(texts))


def index_after_changes(spark: SparkSession, data_dir: str) -> TextIndex:
    """Build the document index after applying all file changes."""
    return TextIndex(select_documents(files_after_changes(spark, data_dir)))


def numbered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, a corpus with numeric ids."""
    return read_table(spark, data_dir, "documents", "doc_id")


def saved_queries(spark: SparkSession, data_dir: str) -> Queries:
    """Read and parse the saved queries, with ``saved_id`` and ``held_out``."""
    return Queries.parse(read_table(spark, data_dir, "saved_queries"))


def index_and_saved_queries(
    spark: SparkSession, data_dir: str
) -> tuple[TextIndex, Queries]:
    """Return the index and saved queries, the first two arguments of every search operator."""
    return index(spark, data_dir), saved_queries(spark, data_dir)


def index_and_logged_queries(
    spark: SparkSession, data_dir: str
) -> tuple[TextIndex, Queries]:
    """Return the index and logged queries, the first two arguments of every search operator."""
    return index(spark, data_dir), Queries.parse(logged_searches(spark, data_dir))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log of search prompt input, including duplicate rows."""
    return read_table(spark, data_dir, "query_log", "query_id")


def logged_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``query_id`` and ``query`` for each search in the log."""
    return logged_queries(log(spark, data_dir).select("query_id", "query"))


def judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human relevance judgments for the saved queries."""
    return read_table(spark, data_dir, "judgments").withColumnRenamed(
        "file_name", "doc_id"
    )


def select_with_file_name(df: DataFrame, *columns: str) -> DataFrame:
    """Rename ``doc_id`` to ``file_name`` and ``best_doc_id`` to ``best_file``, then select ``columns``."""
    return df.withColumnsRenamed(
        {"doc_id": "file_name", "best_doc_id": "best_file"}
    ).selectExpr(*columns)
