"""Jobs that build an index, compute its statistics, and update a stored index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termweave import jobs
from termweave.operators import corpus, postings, statistics
from termweave.plans import inputs
from termweave.plans.inputs import select_with_file_name
from termweave.scaling import scratch_folder
from termweave.sources.stored_index import open_index, save_index_of
from termweave.sources.tables import read_table

FIRST_TEN_FILES = tuple(f"{n}.txt" for n in range(1, 11))


def corpus_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the indexer accepts each file, with the reason for any rejection."""
    return corpus.intake_report(inputs.files(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase terms with their positions."""
    tokens = corpus.tokenize(inputs.corpus(spark, data_dir))
    return select_with_file_name(tokens, "file_name", "position", "term")


def build_table_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build positional postings from a table of texts with numeric ids."""
    postings_df = corpus.build_postings(inputs.numbered_texts(spark, data_dir))
    return postings_df.select("term", "doc_id", "positions", "tf")


def nested_positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index as one row per term, with nested documents and positions."""
    return postings.nested_index(inputs.corpus(spark, data_dir), id_field="file_name")


def posting_blocks(
    spark: SparkSession, data_dir: str, block_size: int = postings.DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Return the nested index in rows of bounded size, suitable for a key-value store."""
    return postings.posting_blocks(
        inputs.corpus(spark, data_dir), block_size, "file_name"
    )


def document_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indexed documents in natural name order, with labels and the total count."""
    catalog = statistics.document_catalog(inputs.index(spark, data_dir))
    return select_with_file_name(catalog, "file_name", "label", "place", "n_documents")


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted vocabulary with each term's document frequency, occurrence count and idf."""
    return statistics.term_statistics(inputs.corpus(spark, data_dir))


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sparse tf-idf vector, from raw counts to L2-normalized weights."""
    weights = inputs.index(spark, data_dir).weights
    return select_with_file_name(
        weights, "term", "file_name", "tf", "log_tf", "tf_idf", "weight"
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's token count, distinct term count and tf-idf vector norm."""
    documents = inputs.index(spark, data_dir).documents.frame
    return select_with_file_name(
        documents, "file_name", "n_tokens", "n_terms", "doc_length"
    )


def term_document_matrix(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = FIRST_TEN_FILES
) -> DataFrame:
    """Pivot counts and weights into dense matrices, with one column per requested document."""
    return statistics.term_document_matrix(inputs.index(spark, data_dir), file_names)


def document_keywords(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each document's top terms by weight."""
    keywords = statistics.document_keywords(inputs.index(spark, data_dir), limit)
    return select_with_file_name(keywords, "file_name", "rank", "term", "weight")


def best_documents_per_term(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return each term's top documents by weight, as precomputed single-term query results."""
    top_documents = statistics.best_documents_per_term(
        inputs.index(spark, data_dir), limit
    )
    return select_with_file_name(top_documents, "term", "rank", "file_name", "weight")


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize index size per feed and in total."""
    return statistics.collection_summary(inputs.corpus(spark, data_dir), "feed")


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and new terms per month, for index capacity planning."""
    return statistics.vocabulary_growth(inputs.corpus(spark, data_dir), "modified_at")


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report terms added, removed or changed in document frequency by the file changes."""
    before = inputs.index(spark, data_dir)
    after = inputs.index_after_changes(spark, data_dir)
    return statistics.vocabulary_changes(before, after)


def save_and_reopen_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store the index as tables at ``path``, and read it back without rescanning the corpus."""
    path = path or scratch_folder(spark, "index")
    save_index_of(inputs.index(spark, data_dir).corpus, path)
    index = open_index(spark, path)
    return select_with_file_name(
        index.weigh(index.postings),
        "term",
        "file_name",
        "positions",
        "df",
        "idf",
        "doc_length",
    )


def upsert_index_changes(
    spark: SparkSession, data_dir: str, path: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Store the index, then merge the file changes into it without reindexing unchanged files."""
    path = path or scratch_folder(spark, "index")
    save_index_of(inputs.index(spark, data_dir).corpus, path, with_statistics=False)
    jobs.catch_up_index(read_table(spark, data_dir, "file_changes"), path, n_batches)
    index = open_index(spark, path)
    return select_with_file_name(
        index.weigh(index.postings), "term", "file_name", "positions", "df", "weight"
    )


def index_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each posting with its validity interval to ``path``, for point-in-time queries."""
    path = path or scratch_folder(spark, "history")
    store = jobs.write_history(
        inputs.files(spark, data_dir), inputs.changes(spark, data_dir), path
    )
    return select_with_file_name(store.read("history"), "*")
