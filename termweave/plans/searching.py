"""Jobs that run saved or ad hoc queries and format the search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave import jobs
from termweave.operators import matching, narrowing, presentation, ranking
from termweave.operators.diversity import diversify
from termweave.operators.index import TextIndex
from termweave.operators.per_collection import search_collections
from termweave.operators.queries import Queries
from termweave.operators.vector_search import search_any_term
from termweave.plans import inputs
from termweave.plans.inputs import select_with_file_name, index_and_saved_queries
from termweave.scaling import scratch_folder
from termweave.sources.runs import read_run, read_runs
from termweave.sources.stored_index import save_index_of
from termweave.sources.tables import read_table

EXAMPLE_QUERY = "'of the' AND 'in' AND NOT 'the the'"


def search_documents(
    spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY
) -> DataFrame:
    """Run a single ranked Boolean phrase query directly against a table of documents."""
    return ranking.search_one(TextIndex(inputs.numbered_texts(spark, data_dir)), query)


def search_long_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and rank the documents that contain each benchmark passage as an exact phrase."""
    index = TextIndex(inputs.numbered_texts(spark, data_dir))
    passages = Queries.phrases(read_table(spark, data_dir, "benchmark"))
    return ranking.search(index, passages).select("item_id", "doc_id", "score", "rank")


def match_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain every term of a clause, in any order."""
    queries_df = read_table(spark, data_dir, "saved_queries")
    matches = matching.match_all_terms(inputs.index(spark, data_dir), queries_df)
    return select_with_file_name(matches, "saved_id", "clause_no", "file_name")


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clause's phrase matches with their occurrence count and first position."""
    queries_df = read_table(spark, data_dir, "saved_queries")
    matches = matching.match_phrases(inputs.index(spark, data_dir), queries_df)
    return select_with_file_name(
        matches, "saved_id", "clause_no", "file_name", "n_occurrences", "first_position"
    )


def match_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect each query's phrase matches and flag documents excluded by negated clauses."""
    matches = matching.match_boolean(*index_and_saved_queries(spark, data_dir))
    return select_with_file_name(matches, "saved_id", "file_name", "excluded")


def proximity_search(
    spark: SparkSession, data_dir: str, max_span: int = 15
) -> DataFrame:
    """Find the documents that contain all query terms within ``max_span`` tokens, in any order."""
    matches = matching.match_nearby(*index_and_saved_queries(spark, data_dir), max_span)
    return select_with_file_name(
        matches, "saved_id", "file_name", "span", "first_position"
    )


def search_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each saved query, ranked by cosine similarity."""
    results = ranking.search(*index_and_saved_queries(spark, data_dir))
    return select_with_file_name(results, "saved_id", "file_name", "score", "rank")


def bm25_search(
    spark: SparkSession, data_dir: str, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return all matches for each saved query, ranked by BM25."""
    results = ranking.search_bm25(*index_and_saved_queries(spark, data_dir), k1, b)
    return select_with_file_name(results, "saved_id", "file_name", "score", "rank")


def any_term_search(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank documents matching any query term by cosine similarity, without requiring phrases."""
    results = search_any_term(*index_and_saved_queries(spark, data_dir), limit)
    return select_with_file_name(results, "saved_id", "rank", "file_name", "score")


def search_per_feed(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Search every feed as a collection with its own statistics, all in one run."""
    corpus = inputs.corpus(spark, data_dir)
    queries = inputs.saved_queries(spark, data_dir)
    results = search_collections(corpus, "feed", queries, limit)
    return select_with_file_name(
        results, "feed", "saved_id", "rank", "file_name", "score"
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's match count and top-ranked document per feed."""
    corpus = inputs.corpus(spark, data_dir)
    facets = presentation.search_facets(
        *index_and_saved_queries(spark, data_dir), corpus, "feed"
    )
    return select_with_file_name(
        facets, "saved_id", "feed", "n_matches", "share", "best_file", "best_score"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each score down into per-term contributions, plus a row for the total."""
    contributions = presentation.explain_scores(
        *index_and_saved_queries(spark, data_dir)
    )
    return select_with_file_name(
        contributions, "saved_id", "* EXCEPT (saved_id, query, held_out)"
    )


def ranked_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's results as a comma-separated list of document labels."""
    label_lists = presentation.ranked_label_lists(
        *index_and_saved_queries(spark, data_dir)
    )
    return label_lists.select("saved_id", "n_matches", "returned_docs")


def ranked_label_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each query's result labels, keeping row size bounded for broad queries."""
    pages = presentation.ranked_label_pages(
        *index_and_saved_queries(spark, data_dir), page_size
    )
    return pages.select("saved_id", "page_no", "n_labels", "labels")


def result_snippets(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each query's top documents with a snippet around the first hit."""
    snippets = presentation.result_snippets(
        *index_and_saved_queries(spark, data_dir), limit
    )
    return select_with_file_name(
        snippets,
        "saved_id",
        "rank",
        "file_name",
        "position",
        "lead_in",
        "hit",
        "lead_out",
    )


def write_numbered_runs(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write search runs from before and after the file changes to ``path``; return all runs."""
    path = path or scratch_folder(spark, "runs")
    index, queries = index_and_saved_queries(spark, data_dir)
    jobs.search_to_run(index, queries, path)
    jobs.search_to_run(inputs.index_after_changes(spark, data_dir), queries, path)
    runs = read_runs(spark, path, "ranking")
    return select_with_file_name(
        runs, "run_no", "saved_id", "file_name", "score", "rank"
    )


def search_stored_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Save the index under ``path``, then run all saved queries against it in one batch."""
    path = path or scratch_folder(spark, "stored-search")
    save_index_of(inputs.index(spark, data_dir).corpus, f"{path}/index")
    queries_df = read_table(spark, data_dir, "saved_queries")
    run_no = jobs.answer_from_stored_index(
        f"{path}/index", queries_df, f"{path}/responses"
    )
    results = read_run(spark, f"{path}/responses", run_no, "answers")
    return select_with_file_name(
        results, "saved_id", "rank", "file_name", "score", "query_length"
    )


def diversify_results(
    spark: SparkSession,
    data_dir: str,
    n_picks: int = 10,
    score_weight: float = 0.7,
    redundancy_weight: float = 0.3,
) -> DataFrame:
    """Select each query's first page of results, balancing relevance against redundancy."""
    index, queries = index_and_saved_queries(spark, data_dir)
    results = diversify(index, queries, n_picks, score_weight, redundancy_weight)
    return select_with_file_name(
        results, "saved_id", "place", "file_name", "rank", "score", "redundancy"
    )


def narrowing_terms(
    spark: SparkSession, data_dir: str, min_matches: int = 2, limit: int = 10
) -> DataFrame:
    """Suggest terms overrepresented in each query's matches as AND or AND NOT refinements."""
    suggestions = narrowing.narrowing_terms(
        *index_and_saved_queries(spark, data_dir), min_matches, limit
    )
    return suggestions.select(
        "saved_id", "rank", "term", "n_matches", "n_with", "df", "association"
    )
