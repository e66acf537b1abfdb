"""Diagnose queries with few results using clause funnels and partial phrase matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termweave.functions.clauses import parse_query
from termweave.functions.positions import count_leading_matched_clauses
from termweave.operators import bulk
from termweave.operators.corpus import split_into_words
from termweave.operators.index import Index, TextIndex
from termweave.operators.matching import Matcher
from termweave.operators.queries import Queries, are_many
from termweave.scaling import checkpoint, lookup, sized, top_rows

# Subphrases shorter than this are common, so each is counted once for all phrases containing it.
_SEED_TERMS = 4


def clause_funnel(index: Index, queries: Queries) -> DataFrame:
    """Return each request's clauses with their ``step_no`` and document count ``n_remaining``.

    Positive clauses come first, ordered by ``first_term_df``, then negated ones. Each document that
    matches the first phrase is checked against all steps within its row, so one pass is enough.
    """
    steps = checkpoint(_build_ordered_steps(index, queries))
    if queries.are_many:
        step_counts = _collect_step_counts(
            bulk.steps_passed(bulk.in_shards(index), steps)
        )
        with_counts = steps.join(step_counts.hint("merge"), "query_key", "left")
    else:
        with_counts = _steps_reached_small_batch(index, steps)
    remaining_sql = (
        "aggregate(reached, 0L, (total, r) -> total + if(r.n_passed > nth, r.count, 0))"
    )
    return queries.for_requests(
        with_counts.selectExpr(
            "query_key", "reached", "posexplode(steps) AS (nth, step)"
        ).selectExpr(
            "query_key",
            "step.clause_no",
            "step.negated",
            "step.first_term_df",
            "nth + 1 AS step_no",
            f"coalesce({remaining_sql}, 0) AS n_remaining",
        )
    )


def relax_failed_phrases(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the longest matching subphrase of each multi-term query ``phrase`` with no matches.

    The subphrase is returned as ``found_phrase``, with its 1-based ``start_no``, ``n_terms`` and
    ``df``. Ties go to the earliest subphrase. ``n_queries`` counts the requests that use the phrase
    as a positive clause.
    """
    positive_phrases = "array_distinct(filter(clauses, c -> NOT c.negated AND size(c.terms) > 1).terms)"
    query_phrases = sized(
        requests.groupBy("query")
        .count()
        .select(parse_query("query").alias("clauses"), "count")
        .selectExpr(f"explode({positive_phrases}) AS words", "count")
        .groupBy("words")
        .agg(expr("sum(count) AS n_queries"))
        .selectExpr("*", "monotonically_increasing_id() AS phrase_id"),
        n_words="coalesce(sum(size(words)), 0)",
    )
    phrases = query_phrases.frame
    texts = corpus.select("doc_id", "text")
    # A subphrase can start at any word, so each word counts as one query.
    if are_many(corpus.sparkSession, query_phrases.totals["n_words"]):
        matches = bulk.longest_parts(
            bulk.in_shards(TextIndex(texts.distinct())), query_phrases
        )
    else:
        texts = split_into_words(texts)
        matches = _match_short_subphrases(phrases, texts).unionByName(
            _match_long_subphrases(phrases, texts)
        )
    best_matches = top_rows(matches, ["phrase_id"], [-col("n_terms"), "start_no"], 1)
    with_best_match = phrases.join(best_matches.hint("merge"), "phrase_id", "left")
    return with_best_match.where("n_terms IS DISTINCT FROM size(words)").selectExpr(
        "array_join(words, ' ') AS phrase",
        "n_queries",
        "array_join(slice(words, start_no, n_terms), ' ') AS found_phrase",
        "start_no",
        "coalesce(n_terms, 0) AS n_terms",
        "coalesce(df, 0) AS df",
    )


def _build_ordered_steps(index: Index, queries: Queries) -> DataFrame:
    exploded = queries.distinct.selectExpr(
        "query_key", "posexplode(clauses) AS (nth, c)"
    )
    clauses = exploded.selectExpr(
        "query_key",
        "nth + 1 AS clause_no",
        "c.negated",
        "c.terms",
        "get(c.terms, 0) AS term",
    )
    step = "struct(negated, if(negated, 0, df) AS rarity, clause_no, df AS first_term_df, terms)"
    return (
        lookup(clauses, index.terms_for(queries.term_filter), ["term"], "left")
        .fillna(0, ["df"])
        .groupBy("query_key")
        .agg(expr(f"sort_array(collect_list({step})) AS steps"))
    )


def _steps_reached_small_batch(index: Index, steps: DataFrame) -> DataFrame:
    # Flag later steps as negated so that only the first step selects candidate documents.
    flagged_step = "struct(i > 0 OR s.negated AS negated, s.terms, s.negated AS drops)"
    clauses = expr(f"transform(steps, (s, i) -> {flagged_step})")
    funnel_queries = Queries(steps.toDF("asked", "steps"), clauses)
    original_clauses = expr(
        "transform(clauses, c -> struct(c.drops AS negated, c.terms))"
    )
    step_counts = _collect_step_counts(
        Matcher(index, funnel_queries)
        .with_all_terms()
        .withColumn("clauses", original_clauses)
        .groupBy("query_key", count_leading_matched_clauses().alias("n_passed"))
        .count()
    )
    with_counts = funnel_queries.for_requests(step_counts, keep_unanswered=True)
    return with_counts.withColumnRenamed("asked", "query_key")


def _collect_step_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("query_key").agg(
        expr("collect_list(struct(n_passed, count)) reached")
    )


def _parts(rows: DataFrame, key: str, min_terms: int, max_terms: int) -> DataFrame:
    """Explode ``words`` into n-grams of ``min_terms`` to ``max_terms`` terms.

    Each n-gram is returned as ``part``, with its 1-based ``start_no``.
    """
    return (
        rows.selectExpr(key, "words", "posexplode_outer(words) AS (nth, word)")
        .selectExpr("*", f"explode(sequence({min_terms}, {max_terms})) AS n_terms")
        .where("nth + n_terms <= size(words)")
        .selectExpr("*", "concat_ws(' ', slice(words, nth + 1, n_terms)) AS part")
        .selectExpr(key, "nth + 1 AS start_no", "n_terms", "part")
    )


def _match_short_subphrases(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    phrase_ngrams = _parts(phrases, "phrase_id", 1, _SEED_TERMS - 1)
    distinct_ngrams = sized(phrase_ngrams.select("part").distinct())
    matches = lookup(
        _parts(texts, "doc_id", 1, _SEED_TERMS - 1),
        distinct_ngrams,
        ["part"],
        "left_semi",
    )
    doc_freqs = sized(matches.groupBy("part").agg(expr("count(DISTINCT doc_id) AS df")))
    return lookup(phrase_ngrams, doc_freqs, ["part"]).drop("part")


def _match_long_subphrases(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Find the longest subphrases shared by a phrase and a document from runs of seed n-grams.

    The phrase and its seed matches in a document are encoded as seed IDs and compared within one
    row. A shared run ending at a given seed is at most one longer than the previous best, so each
    seed needs one substring check. ``df`` is complete only for a phrase's longest matches overall.
    """
    seeds = checkpoint(
        _parts(phrases, "phrase_id", _SEED_TERMS, _SEED_TERMS).selectExpr(
            "*", "min(start_no) OVER (PARTITION BY phrase_id, part) AS seed_no"
        )
    )
    ordered_codes = (
        "sort_array(collect_list(struct(start_no, string(seed_no) AS code))).code"
    )
    encoded_phrases = sized(
        seeds.groupBy("phrase_id").agg(expr(f"{ordered_codes} AS codes"))
    )
    gap_marked_code = (
        "if(place.at = get(places, i - 1).at + 1, '', '| ') || place.seed_no"
    )
    encoded_docs = checkpoint(
        _seed_places(seeds, texts)
        .groupBy("phrase_id", "doc_id")
        .agg(expr("sort_array(collect_list(struct(at, seed_no))) AS places"))
        .selectExpr(
            "phrase_id",
            "doc_id",
            f"transform(places, (place, i) -> {gap_marked_code}) AS trail",
        )
        .withColumn("trail", expr("' ' || array_join(trail, ' ') || ' '"))
    )

    def contains_run_sql(start_no: str, n_seeds: str) -> str:
        run = f"array_join(slice(codes, {start_no}, {n_seeds}), ' ')"
        return f"contains(trail, ' ' || {run} || ' ')"

    next_length = f"best + int({contains_run_sql('last - best', 'best + 1')})"
    starts = f"filter(sequence(1, size(codes) - n_seeds + 1), no -> {contains_run_sql('no', 'n_seeds')})"
    return (
        lookup(encoded_docs, encoded_phrases, ["phrase_id"])
        .selectExpr(
            "*",
            f"aggregate(sequence(1, size(codes)), 0, (best, last) -> {next_length}) n_seeds",
        )
        .selectExpr(
            "*",
            f"explode({starts}) AS start_no",
            f"n_seeds + {_SEED_TERMS - 1} n_terms",
        )
        .groupBy("phrase_id", "start_no", "n_terms")
        .agg(expr("count(1) AS df"))
    )


def _seed_places(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Find seed matches, one row per phrase and document position even if a seed is repeated."""
    distinct_seeds = sized(
        seeds.where("start_no = seed_no").select("part", "phrase_id", "seed_no")
    )
    doc_ngrams = _parts(texts, "doc_id", _SEED_TERMS, _SEED_TERMS)
    return lookup(
        doc_ngrams.selectExpr("doc_id", "part", "start_no AS at"),
        distinct_seeds,
        ["part"],
    )
