"""DuckDB SQL for the jobs in ``termweave.plans.searching``."""

from termweave.plans.inputs_sql import (
    RANK_ORDER,
    CHANGED_INDEX,
    HITS_IN_POSTINGS,
    HITS_IN_TEXTS,
    LABEL,
    SAVED_SEARCH,
    SCORES,
    VECTORS,
    WEIGHTS,
    clauses_cte,
    document_ctes,
    natural_order,
    search_ctes,
    terms,
    tokens,
)

_TEXTS = document_ctes(
    "(SELECT doc_id AS file_name, text AS content FROM documents)", "true"
)
_RANK_BY_ID = (
    "row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, file_name)"
)
_EXAMPLE_QUERY = "(SELECT $$'of the' AND 'in' AND NOT 'the the'$$ AS query)"
_SAVED_SEARCH_BY_POSITION = search_ctes("saved_queries", hits=HITS_IN_POSTINGS)

SEARCH_DOCUMENTS = f"""
WITH {_TEXTS}, {WEIGHTS}, {clauses_cte(_EXAMPLE_QUERY)}, {VECTORS}, {HITS_IN_TEXTS}, {SCORES}
SELECT file_name AS doc_id, score, {_RANK_BY_ID} AS rank FROM scores"""

SEARCH_LONG_PASSAGES = f"""
WITH {_TEXTS}, {WEIGHTS},
    clauses AS (
        SELECT item_id AS query, 1 AS clause_no, false AS negated, {terms("text")} AS terms
        FROM benchmark),
    {VECTORS}, {HITS_IN_TEXTS}, {SCORES}
SELECT query AS item_id, file_name AS doc_id, score, {_RANK_BY_ID} AS rank FROM scores"""

MATCH_ALL_TERMS = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, clause_no, file_name
FROM saved_queries JOIN clauses USING (query) JOIN docs ON list_has_all(words, terms)
WHERE len(terms) > 0"""

MATCH_PHRASES = f"""
WITH {_SAVED_SEARCH_BY_POSITION}
SELECT saved_id, clause_no, file_name, count(*) AS n_occurrences, min(start)::INT AS first_position
FROM occurrences JOIN saved_queries USING (query) GROUP BY ALL"""

MATCH_BOOLEAN = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, file_name, excluded FROM conjunctions JOIN saved_queries USING (query)"""

PROXIMITY_SEARCH = f"""
WITH {SAVED_SEARCH},
    places AS (
        SELECT query, n_words, file_name, term, position
        FROM (SELECT query, term, count(*) OVER (PARTITION BY query) AS n_words FROM vectors)
        JOIN tokens USING (term) WHERE n_words > 1),
    next_places AS (
        SELECT query, n_words, file_name, a.position AS first_position, b.term,
               min(b.position) AS position
        FROM places a JOIN places b USING (query, n_words, file_name)
        WHERE b.position BETWEEN a.position AND a.position + 14 GROUP BY ALL),
    stretches AS (
        SELECT query, file_name, first_position, max(position) - first_position + 1 AS span
        FROM next_places GROUP BY query, file_name, first_position, n_words
        HAVING count(*) = n_words)
SELECT saved_id, file_name, span, first_position
FROM stretches ANTI JOIN (FROM hits WHERE negated) USING (query, file_name)
JOIN saved_queries USING (query)
QUALIFY row_number() OVER (PARTITION BY saved_id, file_name ORDER BY span, first_position) = 1"""

_SAVED_RANKING = """
SELECT saved_id, file_name, score, rank FROM ranked JOIN saved_queries USING (query)"""

SEARCH_SAVED_QUERIES = f"WITH {SAVED_SEARCH} {_SAVED_RANKING}"

SEARCH_AFTER_CHANGES = (
    f"WITH {search_ctes('saved_queries', CHANGED_INDEX)} {_SAVED_RANKING}"
)

WRITE_NUMBERED_RUNS = f"""
SELECT 0 AS run_no, * FROM ({SEARCH_SAVED_QUERIES})
UNION ALL
SELECT 1, * FROM ({SEARCH_AFTER_CHANGES})"""


def bm25_ranked(param_grid: str) -> str:
    """Build the ``bm25`` CTE, which ranks matches for each ``(k1, b)`` struct in a SQL list."""
    return f"""
    bm25 AS (
        SELECT *, row_number() OVER (PARTITION BY k1, b, query ORDER BY {RANK_ORDER}) AS rank
        FROM (SELECT k1, b, query, file_name,
                     sum(rarity * tf * (k1 + 1) / (tf + k1 * (1 - b + b * size))) AS score
              FROM (SELECT query, file_name, d.tf,
                           q.tf * ln(1 + ((SELECT count(*) FROM docs) - df + 0.5) / (df + 0.5))
                               AS rarity,
                           n_tokens / (SELECT avg(len(words)) FROM docs) AS size,
                           unnest({param_grid}, recursive := true)
                    FROM matches JOIN vectors q USING (query) JOIN weights d USING (term, file_name)
                    JOIN (SELECT file_name, len(words) AS n_tokens FROM docs) USING (file_name))
              GROUP BY ALL))"""


BM25_SEARCH = f"""
WITH {SAVED_SEARCH}, {bm25_ranked("[struct_pack(k1 := 1.2, b := 0.75)]")}
SELECT saved_id, file_name, score, rank FROM bm25 JOIN saved_queries USING (query)"""

ANY_TERM_SCORES = """
    any_term_scores AS (
        SELECT query, file_name, sum(q.weight * d.weight) AS score
        FROM vectors q JOIN weights d USING (term) GROUP BY ALL HAVING score > 0)"""

ANY_TERM_SEARCH = f"""
WITH {SAVED_SEARCH}, {ANY_TERM_SCORES}
SELECT saved_id, row_number() OVER (PARTITION BY saved_id ORDER BY {RANK_ORDER}) AS rank,
       file_name, score
FROM any_term_scores JOIN saved_queries USING (query) QUALIFY rank <= 10"""

SEARCH_PER_FEED = f"""
WITH {SAVED_SEARCH},
    feeds AS (
        SELECT file_name, coalesce(feed, '') AS feed,
               count(*) OVER (PARTITION BY coalesce(feed, '')) AS n_documents FROM docs),
    feed_weights AS (
        SELECT *, sqrt(sum(pow(log_tf * idf, 2)) OVER (PARTITION BY file_name)) AS doc_length
        FROM (SELECT feed, file_name, term, 1 + log10(tf) AS log_tf,
                     log10(n_documents / count(*) OVER (PARTITION BY feed, term)) AS idf
              FROM postings JOIN feeds USING (file_name))),
    feed_scores AS (
        SELECT feed, query, file_name,
               coalesce(sum(q.log_tf * d.log_tf * d.idf * d.idf) / nullif(
                   sqrt(sum(pow(q.log_tf * d.idf, 2))) * max(doc_length), 0), 0) AS score
        FROM matches JOIN vectors q USING (query) JOIN feed_weights d USING (term, file_name)
        GROUP BY ALL)
SELECT feed, saved_id,
       row_number() OVER (PARTITION BY feed, saved_id ORDER BY {RANK_ORDER}) AS rank,
       file_name, score
FROM feed_scores JOIN saved_queries USING (query) QUALIFY rank <= 10"""

SEARCH_FACETS = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, coalesce(feed, '') AS feed, count(*) AS n_matches,
       count(*) / sum(count(*)) OVER (PARTITION BY saved_id) AS share,
       arg_min(file_name, rank) AS best_file, arg_min(score, rank) AS best_score
FROM ranked JOIN saved_queries USING (query) JOIN docs USING (file_name) GROUP BY 1, 2"""

EXPLAIN_SCORES = f"""
WITH {SAVED_SEARCH},
    numbered AS (
        SELECT saved_id, query, file_name, score AS total,
               row_number() OVER (PARTITION BY saved_id ORDER BY {natural_order()})
                   AS column_no
        FROM scores JOIN saved_queries USING (query))
SELECT saved_id, file_name, term, column_no, q.tf AS query_tf, q.log_tf, q.idf, q.tf_idf,
       q.weight AS query_weight, q.weight * d.weight AS product
FROM numbered JOIN vectors q USING (query) JOIN weights d USING (term, file_name)
UNION ALL
SELECT saved_id, file_name, '', column_no, NULL, NULL, NULL, NULL, NULL, total FROM numbered"""

RANKED_LABEL_LISTS = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, count(rank) AS n_matches,
       coalesce(string_agg({LABEL}, ',' ORDER BY rank), '') AS returned_docs
FROM saved_queries LEFT JOIN ranked USING (query) GROUP BY saved_id"""

RANKED_LABEL_PAGES = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, (rank - 1) // 100 + 1 AS page_no, count(*) AS n_labels,
       string_agg({LABEL}, ',' ORDER BY rank) AS labels
FROM saved_queries JOIN ranked USING (query) GROUP BY ALL"""

RESULT_SNIPPETS = f"""
WITH {_SAVED_SEARCH_BY_POSITION},
    first_hits AS (
        SELECT query, rank, file_name, start::INT AS position, width
        FROM ranked JOIN occurrences USING (query, file_name) WHERE rank <= 10 AND NOT negated
        QUALIFY row_number() OVER (PARTITION BY query, file_name ORDER BY start, width DESC) = 1)
SELECT saved_id, rank, file_name, position,
       coalesce(array_to_string(spelled[greatest(position - 5, 1):position - 1], ' '), '')
           AS lead_in,
       array_to_string(spelled[position:position + width - 1], ' ') AS hit,
       coalesce(array_to_string(spelled[position + width:position + width + 4], ' '), '')
           AS lead_out
FROM first_hits JOIN saved_queries USING (query)
JOIN (SELECT file_name, {tokens("content")} AS spelled FROM docs) USING (file_name)"""

SEARCH_STORED_INDEX = f"""
WITH {SAVED_SEARCH}
SELECT saved_id, coalesce(rank, 0) AS rank, file_name, score, query_length
FROM saved_queries
LEFT JOIN (FROM ranked JOIN (SELECT DISTINCT query, query_length FROM vectors) USING (query))
    USING (query)"""

NARROWING_TERMS = f"""
WITH {SAVED_SEARCH},
    counted AS (
        SELECT query, term, n_matches, count(*) AS n_with, (SELECT count(*) FROM docs) AS n
        FROM (SELECT *, count(*) OVER (PARTITION BY query) AS n_matches FROM matches)
        JOIN postings USING (file_name) GROUP BY query, term, n_matches),
    associated AS (
        SELECT *, (n * n_with - n_matches * df)
                  / sqrt(n_matches::DOUBLE * (n - n_matches) * df * (n - df)) AS association
        FROM counted JOIN vocabulary USING (term)
        WHERE n_with >= 2 AND n_with < n_matches AND n * n_with > n_matches * df)
SELECT saved_id,
       row_number() OVER (PARTITION BY saved_id ORDER BY round(association, 9) DESC, term) AS rank,
       term, n_matches, n_with, df, association
FROM associated JOIN saved_queries USING (query) QUALIFY rank <= 10"""
