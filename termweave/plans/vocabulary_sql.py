"""DuckDB SQL for the jobs in ``termweave.plans.vocabulary``."""

from termweave.plans.inputs_sql import (
    DOCUMENTS,
    HITS_IN_TEXTS,
    INDEX,
    LOG_SEARCH,
    SCORES,
    VECTORS,
    tokens,
    trimmed,
)
from termweave.plans.log_analysis_sql import PARSE_QUERIES

LOOKUP_TERMS = f"""
WITH {DOCUMENTS}
SELECT watch_id, file_name, term, positions
FROM watch_terms JOIN postings ON term = lower({trimmed("word")})"""

LOOKUP_LOGGED_TERMS = f"""
WITH {LOG_SEARCH}
SELECT term, file_name, positions FROM postings WHERE term IN (SELECT unnest(terms) FROM clauses)"""

WILDCARD_LOOKUP = rf"""
WITH {INDEX},
    patterns AS (
        SELECT watch_id, replace(
                   regexp_replace(lower({trimmed("word")}), '[%_!]', '!\0', 'g'),
                   '*', '%') AS pattern
        FROM watch_terms)
SELECT watch_id, term, df FROM patterns JOIN vocabulary ON term LIKE pattern ESCAPE '!'"""

SPELLING_SUGGESTIONS = f"""
WITH {LOG_SEARCH},
    unknown AS (
        SELECT term, count(*) AS n_queries
        FROM logged JOIN vectors USING (query) ANTI JOIN vocabulary USING (term) GROUP BY term),
    typed AS (
        SELECT term, i, left(term, i - 1) || substr(term, i + 1) AS shortened,
               left(term, i - 1) || substr(term, i + 1, 1) || substr(term, i, 1)
                   || substr(term, i + 2) AS swapped
        FROM (SELECT term, unnest(generate_series(1, length(term))) AS i FROM unknown)),
    known AS (
        SELECT term AS word, df, i, left(term, i - 1) || substr(term, i + 1) AS shortened
        FROM (SELECT *, unnest(generate_series(1, length(term))) AS i FROM vocabulary)),
    offers AS (
        SELECT term, word, df FROM typed JOIN known USING (i, shortened)
        UNION SELECT term, word, df FROM typed JOIN known ON typed.shortened = word
        UNION SELECT term, word, df FROM typed JOIN known ON swapped = word
        UNION SELECT term, word, df FROM unknown JOIN known ON term = shortened)
SELECT term, n_queries, word AS suggestion, df AS suggestion_df
FROM unknown LEFT JOIN offers USING (term)
QUALIFY row_number() OVER (PARTITION BY term ORDER BY df DESC, word) = 1"""

PREFIX_COMPLETIONS = f"""
WITH {INDEX}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term) AS rank, term, df
FROM (SELECT DISTINCT term, df, left(term, unnest([1, 2, 3, 4, 5])) AS prefix FROM vocabulary)
QUALIFY rank <= 5"""

PAIRS = """
    pairs AS (
        SELECT a.file_name, a.term AS first_term, b.term AS second_term
        FROM tokens a JOIN tokens b ON a.file_name = b.file_name AND b.position = a.position + 1)"""

TWO_WORD_PHRASES = f"""
WITH {DOCUMENTS}, {PAIRS}
SELECT *, n_occurrences * sum(n_occurrences) OVER ()
          / sum(n_occurrences) OVER (PARTITION BY first_term)
          / sum(n_occurrences) OVER (PARTITION BY second_term) AS lift
FROM (SELECT first_term, second_term, count(DISTINCT file_name) AS df, count(*) AS n_occurrences
      FROM pairs GROUP BY ALL)
QUALIFY df >= 3"""

FREQUENT_PHRASES = f"""
WITH RECURSIVE {DOCUMENTS},
    grown AS (
        SELECT file_name, position, term AS phrase, 1 AS n_terms FROM tokens
        UNION ALL
        SELECT t.file_name, t.position, phrase || ' ' || term, n_terms + 1
        FROM grown g JOIN tokens t ON t.file_name = g.file_name AND t.position = g.position + 1
        QUALIFY count(DISTINCT t.file_name) OVER (PARTITION BY phrase, term)
                >= (SELECT greatest(5, count(*) / 100) FROM docs))
SELECT phrase, n_terms, count(DISTINCT file_name) AS df FROM grown WHERE n_terms > 1 GROUP BY ALL"""

KEYWORD_IN_CONTEXT = f"""
WITH {DOCUMENTS},
    spelled AS (
        SELECT file_name, unnest(parts) AS hit, generate_subscripts(parts, 1)::INT AS position
        FROM (SELECT file_name, {tokens("content")} AS parts FROM docs)),
    shown AS (
        SELECT file_name, position,
               coalesce(string_agg(hit, ' ') OVER (
                   reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS lead_in,
               hit,
               coalesce(string_agg(hit, ' ') OVER (
                   reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS lead_out
        FROM spelled WINDOW reading AS (PARTITION BY file_name ORDER BY position))
SELECT watch_id, shown.* FROM watch_terms JOIN shown ON lower(hit) = lower({trimmed("word")})"""

CORRECTED_QUERIES = f"""
WITH {INDEX},
    typed_clauses AS ({PARSE_QUERIES}),
    mended AS (
        SELECT query_id, clause_no, list(coalesce(suggestion, term) ORDER BY nth) AS better
        FROM (SELECT *, unnest(terms) AS term, generate_subscripts(terms, 1) AS nth
              FROM typed_clauses WHERE NOT negated)
        LEFT JOIN ({SPELLING_SUGGESTIONS}) USING (term)
        GROUP BY ALL HAVING count(suggestion) > 0),
    clauses AS (
        SELECT query_id AS query, clause_no, negated, coalesce(better, terms) AS terms
        FROM typed_clauses LEFT JOIN mended USING (query_id, clause_no)
        WHERE query_id IN (SELECT query_id FROM mended)),
    {VECTORS}, {HITS_IN_TEXTS}, {SCORES}
SELECT query AS query_id,
       string_agg(if(negated, 'NOT ', '') || CASE
                      WHEN phrase = '' THEN chr(39) || chr(39)
                      WHEN trim(phrase, chr(39) || '"') = phrase THEN phrase
                      ELSE concat_ws(' ', chr(39), phrase, chr(39)) END,
                  ' AND ' ORDER BY clause_no) AS corrected_query,
       (SELECT count(*) FROM matches WHERE matches.query = clauses.query) AS n_matches
FROM (SELECT *, coalesce(array_to_string(terms, ' '), '') AS phrase FROM clauses) AS clauses
GROUP BY query"""
