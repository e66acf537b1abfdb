"""DuckDB reference SQL for the jobs in ``termweave.plans.log_analysis``."""

from termweave.plans.inputs_sql import LOG_SEARCH, VERSIONS, spaced

PARSE_QUERIES = f"""
WITH {LOG_SEARCH}
SELECT query_id, clause_no, negated, terms FROM logged JOIN clauses USING (query)"""

QUERY_VECTORS = f"""
WITH {LOG_SEARCH}
SELECT query_id, term, tf, log_tf, idf, tf_idf, query_length, weight
FROM logged JOIN vectors USING (query)"""

SEARCH_QUERY_LOG = f"""
WITH {LOG_SEARCH}
SELECT query_id, rank, file_name, score FROM logged JOIN ranked USING (query) WHERE rank <= 10"""

QUERY_OUTCOMES = f"""
WITH {LOG_SEARCH},
    together AS (
        SELECT query
        FROM (SELECT query, term, count(*) OVER (PARTITION BY query) AS n_terms FROM vectors)
        JOIN postings USING (term) GROUP BY query, file_name, n_terms HAVING count(*) = n_terms)
SELECT query_id,
       CASE WHEN query NOT IN (SELECT query FROM clauses WHERE NOT negated) THEN 'only_negated'
            WHEN query IN (SELECT query FROM clauses WHERE NOT negated AND len(terms) = 0)
            THEN 'empty_phrase'
            WHEN query IN (SELECT query FROM vectors ANTI JOIN vocabulary USING (term))
            THEN 'unknown_term'
            WHEN query NOT IN (SELECT query FROM together) THEN 'never_together'
            WHEN query NOT IN (SELECT query FROM conjunctions) THEN 'not_adjacent'
            WHEN found IS NULL THEN 'all_excluded'
            ELSE 'answered' END AS outcome,
       coalesce(found, 0) AS n_matches
FROM logged LEFT JOIN (SELECT query, count(*) AS found FROM matches GROUP BY query) USING (query)"""

REPLAY_SEARCH_SESSIONS = f"""
WITH {LOG_SEARCH},
    turns AS (
        SELECT *, row_number() OVER typing AS turn
        FROM (SELECT DISTINCT * FROM query_log)
        WINDOW typing AS (PARTITION BY session_id ORDER BY typed_at, query_id)
        QUALIFY count(*) FILTER (lower(query) = 'exit') OVER typing = 0),
    answers AS (
        SELECT query, count(*) AS found, arg_min(file_name, rank) AS best_file,
               arg_min(score, rank) AS best_score
        FROM ranked GROUP BY query)
SELECT query_id, session_id, turn, coalesce(found, 0) AS n_matches, best_file, best_score
FROM turns LEFT JOIN answers USING (query)"""

QUERY_REFORMULATIONS = f"""
WITH {LOG_SEARCH}
SELECT failed_query, next_query, count(*) AS n_times, count(DISTINCT session_id) AS n_sessions
FROM (SELECT session_id, query AS failed_query,
             lead(query) OVER (PARTITION BY session_id ORDER BY typed_at, query_id) AS next_query
      FROM logged)
WHERE failed_query NOT IN (SELECT query FROM matches) AND next_query IN (SELECT query FROM matches)
GROUP BY ALL"""

DOCUMENT_EXPOSURE = f"""
WITH {LOG_SEARCH}
SELECT file_name, count(rank) AS n_shown, count(*) FILTER (rank = 1) AS n_first,
       min(rank) AS best_rank
FROM docs
LEFT JOIN (SELECT file_name, rank FROM logged JOIN ranked USING (query) WHERE rank <= 10)
    USING (file_name)
GROUP BY file_name"""

CLAUSE_FUNNEL = f"""
WITH {LOG_SEARCH},
    steps AS (
        SELECT query, clause_no, negated, coalesce(df, 0) AS first_term_df,
               (row_number() OVER (PARTITION BY query ORDER BY
                    negated, if(negated, 0, first_term_df), clause_no))::INT AS step_no
        FROM clauses LEFT JOIN vocabulary ON term = terms[1]),
    starters AS (
        SELECT query, file_name FROM steps JOIN hits USING (query, clause_no, negated)
        WHERE step_no = 1 AND NOT negated),
    survivals AS (
        SELECT query, step_no, bool_and(steps.negated = (hits.negated IS NULL))
                   OVER (PARTITION BY query, file_name ORDER BY step_no) AS remains
        FROM starters JOIN steps USING (query) LEFT JOIN hits USING (query, clause_no, file_name))
SELECT query_id, clause_no, negated, first_term_df, step_no, coalesce(n, 0) AS n_remaining
FROM logged JOIN steps USING (query)
LEFT JOIN (SELECT query, step_no, count(*) AS n FROM survivals WHERE remains GROUP BY ALL)
    USING (query, step_no)"""

RELAX_FAILED_PHRASES = f"""
WITH {LOG_SEARCH},
    phrases AS (
        SELECT terms, count(DISTINCT query_id) AS n_queries, row_number() OVER (ORDER BY terms) id
        FROM logged JOIN clauses USING (query) WHERE NOT negated AND len(terms) > 1 GROUP BY terms),
    runs AS (
        SELECT id, file_name, min(nth)::INT AS start_no, count(*)::INT AS width
        FROM (SELECT id, file_name, nth, position - nth AS shift, nth - row_number() OVER (
                         PARTITION BY id, file_name, position - nth ORDER BY nth) AS run
              FROM (SELECT id, unnest(terms) term, generate_subscripts(terms, 1) nth FROM phrases)
              JOIN tokens USING (term))
        GROUP BY id, file_name, shift, run),
    best AS (
        SELECT id, start_no, width, count(DISTINCT file_name) AS n FROM runs
        GROUP BY id, start_no, width
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY width DESC, start_no) = 1)
SELECT array_to_string(terms, ' ') AS phrase, n_queries,
       array_to_string(terms[start_no : start_no + width - 1], ' ') AS found_phrase,
       start_no, coalesce(width, 0) AS n_terms, coalesce(n, 0) AS df
FROM phrases LEFT JOIN best USING (id) WHERE n_terms < len(terms)"""

SEARCH_AS_OF = f"""
WITH {LOG_SEARCH}, {VERSIONS},
    matching AS (
        SELECT query, file_name, valid_from, valid_to
        FROM (SELECT *, {spaced("terms")} AS phrase,
                     count(*) FILTER (NOT negated) OVER (PARTITION BY query) AS n_positive
              FROM clauses)
        JOIN (SELECT *, {spaced("words")} AS body FROM versions)
            ON len(terms) > 0 AND contains(body, phrase)
        GROUP BY query, file_name, valid_from, valid_to, n_positive
        HAVING NOT bool_or(negated) AND count(*) = n_positive),
    live AS (
        SELECT query_id, file_name, true AS is_live FROM logged JOIN matching USING (query)
        WHERE coalesce(valid_from <= typed_at, true) AND coalesce(typed_at < valid_to, true)),
    old AS (SELECT query_id, file_name, true AS is_old FROM logged JOIN matches USING (query))
SELECT query_id, count(is_live) AS n_matches, count(is_live) FILTER (is_old IS NULL) AS n_missed,
       count(is_old) FILTER (is_live IS NULL) AS n_stale
FROM logged LEFT JOIN (FROM live FULL JOIN old USING (query_id, file_name)) USING (query_id)
GROUP BY query_id"""

TRENDING_PHRASES = f"""
WITH {LOG_SEARCH},
    dated AS (SELECT *, make_timestamp(epoch_us(typed_at))::DATE AS day FROM logged),
    days AS (SELECT day, count(DISTINCT session_id) AS n FROM dated GROUP BY day),
    asked AS (
        SELECT day, terms, count(DISTINCT session_id) AS n_sessions
        FROM dated JOIN clauses USING (query) WHERE NOT negated AND len(terms) > 0 GROUP BY ALL),
    compared AS (
        SELECT *, array_to_string(terms, ' ') AS phrase,
               (SELECT coalesce(sum(b.n_sessions), 0) FROM asked b
                WHERE b.terms = a.terms AND a.day - b.day BETWEEN 1 AND 7) AS n_before,
               (SELECT sum(b.n) FROM days b WHERE a.day - b.day BETWEEN 1 AND 7) AS all_before
        FROM asked a JOIN days USING (day) WHERE n_sessions >= 2),
    surges AS (
        SELECT *, n * (n_before + 1) / (all_before + 1) AS expected,
               (n_sessions - expected) / sqrt(expected) AS surge
        FROM compared)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(surge, 9) DESC, phrase) AS rank,
       phrase, n_sessions, expected, surge,
       (SELECT count(*) FROM phrase_hits h WHERE h.terms = surges.terms) AS df
FROM surges WHERE round(surge, 9) > 0 QUALIFY rank <= 10"""
