"""DuckDB SQL for the final results of the jobs in ``termweave.plans.streams``."""

from termweave.plans.inputs_sql import (
    CHANGED_INDEX,
    HITS_IN_TEXTS,
    INDEX,
    IS_DOCUMENT,
    LOG_SEARCH,
    SCORES,
    VECTORS,
    WEIGHTS,
    clauses_cte,
    document_ctes,
)
from termweave.plans.log_analysis_sql import SEARCH_QUERY_LOG

STREAM_SEARCH = SEARCH_QUERY_LOG

STREAM_SEARCH_VISITS = f"""
WITH {LOG_SEARCH},
    paused AS (
        SELECT *, epoch_us(typed_at) - lag(epoch_us(typed_at)) OVER (
                   PARTITION BY user_id ORDER BY typed_at) > 1800e6 AS after_pause
        FROM logged WHERE user_id IS NOT NULL)
SELECT user_id, min(typed_at) AS started_at, max(typed_at) AS ended_at, count(*) AS n_queries,
       count(*) FILTER (query NOT IN (SELECT query FROM matches)) AS n_unanswered
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY typed_at) AS visit
      FROM paused)
GROUP BY user_id, visit"""

STREAM_HOURLY_QUERY_TERMS = f"""
WITH {LOG_SEARCH}
SELECT to_timestamp(floor(epoch(typed_at) / 3600) * 3600) AS hour_start, term, count(*) AS n_queries
FROM logged JOIN (SELECT DISTINCT query, unnest(terms) AS term FROM clauses WHERE NOT negated)
    USING (query)
GROUP BY ALL"""

STREAM_INDEX_CHANGES = (
    f"WITH {CHANGED_INDEX} SELECT term, file_name, positions FROM postings"
)

STREAM_TERM_STATISTICS = f"""
WITH {INDEX}
SELECT term, df, sum(tf)::BIGINT AS n_tokens, idf, min(modified_at) AS first_seen
FROM weights JOIN docs USING (file_name) GROUP BY ALL"""

_PUTS = f"""(
    SELECT DISTINCT change_id AS file_name, content
    FROM (FROM file_changes WHERE action = 'put' AND {IS_DOCUMENT}))"""

STREAM_SAVED_QUERY_ALERTS = f"""
WITH {document_ctes(_PUTS, "true")}, {WEIGHTS}, {clauses_cte("saved_queries")}, {VECTORS},
    {HITS_IN_TEXTS}, {SCORES}
SELECT DISTINCT change_id, saved_id, c.file_name, changed_at
FROM matches m JOIN saved_queries USING (query) JOIN file_changes c ON m.file_name = c.change_id"""
