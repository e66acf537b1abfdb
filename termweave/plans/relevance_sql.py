"""DuckDB SQL for the jobs in ``termweave.plans.relevance``."""

from itertools import product

from termweave.plans.inputs_sql import RANK_ORDER, SAVED_SEARCH
from termweave.plans.searching_sql import (
    SEARCH_AFTER_CHANGES,
    SEARCH_SAVED_QUERIES,
    bm25_ranked,
)

GRADES = """
    grades AS (
        SELECT saved_id, query, held_out, file_name, greatest(max(grade), 0) AS grade
        FROM judgments SEMI JOIN docs USING (file_name) JOIN saved_queries USING (saved_id)
        WHERE grade IS NOT NULL GROUP BY ALL),
    ideals AS (
        SELECT saved_id, held_out, count(*) AS n_relevant,
               sum(grade / log2(place + 1)) FILTER (place <= 10) AS ideal
        FROM (SELECT *, row_number() OVER (PARTITION BY saved_id ORDER BY grade DESC) AS place
              FROM grades WHERE grade > 0)
        GROUP BY ALL)"""

EVALUATE_RANKING = f"""
WITH {SAVED_SEARCH}, {GRADES},
    found AS (
        SELECT saved_id, rank, grade, row_number() OVER (PARTITION BY saved_id ORDER BY rank) AS nth
        FROM ranked JOIN grades USING (query, file_name) WHERE grade > 0)
SELECT saved_id, n_relevant, count(*) FILTER (rank <= 10) / 10 AS precision_10,
       count(rank) / n_relevant AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank,
       coalesce(sum(nth / rank), 0) / n_relevant AS average_precision,
       coalesce(sum(grade / log2(rank + 1)) FILTER (rank <= 10), 0) / ideal AS ndcg_10
FROM ideals LEFT JOIN found USING (saved_id) GROUP BY saved_id, n_relevant, ideal"""

RANKING_CHANGES = f"""
SELECT saved_id, file_name, b.rank AS rank_before, b.score AS score_before,
       a.rank AS rank_after, a.score AS score_after
FROM ({SEARCH_SAVED_QUERIES}) b FULL JOIN ({SEARCH_AFTER_CHANGES}) a USING (saved_id, file_name)
WHERE b.rank <= 10 OR a.rank <= 10"""

_SETTINGS = ", ".join(
    f"struct_pack(k1 := {k1}::DOUBLE, b := {b}::DOUBLE)"
    for k1, b in product((0.6, 1.2, 2.0), (0.25, 0.5, 0.75, 1.0))
)

TUNE_BM25 = f"""
WITH {SAVED_SEARCH}, {GRADES}, {bm25_ranked(f"[{_SETTINGS}]")},
    gains AS (
        SELECT k1, b, held_out, grade / log2(rank + 1) / ideal AS gain
        FROM bm25 JOIN grades USING (query, file_name) JOIN ideals USING (saved_id, held_out)
        WHERE rank <= 10),
    means AS (
        SELECT (row_number() OVER (ORDER BY k1, b))::INT AS setting_no, k1, b,
               coalesce(sum(gain) FILTER (NOT held_out), 0)
                   / (SELECT nullif(count(*), 0) FROM ideals WHERE NOT held_out) AS train_ndcg,
               coalesce(sum(gain) FILTER (held_out), 0)
                   / (SELECT nullif(count(*), 0) FROM ideals WHERE held_out) AS held_out_ndcg
        FROM (SELECT unnest([{_SETTINGS}], recursive := true)) LEFT JOIN gains USING (k1, b)
        GROUP BY k1, b)
SELECT *, row_number() OVER (ORDER BY round(train_ndcg, 9) DESC, setting_no) = 1 AS chosen
FROM means"""

RELEVANCE_FEEDBACK_TERMS = f"""
WITH {SAVED_SEARCH}, {GRADES},
    parts AS (
        SELECT saved_id, term, weight * if(grade > 0, 0.75, -0.15) / n_alike AS part
        FROM (SELECT *, count(*) OVER (PARTITION BY saved_id, grade > 0) AS n_alike FROM grades)
        JOIN weights USING (file_name)
        UNION ALL
        SELECT saved_id, term, weight FROM saved_queries JOIN vectors USING (query))
SELECT saved_id,
       row_number() OVER (PARTITION BY saved_id ORDER BY round(weight, 9) DESC, term) AS rank,
       term, weight
FROM (SELECT saved_id, term, sum(part) AS weight FROM parts SEMI JOIN ideals USING (saved_id)
      GROUP BY ALL)
WHERE round(weight, 9) > 0 QUALIFY rank <= 20"""


def _feedback_pass(n: int) -> str:
    """Build the CTEs for feedback iteration ``n``; ``best_<n>`` holds each query's new top 10."""
    return f"""
    widened_{n} AS MATERIALIZED (
        SELECT query, term, sum(part) AS asked
        FROM (SELECT query, term, 0.75 * weight / n_best AS part
              FROM (SELECT *, count(*) OVER (PARTITION BY query) AS n_best FROM best_{n - 1})
              JOIN weights USING (file_name)
              UNION ALL
              SELECT query, term, weight FROM vectors SEMI JOIN best_{n - 1} USING (query))
        GROUP BY query, term HAVING asked > 0
        QUALIFY row_number() OVER (PARTITION BY query ORDER BY round(asked, 9) DESC, term) <= 20),
    best_{n} AS (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY {RANK_ORDER}) AS rank
        FROM (SELECT query, file_name, sum(asked * weight / size) AS score
              FROM (SELECT *, sqrt(sum(asked * asked) OVER (PARTITION BY query)) AS size
                    FROM widened_{n})
              JOIN weights USING (term) GROUP BY ALL HAVING score > 0)
        QUALIFY rank <= 10)"""


BLIND_FEEDBACK_SEARCH = f"""
WITH {SAVED_SEARCH}, best_0 AS (FROM ranked WHERE rank <= 10),
    {_feedback_pass(1)}, {_feedback_pass(2)}, {_feedback_pass(3)}
SELECT saved_id, rank, file_name, score FROM best_3 JOIN saved_queries USING (query)"""

JUDGMENT_POOL = f"""
SELECT saved_id, rank, file_name, score
FROM ({SEARCH_SAVED_QUERIES})
ANTI JOIN (FROM judgments WHERE grade IS NOT NULL) USING (saved_id, file_name)
WHERE rank <= 10"""
