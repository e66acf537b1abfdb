"""DuckDB reference SQL for the jobs in ``termweave.plans.indexing``."""

from termweave.plans.inputs_sql import (
    CHANGED_INDEX,
    DOCUMENTS,
    INDEX,
    LABEL,
    VERSIONS,
    natural_order,
    tokens,
)

CORPUS_INTAKE_REPORT = f"""
SELECT file_name,
       CASE WHEN NOT suffix(file_name, '.txt') THEN 'other_ending'
            WHEN file_name[1] IN ('.', '_') THEN 'hidden'
            WHEN n_tokens = 0 THEN 'blank'
            WHEN contains(file_name, ' ; ') OR contains(file_name, ': ') THEN 'unsafe_name'
            ELSE 'ok' END AS status,
       coalesce(strlen(content), 0) AS n_bytes, n_tokens
FROM (SELECT *, len({tokens("content")}) AS n_tokens FROM corpus_files)"""

TOKENIZE_CORPUS = f"WITH {DOCUMENTS} SELECT file_name, position, term FROM tokens"

BUILD_TABLE_POSTINGS = f"""
SELECT term, doc_id, list_sort(list(position)) AS positions, count(*) AS tf
FROM (SELECT doc_id, unnest(words) AS term, generate_subscripts(words, 1)::INT AS position
      FROM (SELECT doc_id, {tokens("lower(text)")} AS words FROM documents))
GROUP BY ALL"""

_DOCS = "list_sort(list(struct_pack(file_name, positions))) AS docs"

NESTED_POSITIONAL_INDEX = f"""
WITH {DOCUMENTS} SELECT term, count(*) AS df, {_DOCS} FROM postings GROUP BY term"""

POSTING_BLOCKS = f"""
WITH {DOCUMENTS}
SELECT term, block_no, {_DOCS}
FROM postings
JOIN (SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) // 4096 + 1 AS block_no
      FROM docs) USING (file_name)
GROUP BY ALL"""

DOCUMENT_CATALOG = f"""
WITH {DOCUMENTS}
SELECT file_name, {LABEL} AS label, row_number() OVER (ORDER BY {natural_order()}) AS place,
       count(*) OVER () AS n_documents
FROM docs"""

TERM_STATISTICS = f"""
WITH {INDEX}
SELECT term, row_number() OVER (ORDER BY term) AS place, df, sum(tf)::BIGINT AS n_tokens, idf
FROM weights GROUP BY term, df, idf"""

TF_IDF_WEIGHTS = (
    f"WITH {INDEX} SELECT term, file_name, tf, log_tf, tf_idf, weight FROM weights"
)

DOCUMENT_LENGTHS = f"""
WITH {INDEX}
SELECT file_name, sum(tf)::BIGINT AS n_tokens, count(*) AS n_terms, max(doc_length) AS doc_length
FROM weights GROUP BY file_name"""

_CELLS = ", ".join(
    f"coalesce(max(cell) FILTER (file_name = '{n}.txt'), 0) AS d{n}"
    for n in range(1, 11)
)

TERM_DOCUMENT_MATRIX = f"""
WITH {INDEX}
SELECT measure, term, {_CELLS}
FROM (SELECT term, file_name, unnest(['tf', 'log_tf', 'tf_idf', 'weight']) AS measure,
             unnest([tf, log_tf, tf_idf, weight]) AS cell FROM weights)
GROUP BY measure, term"""

DOCUMENT_KEYWORDS = f"""
WITH {INDEX}
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY round(weight, 9) DESC, term) AS rank,
       term, weight
FROM weights WHERE weight > 0 QUALIFY rank <= 10"""

BEST_DOCUMENTS_PER_TERM = f"""
WITH {INDEX}
SELECT term,
       row_number() OVER (
           PARTITION BY term ORDER BY round(weight, 9) DESC, {natural_order()}) AS rank,
       file_name, weight
FROM weights QUALIFY rank <= 20"""

COLLECTION_SUMMARY = f"""
WITH {DOCUMENTS},
    scoped AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS in_all,
               count(*) OVER (PARTITION BY term, feed) AS in_feed
        FROM tokens JOIN (SELECT file_name, coalesce(feed, '') AS feed FROM docs) USING (file_name))
SELECT grouping(feed) = 1 AS is_total, coalesce(feed, '') AS feed,
       count(DISTINCT file_name) AS n_documents, count(*) AS n_tokens,
       count(DISTINCT (term, file_name)) AS n_postings, count(DISTINCT term) AS n_terms,
       if(grouping(feed) = 1, count(*) FILTER (in_all = 1), count(*) FILTER (in_feed = 1)) AS n_once
FROM scoped GROUP BY ROLLUP (feed)"""

VOCABULARY_GROWTH = f"""
WITH {DOCUMENTS},
    dated AS (
        SELECT file_name, term,
               date_trunc('month', make_timestamp(epoch_us(modified_at)))::DATE AS month_start
        FROM tokens JOIN docs USING (file_name)),
    months AS (
        SELECT month_start, count(DISTINCT file_name) AS n_documents, count(*) AS n_tokens,
               count(DISTINCT term) FILTER (month_start = born) AS n_new_terms
        FROM dated
        JOIN (SELECT term, min(month_start) AS born FROM dated GROUP BY term) USING (term)
        GROUP BY month_start)
SELECT *, (sum(n_tokens) OVER (ORDER BY month_start))::BIGINT AS tokens_so_far,
       (sum(n_new_terms) OVER (ORDER BY month_start))::BIGINT AS terms_so_far
FROM months"""

VOCABULARY_CHANGES = f"""
SELECT term, coalesce(b.df, 0) AS df_before, coalesce(a.df, 0) AS df_after,
       b.idf AS idf_before, a.idf AS idf_after
FROM (WITH {INDEX} FROM vocabulary) b
FULL JOIN (WITH {CHANGED_INDEX} FROM vocabulary) a USING (term)
WHERE a.df IS DISTINCT FROM b.df"""

SAVE_AND_REOPEN_INDEX = f"""
WITH {INDEX} SELECT term, file_name, positions, df, idf, doc_length FROM weights"""

UPSERT_INDEX_CHANGES = f"""
WITH {CHANGED_INDEX} SELECT term, file_name, positions, df, weight FROM weights"""

INDEX_HISTORY = f"""
WITH {VERSIONS},
    held AS (
        SELECT * EXCLUDE (position), list_sort(list(position)) AS positions
        FROM (SELECT * EXCLUDE (words), unnest(words) AS term,
                     generate_subscripts(words, 1)::INT AS position FROM versions)
        GROUP BY ALL),
    runs AS (
        SELECT *, state - row_number() OVER (
                      PARTITION BY term, file_name, positions ORDER BY state) AS run
        FROM held)
SELECT term, file_name,
       row_number() OVER (PARTITION BY term, file_name ORDER BY min(state)) AS version_no,
       positions, first(valid_from ORDER BY state) AS valid_from,
       last(valid_to ORDER BY state) AS valid_to
FROM runs GROUP BY term, file_name, positions, run"""
