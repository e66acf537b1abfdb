"""DuckDB reference SQL for the jobs in ``termweave.plans.index_texts``."""

from termweave.plans.inputs_sql import (
    CHANGED_FILES,
    DOCUMENTS,
    HITS_IN_POSTINGS,
    IS_DOCUMENT,
    LABEL,
    WEIGHTS,
    document_ctes,
    search_ctes,
    trimmed,
)

_INDEX_TEXT = """
SELECT row_number() OVER (ORDER BY term) AS line_no,
       '<' || term || ' : ' || string_agg(
           file_name || ': ' || array_to_string(list_sort(positions), ', '),
           ' ; ' ORDER BY file_name) || '>' AS line
FROM postings GROUP BY term"""


def _load_index_ctes(lines: str) -> str:
    """Build the ``judged_lines``, ``entries`` and ``postings`` CTEs from an index-line relation."""
    return f"""
    cut_lines AS (
        SELECT *, strpos(inside, ' : ') AS cut, left(inside, greatest(cut - 1, 0)) AS term,
               CASE WHEN NOT (prefix(bare, '<') AND suffix(bare, '>')) THEN 'no_brackets'
                    WHEN cut = 0 THEN 'no_separator' END AS defect
        FROM (SELECT *, {trimmed("line")} AS bare, bare[2:-2] AS inside FROM {lines})),
    judged_lines AS (
        SELECT *, coalesce(defect, if(
                   line_no < max(line_no) OVER (PARTITION BY file_no, term, defect),
                   'replaced', NULL)) AS reason
        FROM cut_lines),
    entries AS (
        SELECT *, string_split(raw, ': ') AS pieces,
               CASE WHEN len(pieces) != 2 THEN 'bad_entry'
                    WHEN NOT regexp_full_match(pieces[2], '[0-9]{{1,9}}(, [0-9]{{1,9}})*')
                    THEN 'bad_positions' END AS reason
        FROM (SELECT file_no, line_no, term, unnest(parts) AS raw,
                     generate_subscripts(parts, 1)::INT AS entry_no
              FROM (SELECT *, string_split(inside[cut + 3:], ' ; ') AS parts
                    FROM judged_lines WHERE reason IS NULL))),
    postings AS (
        SELECT term, file_name, string_split(listed, ', ')::INT[] AS positions, len(positions) AS tf
        FROM (SELECT term, pieces[1] AS file_name,
                     last(pieces[2] ORDER BY file_no, entry_no) AS listed
              FROM entries WHERE reason IS NULL GROUP BY ALL))"""


_ARCHIVE = _load_index_ctes("index_lines")

BUILD_INDEX_FILE = f"WITH {DOCUMENTS} {_INDEX_TEXT}"

REBUILD_INDEX_FILE = f"WITH {document_ctes(CHANGED_FILES)} {_INDEX_TEXT}"

MERGE_INDEX_FILES = f"WITH {_ARCHIVE} {_INDEX_TEXT}"

_RELOADED_INDEX = _load_index_ctes(
    f"(SELECT 0 AS file_no, * FROM ({BUILD_INDEX_FILE}))"
)

INDEX_AND_SEARCH_FOLDER = f"""
WITH {search_ctes("saved_queries", f"{_RELOADED_INDEX}, {WEIGHTS}", HITS_IN_POSTINGS)}
SELECT saved_id, file_name, score, rank FROM ranked JOIN saved_queries USING (query)"""

FOLDER_MANIFEST = f"""
SELECT file_name, strlen(coalesce(content, '')) AS n_bytes, {IS_DOCUMENT} AS is_document
FROM corpus_files"""

RECONCILE_INDEX_WITH_FOLDER = f"""
WITH was AS (WITH {_RELOADED_INDEX} SELECT * FROM postings),
    now AS (WITH {document_ctes(CHANGED_FILES)} SELECT * FROM postings),
    counted AS (
        SELECT file_name, count(*) FILTER (was.tf IS NULL) AS n_added,
               count(*) FILTER (now.tf IS NULL) AS n_removed,
               count(*) FILTER (was.positions != now.positions) AS n_moved,
               count(*) FILTER (was.positions = now.positions) AS n_equal
        FROM was FULL JOIN now USING (term, file_name) GROUP BY ALL)
SELECT file_name,
       CASE WHEN n_removed + n_moved + n_equal = 0 THEN 'missing'
            WHEN n_added + n_moved + n_equal = 0 THEN 'orphaned'
            WHEN n_added + n_removed + n_moved > 0 THEN 'stale' ELSE 'current' END AS status,
       n_added, n_removed, n_moved, n_equal
FROM counted"""

LOAD_INDEX_FILES = (
    f"WITH {_ARCHIVE} SELECT term, file_name, positions, tf FROM postings"
)

INDEX_STATISTICS_REPORT = f"""
WITH {_ARCHIVE}, {WEIGHTS}
SELECT term, file_name, {LABEL} AS label, tf, df,
       printf(if(log_tf = floor(log_tf), '%.0f', '%.6f'), log_tf) AS log_tf,
       printf('%.6f', idf) AS idf, printf('%.6f', tf_idf) AS tf_idf,
       printf('%.6f', doc_length) AS doc_length, printf('%.6f', weight) AS weight
FROM weights"""

_ARCHIVE_QUERY = "(SELECT $$'ol ve' AND 'ka' AND NOT 'ol ol'$$ AS query)"

SEARCH_INDEX_FILES = f"""
WITH {search_ctes(_ARCHIVE_QUERY, f"{_ARCHIVE}, {WEIGHTS}", HITS_IN_POSTINGS)}
SELECT file_name, {LABEL} AS label, score, rank FROM ranked"""

INDEX_FILE_REJECTS = f"""
WITH {_ARCHIVE}
SELECT file_no, line_no, 0 AS entry_no, reason, line AS raw FROM judged_lines WHERE reason NOT NULL
UNION ALL
SELECT file_no, line_no, entry_no, reason, raw FROM entries WHERE reason NOT NULL"""

AUDIT_INDEX_POSITIONS = f"""
WITH {_ARCHIVE},
    pools AS (
        SELECT file_name, list_sort(flatten(list(positions))) AS pool FROM postings GROUP BY 1)
SELECT file_name, len(pool) AS n_listed, pool[-1] AS last_position,
       pool[-1] - len(list_distinct(list_filter(pool, lambda p: p > 0))) AS n_missing,
       len(list_distinct(list_filter(pool, lambda p, i: p = pool[i + 1]))) AS n_clashing,
       pool = generate_series(1, len(pool)) AS sound
FROM pools"""

RECONSTRUCT_DOCUMENTS = f"""
WITH {_ARCHIVE}
SELECT file_name, count(*) AS n_tokens, string_agg(term, ' ' ORDER BY position, term) AS text
FROM (SELECT DISTINCT file_name, term, unnest(positions) AS position FROM postings)
GROUP BY file_name"""
