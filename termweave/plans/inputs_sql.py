"""Shared DuckDB common table expressions (CTEs) for the jobs' reference SQL.

They favour readability over performance. For example, phrases are matched by substring search
over a document's terms rather than by position.
"""

from __future__ import annotations

# Token delimiters, as the body of a regex character class.
WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
IS_DOCUMENT = "suffix(file_name, '.txt') AND file_name[1] NOT IN ('.', '_')"


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into a list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE}]+')"


def terms(text: str) -> str:
    """Return SQL that splits ``text`` into a list of lowercase terms."""
    return tokens(f"lower({text})")


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def spaced(words: str) -> str:
    """Return SQL that joins ``words`` with spaces and pads both ends with a space."""
    return f"(' ' || array_to_string({words}, ' ') || ' ')"


def natural_order(column: str = "file_name") -> str:
    """Return natural sort keys for ``column``: its (text, number) pairs, then the raw value."""
    digits = "ltrim(regexp_extract(piece, '[0-9]+'), '0')"
    return f"""list_transform(
        regexp_extract_all(lower({column}), '[^0-9]*[0-9]+|[^0-9]+'),
        lambda piece: struct_pack(
            letters := regexp_extract(piece, '^[^0-9]*'),
            numbered := regexp_matches(piece, '[0-9]'),
            size := length({digits}),
            digits := {digits})), {column}"""


RANK_ORDER = f"round(score, 9) DESC, {natural_order()}"
LABEL = "'d' || replace(file_name, '.txt', '')"

CHANGED_FILES = """(
    WITH deciding AS (
        SELECT * FROM file_changes WHERE action IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT file_name, content FROM corpus_files ANTI JOIN deciding USING (file_name)
    UNION ALL
    SELECT file_name, content FROM deciding WHERE action = 'put')"""


def document_ctes(files: str, condition: str = IS_DOCUMENT) -> str:
    """Build the ``docs``, ``tokens`` and ``postings`` CTEs.

    ``files`` is a relation with ``file_name`` and ``content`` columns.
    """
    return f"""
    docs AS (
        SELECT * FROM (SELECT *, {terms("content")} AS words FROM {files} WHERE {condition})
        WHERE len(words) > 0),
    tokens AS (
        SELECT file_name, unnest(words) AS term, generate_subscripts(words, 1)::INT AS position
        FROM docs),
    postings AS (
        SELECT term, file_name, list_sort(list(position)) AS positions, count(*) AS tf
        FROM tokens GROUP BY ALL)"""


DOCUMENTS = document_ctes("corpus_files")

WEIGHTS = """
    vocabulary AS (
        SELECT term, count(*) AS df,
               log10((SELECT count(DISTINCT file_name) FROM postings) / count(*)) AS idf
        FROM postings GROUP BY term),
    weights AS (
        SELECT *, if(doc_length = 0, 0, tf_idf / doc_length) AS weight
        FROM (SELECT *, sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY file_name)) AS doc_length
              FROM (SELECT *, 1 + log10(tf) AS log_tf, (1 + log10(tf)) * idf AS tf_idf
                    FROM postings JOIN vocabulary USING (term))))"""

INDEX = f"{DOCUMENTS}, {WEIGHTS}"
CHANGED_INDEX = f"{document_ctes(CHANGED_FILES)}, {WEIGHTS}"

LOGGED = "logged AS (SELECT DISTINCT * FROM query_log WHERE lower(query) != 'exit')"


def clauses_cte(queries: str) -> str:
    """Build the ``clauses`` CTE: one row per clause of each distinct ``query`` in a relation."""
    phrase = f"trim(if(negated, {trimmed('piece[5:]')}, piece), '''\"')"
    return f"""
    clauses AS (
        SELECT query, clause_no, prefix(piece, 'NOT ') AS negated, {terms(phrase)} AS terms
        FROM (SELECT query, generate_subscripts(pieces, 1)::INT AS clause_no,
                     {trimmed("unnest(pieces)")} AS piece
              FROM (SELECT DISTINCT query, string_split(query, ' AND ') AS pieces
                    FROM {queries})))"""


VECTORS = """
    vectors AS (
        SELECT *, if(query_length = 0, 0, tf_idf / query_length) AS weight
        FROM (SELECT *, sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY query)) AS query_length
              FROM (SELECT query, term, tf, 1 + log10(tf) AS log_tf, coalesce(v.idf, 0) AS idf,
                           (1 + log10(tf)) * coalesce(v.idf, 0) AS tf_idf
                    FROM (SELECT query, term, count(*) AS tf
                          FROM (SELECT query, unnest(terms) AS term FROM clauses WHERE NOT negated)
                          GROUP BY ALL)
                    LEFT JOIN vocabulary v USING (term))))"""

HITS_IN_TEXTS = f"""
    phrase_hits AS (
        SELECT terms, file_name
        FROM (SELECT DISTINCT terms, {spaced("terms")} AS phrase FROM clauses WHERE len(terms) > 0)
        JOIN (SELECT file_name, {spaced("words")} AS body FROM docs) ON contains(body, phrase)),
    hits AS (
        SELECT query, clause_no, negated, file_name FROM clauses JOIN phrase_hits USING (terms))"""

HITS_IN_POSTINGS = """
    occurrences AS (
        SELECT query, clause_no, negated, width, file_name, position - nth + 1 AS start
        FROM (SELECT query, clause_no, negated, len(terms) AS width, unnest(terms) AS term,
                     generate_subscripts(terms, 1) AS nth FROM clauses)
        JOIN (SELECT term, file_name, unnest(positions) AS position FROM postings) USING (term)
        GROUP BY ALL HAVING count(DISTINCT nth) = width),
    hits AS (SELECT DISTINCT query, clause_no, negated, file_name FROM occurrences)"""

SCORES = """
    conjunctions AS (
        SELECT query, file_name, bool_or(negated) AS excluded
        FROM hits JOIN (SELECT query, count(*) AS n_positive FROM clauses WHERE NOT negated
                        GROUP BY query) USING (query)
        GROUP BY query, file_name, n_positive HAVING count(*) FILTER (NOT negated) = n_positive),
    matches AS (SELECT query, file_name FROM conjunctions WHERE NOT excluded),
    scores AS (
        SELECT query, file_name, sum(q.weight * d.weight) AS score
        FROM matches JOIN vectors q USING (query) JOIN weights d USING (term, file_name)
        GROUP BY ALL)"""

RANKED = f"""
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY {RANK_ORDER}) AS rank
        FROM scores)"""


def search_ctes(queries: str, index: str = INDEX, hits: str = HITS_IN_TEXTS) -> str:
    """Build all search CTEs through ``ranked`` for the distinct queries in a relation."""
    return f"{index}, {clauses_cte(queries)}, {VECTORS}, {hits}, {SCORES}, {RANKED}"


SAVED_SEARCH = search_ctes("saved_queries")
LOG_SEARCH = f"{LOGGED}, {search_ctes('logged')}"

VERSIONS = f"""
    versions AS (
        SELECT file_name, {terms("content")} AS words, valid_from,
               lead(valid_from) OVER in_time AS valid_to, row_number() OVER in_time AS state
        FROM (SELECT file_name, content, NULL AS valid_from FROM corpus_files
              UNION ALL
              (SELECT file_name, if(action = 'put', content, NULL), changed_at
               FROM file_changes WHERE action IN ('put', 'delete')
               QUALIFY row_number() OVER (
                   PARTITION BY file_name, changed_at ORDER BY change_id DESC) = 1))
        WHERE {IS_DOCUMENT}
        WINDOW in_time AS (PARTITION BY file_name ORDER BY valid_from NULLS FIRST))"""
