"""Synthetic input tables for tests, with deliberate edge cases and malformed rows."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termweave.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
NO_BREAK, WIDE_SPACE, ZERO_WIDTH, BYTE_ORDER_MARK = map(
    chr, (0xA0, 0x3000, 0x200B, 0xFEFF)
)
COMMON_WORDS = ["ol", "ve", "ka", "of", "the", "in"]
RARE_WORDS = [
    f"{a}{b}{c}"
    for a in "bdm"
    for b in ("ar", "ol", "un")
    for c in ("", "k", "st", "e")
]
EDGE_CASE_TOKENS = [
    ":",
    ";",
    "<a>",
    "ol,",
    "'ka'",
    "not",
    "and",
    "50%",
    "a_b",
    "a*b",
    "[2",
    "\\",
    "Ärk",
]
EDGE_CASE_TOKENS += ["Ёж", "🙂x", "ｂａｒ", f"ol{ZERO_WIDTH}ve", "x" * 300, "exit"]
DUPLICATE_TEXT = (
    "Bar dol OF the munk in ol ve ka darst\nbune mol dun ve ol mare bolk ###"
)
PASSAGES = [DUPLICATE_TEXT.upper(), "ol AND ve", "'ka'", "of\nthe", "", None, "zz"]
GRADES = [None, -1, 0, 1, 2, 3]

QUERIES = [
    *(
        "ol",
        "OL",
        "ol ve",
        "'ol ve' AND 'ka' AND NOT 'ol ol'",
        "ol ol ol",
        "ve ol ve",
        "###",
    ),
    *(
        "### AND NOT ol",
        "bar AND bar AND 'bar dol'",
        "NOT ka AND ve",
        "NOT ol",
        "ka AND NOT",
    ),
    *("ka AND ", "ka AND ve AND ''", " AND ", "", "  ", None),
    *("'ol AND ve'", "\"'ka ol", "ve and ol"),
    *(
        "ka AND NOT ''",
        "ka AND NOT NOT ol",
        "'NOT ol'",
        "ka AND NOT zzz",
        "ka AND zzz",
        ":",
        "ÄRK",
    ),
    *(
        f"\tol{NO_BREAK}ve ",
        "munk AND NOT munk",
        "ka AND NOT \t'ka ve'",
        "bar dol of the munk in",
    ),
    *(
        "darst AND mole",
        "mol bune",
        "ol,",
        "🙂x",
        "lo",
        "barr",
        "dl",
        "munq",
        "🙂y",
        "x" * 299,
    ),
    *("solo", "solo AND ol", "\\", "the AND in AND of AND ka"),
]
PATTERNS = [
    "ol",
    " OL\t",
    "*",
    "**",
    "b*",
    "*k",
    "*o*",
    "m*s*t",
    "*%",
    "%",
    "a_b",
    "_",
    "[*",
    "\\",
]
PATTERNS += [
    "a*b",
    "ol ve",
    "",
    " ",
    None,
    "zzz*",
    "*x*x*x*x*x*x*y",
    "ä*",
    "🙂*",
    "ol",
    "b.r",
    "*,",
]
FILE_NAMES = [
    "07.txt",
    "007.txt",
    "A2.txt",
    "a2.txt",
    "a2b9.txt",
    "a2b10.txt",
    "a.txt",
    "a.txt.txt",
]
FILE_NAMES += [
    "a+b c.txt",
    "p%20q.txt",
    "x ; 5.txt",
    "x ; 99.txt",
    "y: 6.txt",
    "Élan-3.txt",
    "[1]*.txt",
]
FILE_NAMES += [
    "1" + "0" * 22 + ".txt",
    "9" * 22 + ".txt",
    "4.md",
    "5.TXT",
    "._6.txt",
    "_a=7.txt",
]

# Deliberately malformed index lines, one for each of the loader's parsing rules.
MALFORMED_LINES = [
    *("", "no brackets", "<", "<>", "<nosep>", "<cut : 1.txt: 1", "<gone : 1.txt: 70>"),
    *(
        "<b : broken ; 2.txt: 71 ; a: b: 3>",
        f" {NO_BREAK}<: : 1.txt: 72>\t\r",
        "<gone : broken>",
    ),
    *(
        "<d : 1.txt: x ; 2.txt: 1234567890 ; 3.txt: 1,2 ; 4.txt: -1 ; 5.txt: >",
        "<e : >",
    ),
    *("<f : 2.txt: 9, 007, 9 ; 3.txt: 0 ; 2.txt: 75, 73, 73>", "<Up Per : 1.txt: 1>"),
    "< : 8.txt: 90>",
    *(
        "<g : 1.txt: 76 ; 1.txt: y>",
        "<h : : 1>",
        "<ol : 60.txt: 3, 1>",
        "<ve : 60.txt: 4, 4>",
    ),
    "<ka : 60.txt: 2>",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet files. Any not in `tables` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, skewed toward duplicates and one feed, query and session."""
    rng = random.Random(seed)
    files = _generate_files(rng)
    file_names = [row[0] for row in files] + ["gone.txt"]
    return {
        "corpus_files": files,
        "file_changes": _generate_changes(rng, file_names),
        "index_lines": _generate_index_lines(rng),
        "query_log": _generate_query_log(rng),
        "saved_queries": [(n, query, n % 3 == 0) for n, query in enumerate(QUERIES)],
        "watch_terms": list(enumerate(PATTERNS)),
        "judgments": [
            (
                n,
                rng.randrange(-1, 22),
                rng.choice(file_names),
                rng.choice(GRADES),
                START_TIME,
            )
            for n in range(500)
        ],
        "file_labels": [
            (name, rng.choice(["Sea", "sea", "land", None]), rng.random() < 0.3)
            for name in file_names
        ],
        "documents": [(n * 3 - 5, row[3]) for n, row in enumerate(files)],
        "benchmark": list(enumerate(PASSAGES)),
    }


def _generate_text(rng: random.Random) -> str:
    pools = rng.choices(
        [COMMON_WORDS, RARE_WORDS, EDGE_CASE_TOKENS],
        [6, 3, 1],
        k=rng.choice([1, 3, 12, 25, 60]),
    )
    separators = [" "] * 8 + ["\n", "\r\n", "  ", "\t", NO_BREAK, WIDE_SPACE, "\x1f"]
    words = [rng.choice(pool) for pool in pools]
    return (
        "".join(rng.choice([w, w, w.upper()]) + rng.choice(separators) for w in words)
        + "###"
    )


def _generate_files(rng: random.Random) -> list[tuple]:
    texts = {f"{n}.txt": _generate_text(rng) for n in range(1, 36)} | {
        name: _generate_text(rng) for name in FILE_NAMES
    }
    texts |= {f"copy{n}.txt": DUPLICATE_TEXT for n in range(20)}
    texts |= {
        f"edit{n}.txt": f"{DUPLICATE_TEXT} {word}"
        for n, word in enumerate(RARE_WORDS[:5] + ["q1", "q2"])
    }
    texts |= {"2.txt": None, "4.txt": "", "6.txt": f" \n{NO_BREAK}", "8.txt": "###"}
    texts |= {"40.txt": "solo ###", "41.txt": f"{BYTE_ORDER_MARK}ol ve ###"}
    texts |= {"42.txt": "ol " * 10 + "###"}
    feeds = ["big", "big", "big", "Big", "small", "", None]
    year_start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    timestamps = [year_start + timedelta(hours=hours) for hours in (-2000, -1, 0, 900)]
    return [
        (name, rng.choice(feeds), rng.choice(timestamps), text)
        for name, text in texts.items()
    ]


def _generate_changes(rng: random.Random, file_names: list[str]) -> list[tuple]:
    rows = []
    for change_id in range(60):
        changed_at = START_TIME + timedelta(minutes=rng.randrange(12))
        rows.append(
            (
                change_id,
                rng.choice(
                    ["3.txt", "new.txt", rng.choice(file_names), rng.choice(file_names)]
                ),
                rng.choice(["put"] * 5 + ["delete", "delete", "touch", "PUT"]),
                None,
                changed_at,
                changed_at + timedelta(hours=rng.choice([0, 0, 50])),
                rng.choice(
                    [
                        None,
                        " ",
                        DUPLICATE_TEXT,
                        _generate_text(rng),
                        _generate_text(rng),
                        _generate_text(rng),
                    ]
                ),
            )
        )
    return rows + rng.sample(rows, 10)


def _generate_index_lines(rng: random.Random) -> list[tuple]:
    lines_by_file = {10_000_000_000: MALFORMED_LINES}
    for file_no, doc_ids in ((9, range(1, 25)), (10, range(22, 40))):
        inverted_index: dict[str, dict[int, list[str]]] = {}
        for n in doc_ids:
            for position, term in enumerate(
                _generate_text(rng).lower().split(), start=1
            ):
                inverted_index.setdefault(term, {}).setdefault(n, []).append(
                    str(position)
                )
        lines_by_file[file_no] = [
            f"<{term} : "
            + " ; ".join(
                f"{n}.txt: {', '.join(positions)}" for n, positions in postings.items()
            )
            + ">"
            for term, postings in inverted_index.items()
        ]
    rows = [
        (file_id, n, line)
        for file_id, lines in lines_by_file.items()
        for n, line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_query_log(rng: random.Random) -> list[tuple]:
    rows = []
    for query_id in rng.sample(range(1000), 300):
        session_id = max(rng.randrange(-6, 12), 0)
        typed_at = START_TIME + timedelta(
            minutes=10 * rng.randrange(150), seconds=rng.randrange(2)
        )
        exit_commands = ["exit", "EXIT", " exit"] if session_id else []
        query = rng.choice(["ol ve", *rng.choices(QUERIES + exit_commands, k=2)])
        user_id = rng.choice([1, 1, 2, 3, None])
        rows.append((query_id, session_id, user_id, typed_at, typed_at, query))
    # Simulate trending queries: a few sessions search for the same phrases on later days.
    trending_rows = []
    for n, query in enumerate(["mol bune", "'Bar dol' AND ka", "zzz"] * 6):
        typed_at = START_TIME + timedelta(days=2 + 6 * (n // 9), hours=22)
        trending_rows.append((1000 + n, 20 + n % 4, None, typed_at, typed_at, query))
    return rows + rng.sample(rows, 30) + trending_rows
