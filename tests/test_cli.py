"""End-to-end CLI tests, from indexing a directory to returning search results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termweave.cli import main
from tests.made_up_tables import START_TIME, write_rows
from tests.test_search import PLAYS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "plays").mkdir()
    for name, text in PLAYS.items():
        (tmp_path / "plays" / name).write_text(text)
    return tmp_path / "plays"


@pytest.fixture
def run(capsys):
    def run_cli(*args: object) -> list[str]:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_index_then_search(run, folder, tmp_path):
    index = tmp_path / "index"
    responses = tmp_path / "responses"
    run("index", folder, index)
    assert run("search", "--responses", responses, index, "fools", "fear", "in") == [
        "response 0",
        "1\t0.694479\t10.txt",
        "2\t0.627864\t7.txt",
        "3\t0.627864\t8.txt",
    ]
    assert run("search", "--responses", responses, index, "NOT mercy") == ["response 1"]
    run_dir = responses / "run_no=0"
    assert pq.read_table(run_dir / "query")[
        "query_length"
    ].to_pylist() == pytest.approx([0.768189])
    assert len(pq.read_table(run_dir / "products")) == 12


def test_batch_reruns_without_reindexing(run, folder, tmp_path):
    write_rows(
        tmp_path / "q.parquet", "saved_queries", [(1, "mercy AND NOT worser", False)]
    )
    paths = [tmp_path / name for name in ("index", "q.parquet", "runs")]
    assert run("batch", *paths, "--folder", folder) + run("batch", *paths) == [
        "run 0",
        "run 1",
    ]
    assert pq.read_table(tmp_path / "runs/run_no=1/ranking")["doc_id"].to_pylist() == [
        "6.txt"
    ]


def test_batch_searches_stored_index(run, folder, tmp_path):
    write_rows(
        tmp_path / "q.parquet", "saved_queries", [(1, "mercy AND NOT worser", False)]
    )
    run("index", "--tables", folder, tmp_path / "index")
    assert run(
        "batch", *(tmp_path / name for name in ("index", "q.parquet", "runs"))
    ) == ["run 0"]
    assert pq.read_table(tmp_path / "runs/run_no=0/ranking")["doc_id"].to_pylist() == [
        "6.txt"
    ]


def test_answer_requires_stored_index_and_numbers_responses(run, folder, tmp_path):
    write_rows(
        tmp_path / "q.parquet",
        "saved_queries",
        [(1, "cleopatra", False), (2, None, False)],
    )
    paths = [tmp_path / name for name in ("index", "q.parquet", "responses")]
    assert main(["answer", *map(str, paths)]) == 1 and not paths[2].exists()
    run("index", "--tables", folder, paths[0])
    assert run("answer", *paths) + run("answer", *paths) == ["response 0", "response 1"]
    answers = (
        pq.read_table(paths[2] / "run_no=1/answers").sort_by("saved_id").to_pydict()
    )
    assert (answers["doc_id"], answers["rank"]) == (["1.txt", None], [1, 0])


def test_update_compact_and_restore_stored_index(run, folder, tmp_path):
    index, changes, restored = (
        tmp_path / name for name in ("index", "c.parquet", "restored")
    )
    write_rows(
        changes,
        "file_changes",
        [(1, "3.txt", "put", None, START_TIME, START_TIME, "New  Words")],
    )
    run("index", "--tables", folder, index)
    run("update", index, changes)
    run("compact", index)
    assert run("unused", index)
    assert run("restore", index, restored) == ["10 files"]
    assert (restored / "3.txt").read_text() == "new words"
    assert (restored / "1.txt").read_text() == PLAYS["1.txt"]


def test_report_merge_and_rejects(run, tmp_path):
    # Synthetic index with one deliberately malformed line.
    index = tmp_path / "index.txt"
    index.write_text("<b : 1.txt: 2>\nbroken\n<a : 2.txt: 01 ; 1.txt: 1>\n")
    assert len(run("report", index, tmp_path / "report")) == 3
    run("merge", index, tmp_path / "merged")
    (part,) = (tmp_path / "merged").rglob("part-*")
    assert part.read_text() == "<a : 1.txt: 1 ; 2.txt: 1>\n<b : 1.txt: 2>\n"
    (output_line,) = run("rejects", index, tmp_path / "rejects")
    assert pq.read_table(output_line.split("file:")[1])["line_no"].to_pylist() == [2]


def test_runs_job_by_name(run, odd_dir, tmp_path):
    run("job", "vocabulary_growth", odd_dir, tmp_path / "out")
    assert len(pq.read_table(tmp_path / "out")) == 4


def test_missing_input_reports_error(capsys, tmp_path):
    assert main(["search", str(tmp_path / "absent"), "word"]) == 1
    assert "there is no index text" in capsys.readouterr().err
