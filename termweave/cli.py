"""Index text files and search them, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termweave import jobs
from termweave.errors import ConfigurationError, TermweaveError
from termweave.operators.corpus import build_postings
from termweave.operators.postings import reconstruct_texts
from termweave.plans.catalog import all_jobs
from termweave.session import build_session
from termweave.sources.index_files import publish_index_text, read_index_lines
from termweave.sources.runs import read_run
from termweave.sources.store import Store
from termweave.sources.stored_index import compact_index, save_index, update_index
from termweave.sources.text_folder import list_files, read_corpus, write_files

_INDEX_HELP = "an index text or a stored index"
_STORED_INDEX_HELP = "an index that was built with --tables"
_QUERIES_HELP = "Parquet with a column 'query'"
_OUTPUT_HELP = "where to publish the result"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(build_session(), arguments)
    except TermweaveError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termweave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **positional: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        added.set_defaults(run=run)
        for name, meaning in positional.items():
            added.add_argument(name, help=meaning)
        return added

    index = command(_index, folder="a folder of .txt files", output=_OUTPUT_HELP)
    index.add_argument(
        "--tables", action="store_true", help="store Parquet tables, not text"
    )
    index.add_argument("--buckets", type=int, help="how many buckets the tables get")
    index.add_argument(
        "--manifest", help="Parquet of file_name and n_bytes, in place of a listing"
    )
    command(
        _manifest,
        folder="a folder of files",
        output="a new folder for the list, as Parquet",
    )

    search = command(_search, index=_INDEX_HELP)
    search.add_argument(
        "words", nargs="+", help="joined by spaces, these are the query"
    )
    search.add_argument(
        "--responses", default="responses", help="where responses are kept"
    )
    search.add_argument(
        "--strict", action="store_true", help="stop at bad positions in the index"
    )
    search.add_argument(
        "--show", type=int, default=20, help="how many matches to print"
    )

    batch = command(_batch, index=_INDEX_HELP, queries=_QUERIES_HELP)
    batch.add_argument("runs", help="where runs are kept")
    batch.add_argument("--folder", help="index this folder of .txt files first")

    command(
        _answer,
        index=_STORED_INDEX_HELP,
        queries=_QUERIES_HELP,
        responses="where responses are kept",
    )
    command(_report, index=_INDEX_HELP, output=_OUTPUT_HELP)
    command(
        _reconcile,
        index=_INDEX_HELP,
        folder="a folder of .txt files",
        output=_OUTPUT_HELP,
    )
    command(_merge, index=_INDEX_HELP, output=_OUTPUT_HELP)
    command(_rejects, index="an index text", output=_OUTPUT_HELP)
    command(_restore, index=_INDEX_HELP, folder="a new folder for the files")
    command(
        _update,
        index=_STORED_INDEX_HELP,
        changes="Parquet shaped like the table file_changes",
    )
    command(_compact, index=_STORED_INDEX_HELP)
    command(_unused, path="a folder that something was published to")

    job = command(_job)
    job.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data", help="the folder of input tables")
    job.add_argument("output", help="a new folder for the result, as Parquet")
    job.add_argument(
        "--path", help="where the job keeps its files; a stream resumes from there"
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="a further parameter of the job, as JSON or plain text",
    )
    return parser


def _index(spark: SparkSession, arguments: Namespace) -> None:
    """Index a folder of text files."""
    manifest = spark.read.parquet(arguments.manifest) if arguments.manifest else None
    if arguments.tables:
        postings = build_postings(read_corpus(spark, arguments.folder, manifest))
        save_index(postings, arguments.output, n_buckets=arguments.buckets)
    else:
        print(jobs.index_folder(spark, arguments.folder, arguments.output, manifest))


def _manifest(spark: SparkSession, arguments: Namespace) -> None:
    """List the names and sizes of a folder's files, so that later jobs see the same ones."""
    list_files(spark, arguments.folder).write.parquet(arguments.output)


def _reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Publish which documents of a folder are current, stale or missing in an index, or gone."""
    _print_tables(
        jobs.reconcile_index(spark, arguments.index, arguments.folder, arguments.output)
    )


def _search(spark: SparkSession, arguments: Namespace) -> None:
    """Answer one query, and keep the ranking and its breakdown as a numbered response."""
    index = jobs.open_any_index(spark, arguments.index, arguments.strict)
    run_no = jobs.respond(index, " ".join(arguments.words), arguments.responses)
    print(f"response {run_no}")
    ranking = read_run(spark, arguments.responses, run_no, "ranking")
    for row in ranking.orderBy("rank").take(arguments.show):
        print(f"{row.rank}\t{row.score:.6f}\t{row.doc_id}")


def _batch(spark: SparkSession, arguments: Namespace) -> None:
    """Answer a table of queries as a numbered run, optionally indexing a folder first."""
    requests = spark.read.parquet(arguments.queries)
    run_no = jobs.index_and_search(
        arguments.folder, arguments.index, requests, arguments.runs
    )
    print(f"run {run_no}")


def _answer(spark: SparkSession, arguments: Namespace) -> None:
    """Answer a table of queries from a stored index, with a row even where nothing is found."""
    requests = spark.read.parquet(arguments.queries)
    run_no = jobs.answer_from_stored_index(
        arguments.index, requests, arguments.responses
    )
    print(f"response {run_no}")


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Publish an index's weights, term statistics and document lengths."""
    _print_tables(
        jobs.write_report(jobs.open_any_index(spark, arguments.index), arguments.output)
    )


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Write many index files, or a stored index, as one clean index text."""
    index = jobs.open_any_index(spark, arguments.index)
    print(publish_index_text(index.postings, arguments.output))


def _rejects(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the lines and entries of an index text that loading drops."""
    lines = read_index_lines(spark, arguments.index)
    _print_tables(jobs.quarantine_rejects(lines, arguments.output))


def _restore(spark: SparkSession, arguments: Namespace) -> None:
    """Turn an index back into a folder of lower-case text files."""
    texts = reconstruct_texts(jobs.open_any_index(spark, arguments.index).postings)
    files = texts.selectExpr("string(doc_id) AS file_name", "text AS content")
    print(f"{write_files(files, arguments.folder)} files")


def _update(spark: SparkSession, arguments: Namespace) -> None:
    """Merge added, replaced and deleted files into a stored index."""
    update_index(spark.read.parquet(arguments.changes), arguments.index)


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite a stored index without its retired postings, and store fresh statistics."""
    compact_index(spark, arguments.index)


def _unused(spark: SparkSession, arguments: Namespace) -> None:
    """List the subfolders of earlier versions and stopped writes, which may be removed."""
    for folder in Store.open(spark, arguments.path).unused_folders():
        print(folder)


def _job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    job = all_jobs()[arguments.name]
    parameters = dict(
        arguments.set, **({"path": arguments.path} if arguments.path else {})
    )
    _, _, *known = inspect.signature(job).parameters
    if unknown := parameters.keys() - set(known):
        raise ConfigurationError(
            f"{arguments.name} takes {known}, not {sorted(unknown)}"
        )
    job(spark, arguments.data, **parameters).write.parquet(arguments.output)


def _parameter(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _print_tables(store: Store) -> None:
    for name, table in store.tables.items():
        print(
            name,
            *(f"{store.root}/{segment.rows}" for segment in table.segments),
            sep="\t",
        )
