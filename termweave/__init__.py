"""Positional indexing, phrase search and term statistics on Apache Spark."""

from termweave.operators.corpus import build_postings, select_documents
from termweave.operators.index import Index, TextIndex
from termweave.operators.queries import Queries
from termweave.operators.ranking import search, search_bm25, search_one
from termweave.session import build_session

__all__ = [
    "Index",
    "Queries",
    "TextIndex",
    "build_postings",
    "build_session",
    "search",
    "search_bm25",
    "search_one",
    "select_documents",
]
