"""Registry of built-in jobs for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termweave.plans import (
    discovery,
    estimates,
    index_texts,
    indexing,
    log_analysis,
    relevance,
    searching,
    streams,
    vocabulary,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    indexing,
    index_texts,
    searching,
    log_analysis,
    relevance,
    vocabulary,
    estimates,
    discovery,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.getmodule(value) is module and not name.startswith("_")
    }
