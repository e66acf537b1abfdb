"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from termweave.session import build_session
from tests import made_up_tables
from tests.brute_force import DenseIndex
from tests.support import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "termweave-tests",
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # On small inputs the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # A UTC+05:30 offset exposes any hour or month truncation done in local time.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: few broadcasts, salting and many ranges."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the 1,000-document sample and its related tables."""
    base_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return os.path.join(base_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, repeated values, duplicates and malformed text."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table."""
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dense(data_dir: str) -> DenseIndex:
    return DenseIndex.of_folder(data_dir)
