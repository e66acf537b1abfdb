"""Check that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest
from termweave.plans.catalog import Job, all_jobs
from tests.support import LARGE_INPUT_CONF, assert_same_table, run_sql, settings


def build_job_sql_cases() -> list:
    cases = []
    for name, job in all_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            cases.append(pytest.param(job, sql, id=name))
    return cases


parametrize_jobs = pytest.mark.parametrize(("job", "sql"), build_job_sql_cases())


@pytest.fixture(scope="module")
def result_of(spark) -> Iterator[Callable[..., pa.Table]]:
    """Yield a function that returns the job result for the current test case.

    Scheduling overhead dominates small jobs, so a test's first case submits the jobs for all of
    its selected cases. They run concurrently, each in its own Spark session.
    """
    futures: dict[pytest.Item, Future] = {}

    def run_job(job: Job, data_dir: str, options: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        with settings(session, options):
            return job(session, data_dir).toArrow()

    def get_result(
        request: pytest.FixtureRequest, data_dir: str, **options: str
    ) -> pa.Table:
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(
                    run_job, case.callspec.params["job"], data_dir, options
                )
        return futures[request.node].result()

    pool = ThreadPoolExecutor(6)
    yield get_result
    pool.shutdown(cancel_futures=True)


@parametrize_jobs
def test_matches_sql_on_edge_cases(request, result_of, odd_dir, job, sql):
    expected = run_sql(sql, odd_dir)
    assert len(expected) > 0
    assert_same_table(result_of(request, odd_dir), expected)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_input_plans(
    request, result_of, odd_dir, job, sql
):
    assert_same_table(
        result_of(request, odd_dir, **LARGE_INPUT_CONF), run_sql(sql, odd_dir)
    )


@pytest.mark.slow
@parametrize_jobs
def test_matches_sql_on_sample_data(request, result_of, sample_dir, job, sql):
    assert_same_table(result_of(request, sample_dir), run_sql(sql, sample_dir))
