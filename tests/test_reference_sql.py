"""Verify that every job with reference SQL returns the same rows as its reference query."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reelmart.catalog import Job, discover_jobs
from reelmart.reference_sql import has_reference_sql, reference_sql
from tests.comparison import assert_matches_sql, open_duckdb, get_physical_plan

REFERENCE_SQL_JOBS = {
    name: job for name, job in discover_jobs().items() if has_reference_sql(job)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def source_dir(request, samples, awkward_shop, make_shop) -> str:
    source_dirs = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_shop,
        "empty": make_shop(),
    }
    return source_dirs[request.param]


def check_job(spark: SparkSession, job: Job, source_dir: str) -> None:
    result = job(spark, source_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, reference_sql(job), source_dir)


@pytest.fixture(scope="module")
def checks(request, spark, source_dir) -> Iterator[dict[str, Future]]:
    """Start the selected checks concurrently, since running one at a time leaves most cores idle."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    )
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(check_job, spark, REFERENCE_SQL_JOBS[name], source_dir)
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL_JOBS)
def test_job_matches_its_statement(name, checks):
    checks[name].result()


def test_reference_queries_return_rows_for_edge_case_data(awkward_shop):
    with open_duckdb(awkward_shop) as connection:
        empty_jobs = [
            name
            for name, job in REFERENCE_SQL_JOBS.items()
            if not connection.sql(reference_sql(job)).fetchall()
        ]
    assert empty_jobs == []
