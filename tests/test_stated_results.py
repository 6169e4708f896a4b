"""Tests that exact jobs match their reference SQL and that all jobs run on messy and empty tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from launchlens.cli import JOBS
from tests.stated_results import REFERENCE_QUERIES
from tests.support import assert_tables_equal, get_physical_plan, run_sql

CASES = [
    *((name, "messy") for name in JOBS),
    *((name, "sample") for name in JOBS if JOBS[name] in REFERENCE_QUERIES),
    *((name, "empty") for name in JOBS),
]


def _run_job(spark: SparkSession, job: Callable, folder: str) -> tuple[str, pa.Table]:
    # Some jobs change session options while they run, so each uses an isolated session.
    result_df = job(spark.newSession(), folder)
    return get_physical_plan(result_df), result_df.toArrow()


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, because one job on small data leaves most cores idle."""
    case_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [(params["name"], params["data"]) for params in case_params]
    pool = ThreadPoolExecutor(5, initializer=SparkSession.builder.getOrCreate)
    yield {
        (name, data): pool.submit(
            _run_job, spark, JOBS[name], request.getfixturevalue(data)
        )
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_produces_expected_plan_and_result(request, runs, name, data):
    plan, result_table = runs[name, data].result()
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    if JOBS[name] in REFERENCE_QUERIES:
        assert_tables_equal(
            result_table,
            run_sql(REFERENCE_QUERIES[JOBS[name]], request.getfixturevalue(data)),
        )
    assert result_table.num_rows > 0 or data == "empty"
