"""Tests for running independent job steps concurrently."""

import threading

import pytest

from launchlens.config import DEFAULT_SETTINGS
from launchlens.plans.report import write_report
from launchlens.session import run_concurrently
from launchlens.sources.result_store import ResultStore
from launchlens.sources.schemas import SCHEMAS, SchemaMismatchError
from launchlens.sources.warehouse import read_tables

JOB_GROUP_PROPERTY = "spark.jobGroup.id"


def test_concurrent_steps_inherit_job_group_and_preserve_result_order(spark):
    context = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=30)
    job_groups = []

    def run_step(num_rows):
        start_barrier.wait()
        job_groups.append(context.getLocalProperty(JOB_GROUP_PROPERTY))
        return spark.range(num_rows)

    context.setLocalProperty(JOB_GROUP_PROPERTY, "daily")
    try:
        results = run_concurrently(
            spark, lambda: run_step(3), lambda: run_step(1), lambda: run_step(2)
        )
    finally:
        context.setLocalProperty(JOB_GROUP_PROPERTY, None)
    assert [df.count() for df in results] == [3, 1, 2] and job_groups == ["daily"] * 3


def test_report_writes_nothing_when_labeling_fails(spark, messy, tmp_path):
    tables = read_tables(spark, messy, SCHEMAS)
    store = ResultStore(spark, DEFAULT_SETTINGS, str(tmp_path))
    with pytest.raises(SchemaMismatchError, match="pattern is missing"):
        write_report(
            tables | {"category_rules": tables["category_rules"].drop("pattern")}, store
        )
    assert not list(tmp_path.iterdir())
