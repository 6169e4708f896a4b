"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from launchlens import build_session
from tests.messy_warehouse import generate_messy_tables
from tests.warehouses import write_warehouse

# Tests only read task metrics from the event log, and these events would account for most of its size.
EXCLUDED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample warehouse (about 900 users and 80 products)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def warehouse_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new warehouse folder. Omitted tables are written empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), tables
    )


@pytest.fixture(scope="session")
def messy(warehouse_of: Callable[..., str]) -> str:
    """Return the path to a small warehouse of edge-case rows."""
    return warehouse_of(**generate_messy_tables())


@pytest.fixture(scope="session")
def empty(warehouse_of: Callable[..., str]) -> str:
    """Return the path to a warehouse of empty tables."""
    return warehouse_of()
