"""Test helpers for running reference SQL, comparing results and inspecting Spark execution."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from launchlens.operators.scaling import BROADCAST_LIMIT_SETTING
from launchlens.sources.schemas import SCHEMAS

# Disable broadcast joins so that small tables use the same join strategies as large ones.
NO_BROADCAST_OPTIONS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(field: pa.Field) -> str:
        return (
            f"list<{field.type.value_type}>"
            if pa.types.is_list(field.type)
            else str(field.type)
        )

    return [(field.name, format_type(field)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by the scalar columns, with float columns last so that rounding errors do not affect the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` matches the result of running ``query`` against the tables in ``data_dir``."""
    assert_tables_equal(df.toArrow(), run_sql(query, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def temporary_session_setting(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Set a Spark config option within a ``with`` block. It is unset on exit, so it must not already be set."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@dataclass
class ShuffleMetrics:
    """Aggregated task metrics: shuffle rows and bytes written, maximum shuffle rows read per task, and total input rows."""

    rows: int = 0
    size_bytes: int = 0
    most_rows_read: int = 0
    rows_scanned: int = 0


@contextmanager
def measure_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics from the event log for jobs run in a ``with`` block. The metrics are populated on exit."""
    log_path = next(
        Path(spark.conf.get("spark.eventLog.dir")).glob(
            f"{spark.sparkContext.applicationId}*"
        )
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    metrics = ShuffleMetrics()
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task_metrics = json.loads(line).get("Task Metrics", {})
                write_metrics, read_metrics = task_metrics.get(
                    "Shuffle Write Metrics", {}
                ), task_metrics.get("Shuffle Read Metrics", {})
                metrics.most_rows_read = max(
                    metrics.most_rows_read, read_metrics.get("Total Records Read", 0)
                )
                metrics.rows += write_metrics.get("Shuffle Records Written", 0)
                metrics.size_bytes += write_metrics.get("Shuffle Bytes Written", 0)
                metrics.rows_scanned += task_metrics.get("Input Metrics", {}).get(
                    "Records Read", 0
                )
