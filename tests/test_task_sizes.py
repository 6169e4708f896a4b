"""Tests that steps holding rows in memory keep task size bounded by adding tasks as the input grows."""

import pytest

from launchlens import audits, plans, steps
from launchlens.operators.scaling import ROWS_PER_TASK_SETTING
from tests.stated_results import REFERENCE_QUERIES
from tests.support import (
    assert_matches_sql,
    measure_shuffles,
    temporary_session_setting,
)
from tests.warehouses import (
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


def measure_max_task_rows(spark, job, folder):
    """Verify the job's result at a target of 1,000 rows per task and return the maximum shuffle rows read by a task."""
    with temporary_session_setting(
        spark, ROWS_PER_TASK_SETTING, "1000"
    ), measure_shuffles(spark) as shuffle_metrics:
        assert_matches_sql(job(spark, folder), REFERENCE_QUERIES[job], folder)
    return shuffle_metrics.most_rows_read


@pytest.mark.parametrize("copies", [2, 10_000])
def test_duplicate_counting_has_bounded_task_size(spark, warehouse_of, copies):
    duplicate_rows = [
        make_debit_row(None, "7", 0, delta) for delta in (0.0, -0.0, None)
    ] * copies
    folder = warehouse_of(
        spin_ledger=[make_debit_row(user, "7", user % 5, 1.0) for user in range(24_000)]
        + duplicate_rows,
        tier_snapshot=[
            make_snapshot_row(n // 2, 0, f"Lv_{n % 9}") for n in range(24_000)
        ]
        + [make_snapshot_row(None, 0, None)] * copies,
    )
    assert 0 < measure_max_task_rows(spark, audits.source_validation, folder) < 2000


def test_detail_row_numbering_has_bounded_task_size(spark, warehouse_of):
    folder = warehouse_of(
        box_kpi=[
            row for box in range(60) for row in make_kpi_rows(f"Box {box}", [0, 1])
        ],
        box_usage=[
            make_usage_row(user, f"Box {box}", 1, 5)
            for box in range(60)
            for user in range(3)
        ],
        tier_snapshot=[make_snapshot_row(user, 0, f"Lv_{user}") for user in range(3)],
    )
    assert 0 < measure_max_task_rows(spark, steps.order_detail_rows, folder) < 2000


def test_load_write_and_reconciliation_have_bounded_task_size(spark, warehouse_of):
    ledger_rows = [make_debit_row(n // 2, "7", n % 3, 0.25) for n in range(24_000)] + [
        make_debit_row(None, "7", 0, None)
    ] * 3
    folder = warehouse_of(spin_ledger=ledger_rows)
    assert (
        0
        < measure_max_task_rows(spark, plans.partitioned_warehouse_load, folder)
        < 2000
    )
