"""Tests for acquisition value and the draw depth funnel against hand-computed results."""

from launchlens import analysis
from tests.support import collect_sorted_rows
from tests.warehouses import (
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


def test_spend_is_attributed_to_acquisition_until_horizon_or_next_acquisition(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(7, [0, 106]),
        box_kpi=make_kpi_rows("A", [0, 106]),
        spin_ledger=[
            make_debit_row(1, "7", 0, 10.0),
            make_debit_row(1, "7", 61, 0.5),
            make_debit_row(2, "7", 76, 9.0),
        ],
        box_usage=[
            make_usage_row(1, "A", day_offset, amount)
            for day_offset, amount in ((0, 10), (30, 100), (91, 1000), (92, 10_000))
        ],
    )
    assert collect_sorted_rows(analysis.launch_acquisition_value(spark, data_dir)) == [
        ("box", "A", "new", 30, 1, 110, 10, 120),
        ("box", "A", "new", 90, 1, 110, 10, 120),
        ("spin", "7", "returning", 30, 1, 0.5, 1000, 1000.5),
    ]


def test_draw_numbering_spans_days_and_ignores_refunds(spark, warehouse_of):
    usage = [
        make_usage_row(1, "A", 0, 5, lag=1),
        make_usage_row(1, "A", 0, 30),
        make_usage_row(1, "A", 1, -30),
        make_usage_row(1, "A", 4, 5),
    ]
    usage += [
        make_usage_row(2, "A", 0, 10),
        make_usage_row(2, "A", 3, 10),
        make_usage_row(3, "A", 0, 20),
        make_usage_row(3, "A", 0, 0.5),
        make_usage_row(4, "A", 0, 1),
    ]
    snapshots = [make_snapshot_row(user_id, 0, "Lv_1") for user_id in (1, 2, 3)]
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("A", [0, 9]), box_usage=usage, tier_snapshot=snapshots
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(analysis.draw_depth_funnel(spark, data_dir))
    ] == [
        (1, 3, 1, 1, 60, 20, None),
        (2, 2, 1, 2 / 3, 15, 20, 1.5),
        (3, 1, 1, 1 / 3, 5, 40, 4),
    ]
