"""Test jobs against hand-calculated results for a small shop dataset, independently of their reference SQL.

Spin 7 is on sale on days 0 to 2, box A on days 0 to 70, and box B from day 20 through the run. Day 0 is 15 March.
User 1 buys all three products. User 2 buys A and is refunded. User 3 is in the target market only on B's
launch date, and user 4 is never in the target market.
"""

from datetime import date

import pytest

from launchlens import analysis, audits, plans
from tests.support import collect_sorted_rows
from tests.warehouses import (
    ANCHOR_1M,
    ANCHOR_3M,
    CUTOFF_DAY,
    day,
    make_debit_row,
    make_stored_entry,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture(scope="module")
def shop(warehouse_of):
    return warehouse_of(
        spin_kpi=make_kpi_rows(7, [0], total_users=3, total_amount=50.5)
        + make_kpi_rows(7, [2], total_users=2, total_amount=80.0),
        box_kpi=[
            *make_kpi_rows(
                "A",
                [0, 1],
                total_users=4,
                total_amount=300.0,
                new_users=1,
                new_amount=60.0,
                return_amount=30.0,
            ),
            *make_kpi_rows("A", [70], launch=10, total_users=9, total_amount=900.0),
            *make_kpi_rows("B", [20, 106], launch=20),
        ],
        spin_ledger=[
            make_debit_row(1, "7", 1, -10.5),
            make_debit_row(1, "007", 1, 20.25),
            make_debit_row(4, "7", 2, 5.0),
            make_debit_row(1, "7", 3, 99.0),
        ],
        box_usage=[
            *(
                make_usage_row(1, "A", 0, 100.75),
                make_usage_row(1, "A", 65, 50),
                make_usage_row(1, "B", 21, 7),
            ),
            *(
                make_usage_row(2, "A", 20, 40),
                make_usage_row(2, "A", 22, -40),
                make_usage_row(3, "A", 3, 8),
                make_usage_row(3, "B", 27, 1),
            ),
        ],
        tier_snapshot=[
            *(
                make_snapshot_row(1, 0, "Lv_1"),
                make_snapshot_row(1, 0, "Lv_3"),
                make_snapshot_row(1, ANCHOR_1M, "Lv_5"),
            ),
            *(
                make_snapshot_row(2, ANCHOR_1M, "Lv_5"),
                make_snapshot_row(3, 20, "Lv_10"),
                make_snapshot_row(4, 0, "Lv_7", country="KR"),
            ),
        ],
        prior_store=[make_stored_entry("box", "A")],
        name_overrides=[("box", "A", 'The "A" \\ 箱')],
    )


def test_buyer_totals(spark, shop):
    assert collect_sorted_rows(plans.buyer_totals(spark, shop)) == [
        ("box", "A", 1, day(0), 0, 65, 2, 150),
        ("box", "A", 2, day(20), 20, 22, 2, 0),
        ("box", "A", 3, day(3), 3, 3, 1, 8),
        ("box", "B", 1, day(21), 1, 1, 1, 7),
        ("box", "B", 3, day(27), 7, 7, 1, 1),
        ("spin", "7", 1, day(1), 1, 1, 1, 30.75),
        ("spin", "7", 4, day(2), 2, 2, 1, 5),
    ]


def test_refresh_counts(spark, shop):
    assert collect_sorted_rows(plans.refresh_counts(spark, shop)) == [
        ("box", 2, 1, 0, 1, day(20), day(CUTOFF_DAY)),
        ("spin", 1, 0, 1, 0, day(0), day(2)),
    ]


def test_launch_votes(spark, shop):
    assert collect_sorted_rows(audits.launch_votes(spark, shop)) == [
        ("box", "A", day(0), 2, day(0), day(1), 1, 0),
        ("box", "A", day(10), 1, day(70), day(70), 2, 10),
        ("box", "B", day(20), 2, day(20), day(106), 1, 0),
        ("spin", "7", day(0), 2, day(0), day(2), 1, 0),
    ]


def test_market_user_gate(spark, shop):
    assert collect_sorted_rows(audits.market_user_gate(spark, shop)) == [
        ("box", "A", 3, 158, 2, 150, 3, 158),
        ("box", "B", 2, 8, 1, 1, 2, 8),
        ("spin", "7", 2, 35.75, 1, 30.75, 1, 30.75),
    ]


def test_export_report_json(spark, shop):
    report_rows = collect_sorted_rows(plans.export_report_json(spark, shop))
    assert {row[8:] for row in report_rows} == {("2024-06-28", "2024-06-30 09:00")}
    assert [row[3:8] for row in report_rows if row[2] == 'The "A" \\ 箱'] == [
        ("npu", "", "", 1, 60),
        ("period", "total", "Lv_1", 1, 999),
        ("ret", "", "", 0, 30),
        ("total", "", "", 4, 300),
    ]
    assert [
        row[3:8] for row in report_rows if row[1] == "7" and row[4] in ("0", "total")
    ] == [
        ("1m", "total", "Lv_5", 1, 30),
        ("3m", "total", "Non-Paid", 1, 30),
        ("npu_dn", "0", "", 0, 0),
        ("period", "total", "Lv_3", 1, 30),
        ("ret_dn", "0", "", 0, 0),
    ]


def test_anchor_date_coverage(spark, shop):
    assert collect_sorted_rows(audits.anchor_date_coverage(spark, shop)) == [
        (day(ANCHOR_3M), 2, 0, 0, 0),
        (date(2024, 1, 31), 1, 0, 0, 0),
        (day(ANCHOR_1M), 2, 2, 2, 0),
        (day(0), 2, 2, 1, 1),
        (date(2024, 3, 31), 1, 0, 0, 0),
        (day(20), 1, 1, 1, 0),
    ]


def test_kpi_spend_reconciliation(spark, shop):
    assert collect_sorted_rows(audits.kpi_spend_reconciliation(spark, shop)) == [
        ("box", "A", 4, 300, 2, 150, -2, -150, 0.5, True),
        ("box", "B", None, None, 1, 1, None, None, None, True),
        ("spin", "7", 2, 80, 1, 30, -1, -50, 0.375, True),
    ]


def test_payer_mix_by_launch_month(spark, warehouse_of):
    box_kpi_rows = make_kpi_rows(
        "Old", [-360], launch=-360, total_amount=70.0
    ) + make_kpi_rows("Late", [20], launch=20)
    box_kpi_rows += make_kpi_rows("b", [0], total_amount=100.5, new_amount=50.0)
    box_kpi_rows += make_kpi_rows(
        "C", [9], launch=9, total_amount=100.0, return_amount=20.0
    )
    assert collect_sorted_rows(
        analysis.payer_mix_by_launch_month(spark, warehouse_of(box_kpi=box_kpi_rows))
    ) == [
        ("box", date(2023, 3, 1), 1, 70, 0, 0, 0, 0, "Old", None),
        ("box", MARCH, 2, 200, 50, 20, 0.25, 0.1, "C", 70),
        ("box", APRIL, 1, 0, 0, 0, None, None, "Late", None),
    ]


def test_kpi_daily_increments(spark, shop):
    assert collect_sorted_rows(
        analysis.kpi_daily_increments(spark, shop).filter("family = 'spin'")
    ) == [
        ("spin", "7", "JP", day(0), True, 3, 50.5, 3, 50.5),
        ("spin", "7", "JP", day(1), False, 3, 50.5, 0, 0),
        ("spin", "7", "JP", day(2), True, 2, 80, -1, 29.5),
    ]


def test_buyer_cohort_retention(spark, shop):
    assert collect_sorted_rows(analysis.buyer_cohort_retention(spark, shop)) == [
        (MARCH, 0, 3, 3, 143.75, 1, 143.75 / 3),
        (MARCH, 1, 3, 2, 8, 2 / 3, 151.75 / 3),
        (MARCH, 2, 3, 1, 50, 1 / 3, 201.75 / 3),
        (MARCH, 3, 3, 0, 0, 0, 201.75 / 3),
        (APRIL, 0, 1, 1, 0, 1, 0),
        (APRIL, 1, 1, 0, 0, 0, 0),
        (APRIL, 2, 1, 0, 0, 0, 0),
    ]


def test_tier_migration(spark, shop):
    assert collect_sorted_rows(
        analysis.tier_migration(spark, shop).filter("family = 'box'").drop("family")
    ) == [
        ("A", "1m", "Lv_5", "Lv_3", 1, 150, 0.5, "down"),
        ("A", "1m", "Lv_5", "Non-Paid", 1, 0, 0.5, "down"),
        ("A", "3m", "Non-Paid", "Lv_3", 1, 150, 0.5, "up"),
        ("A", "3m", "Non-Paid", "Non-Paid", 1, 0, 0.5, "same"),
        ("B", "1m", "Non-Paid", "Lv_10", 1, 1, 1, "unknown"),
        ("B", "3m", "Non-Paid", "Lv_10", 1, 1, 1, "unknown"),
    ]


def test_next_product_flow(spark, shop):
    assert collect_sorted_rows(analysis.next_product_flow(spark, shop)) == [
        ("box", "A", "box", "B", 1, 24, 0.5),
        ("box", "A", "spin", "7", 1, 1, 0.5),
        ("spin", "7", "box", "B", 1, 20, 1),
    ]
