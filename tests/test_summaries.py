"""Tests for launch dates, summaries, payer curves and labels using handwritten rows."""

import pytest
from pyspark.sql.functions import col

from launchlens import Settings, plans
from tests.support import collect_sorted_rows
from tests.warehouses import day, make_kpi_rows


@pytest.fixture(scope="module")
def shop(warehouse_of):
    def make_drifting_launch_rows(product):
        rows = make_kpi_rows(product, range(61), total_users=61, new_users=1)
        return rows + [
            row
            for offset in range(61, 107)
            for row in make_kpi_rows(product, [offset], offset - 60, total_users=offset)
        ]

    return warehouse_of(
        spin_kpi=[
            *make_drifting_launch_rows(1),
            *make_kpi_rows(2, [1, 2], new_users=1),
            *make_kpi_rows(
                10, [1], 1, total_users=5, total_amount=1.0, new_users=8, spin_type="z"
            ),
            *make_kpi_rows(10, [1], 1, total_users=5, total_amount=-0.5, new_users=9),
            *make_kpi_rows(
                10,
                [1],
                1,
                total_users=5,
                total_amount=1.75,
                new_users=None,
                spin_type="a",
            ),
            *make_kpi_rows(10, [9], 9, country="KR"),
        ],
        box_kpi=[
            *make_drifting_launch_rows("Long"),
            *make_kpi_rows("Tie", [5, 6], 5),
            *make_kpi_rows("Tie", [7, 8], 4),
            *make_kpi_rows("Other_KR", [0]),
            *make_kpi_rows("Mossling_KR", [0]),
        ],
        product_names=[
            (1, "10", "Header"),
            (3, "1.0", "First"),
            (4, "2", "Old"),
            (5, "2.0", "New"),
            (6, "2", ""),
        ],
        name_overrides=[("spin", "1", "Override"), ("box", "2", "Misfiled")],
        category_rules=[
            ("spin", "outfit", "prefix", "1"),
            ("spin", "gilded", "suffix", "0"),
            ("spin", "relic", "exact", "Override"),
        ],
    )


def test_spin_summary_uses_first_seen_date_as_launch_and_latest_metrics(spark, shop):
    columns = (
        "position",
        "product_id",
        "launch",
        "duration",
        "total_users",
        "total_amount",
        "new_users",
        "spin_type",
    )
    assert collect_sorted_rows(plans.spin_summary(spark, shop), *columns) == [
        (1, "10", day(1), 0, 5, 1, None, "a"),
        (2, "2", day(1), 1, None, None, 1, None),
        (3, "1", day(0), 106, 106, None, None, None),
    ]


def test_box_summary_uses_most_frequent_launch_and_ignores_metrics_after_drift(
    spark, shop
):
    assert collect_sorted_rows(
        plans.box_summary(spark, shop),
        "product_id",
        "launch",
        "last_dt",
        "end_date",
        "total_users",
    ) == [
        ("Long", day(0), day(60), day(106), 61),
        ("Mossling_KR", day(0), day(0), day(0), None),
        ("Tie", day(4), day(8), day(8), None),
    ]


def test_summaries_respect_market_lookback_and_exclusion_settings(spark, shop):
    assert collect_sorted_rows(
        plans.spin_summary(spark, shop, Settings(market="KR")), "product_id"
    ) == [("10",)]
    lookback_settings = Settings(run_date=day(101), lookback_months=2)
    assert collect_sorted_rows(
        plans.spin_summary(spark, shop, lookback_settings), "product_id", "launch"
    ) == [("1", day(100))]
    box_summary_df = plans.box_summary(
        spark, shop, Settings(excluded_suffix="g", allowed_boxes=())
    )
    assert collect_sorted_rows(box_summary_df, "product_id") == [
        ("Mossling_KR",),
        ("Other_KR",),
        ("Tie",),
    ]


def test_payer_curve_excludes_spins_without_launch_day_row(spark, shop):
    curve_df = plans.spin_payer_curve(spark, shop, Settings(horizon=1))
    assert collect_sorted_rows(curve_df, "product_id", "d_preset", "npu_u") == [
        ("1", 0, 1),
        ("1", 1, 1),
        ("10", 0, None),
    ]


def test_payer_curve_respects_cutoff_and_product_filter(spark, shop):
    curve_df = plans.box_payer_curve(
        spark, shop, Settings(fixed_cutoff=day(7)), products=["Tie"]
    )
    assert collect_sorted_rows(curve_df, "product_id", "d_preset") == [("Tie", 3)]


def test_labels_prefer_name_overrides_and_match_category_rules_on_product_id(
    spark, shop
):
    spin_labels_df = plans.product_labels(spark, shop).filter(col("family") == "spin")
    assert collect_sorted_rows(
        spin_labels_df,
        "product_id",
        "name",
        "name_source",
        "cat_outfit",
        "cat_gilded",
        "cat_relic",
    ) == [
        ("1", "Override", "override", True, False, False),
        ("10", "10", "id", True, True, False),
        ("2", "New", "sheet", False, False, False),
    ]
