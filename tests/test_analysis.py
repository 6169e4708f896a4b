"""Tests for analyses and audits on datasets small enough to verify by hand, mostly with non-default parameters."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from launchlens import Settings, analysis, audits, plans
from tests.support import collect_sorted_rows
from tests.warehouses import (
    ANCHOR_1M,
    CUTOFF_DAY,
    day,
    make_debit_row,
    make_stored_entry,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


@pytest.fixture(scope="module")
def shop(warehouse_of):
    """Build a warehouse where users 1 to 4 spend 10, 10, 20 and 60 on A. Users 1 and 2 then buy B, and user 1 also buys C."""
    return warehouse_of(
        box_kpi=make_kpi_rows("A", [0, 9])
        + make_kpi_rows("B", [0, 9])
        + make_kpi_rows("C", [5, 9], launch=5),
        box_usage=[
            make_usage_row(1, "A", 0, 10),
            make_usage_row(2, "A", 0, 10, lag=3),
            make_usage_row(3, "A", 1, 20),
            make_usage_row(4, "A", 2, 60),
            make_usage_row(1, "B", 1, 40),
            make_usage_row(2, "B", 7, 5),
            make_usage_row(1, "C", 7, 1),
        ],
        tier_snapshot=[
            *(make_snapshot_row(user_id, 0, "Lv_2") for user_id in range(1, 6)),
            make_snapshot_row(4, ANCHOR_1M, "Lv_5"),
        ],
        prior_store=[
            make_stored_entry("box", "A")
            | {"level": {"period": {"total": {"Lv_2": {"u": 4, "uc": 100}}}}}
        ],
    )


def test_concentration_handles_tied_totals(spark, shop):
    row = (
        analysis.spend_concentration(spark, shop)
        .filter(col("product_id") == "A")
        .first()
    )
    assert row[2:] == pytest.approx((4, 100, 10, 60, 60, 0.6, 0.4))


def test_tied_spenders_are_ordered_by_id(spark, shop):
    top_spenders_df = analysis.top_spenders(spark, shop, top=3).filter(
        col("product_id") == "A"
    )
    assert collect_sorted_rows(
        top_spenders_df, "position", "user_id", "spend_share"
    ) == [(1, 4, 0.6), (2, 3, 0.2), (3, 1, 0.1)]


def test_products_with_equal_spend_share_a_pace_rank(spark, shop):
    ranking_df = analysis.launch_pace_ranking(spark, shop, horizons=[1, 200])
    assert collect_sorted_rows(
        ranking_df, "product_id", "horizon", "total_uc", "pace_rank", "peers"
    ) == [
        ("A", 1, 40, 1, 3),
        ("B", 1, 40, 1, 3),
        ("C", 1, 0, 3, 3),
    ]


def test_trailing_buyer_count_excludes_buyers_outside_window(spark, shop):
    activity_df = analysis.daily_market_activity(
        spark, shop, Settings(fixed_cutoff=day(10)), trailing_days=3
    ).orderBy("dt")
    assert [
        (row.products_on_sale, row.buyers_3d) for row in activity_df.collect()
    ] == list(zip([2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 0], [2, 3, 4, 3, 1, 0, 0, 2, 2, 2, 0]))


def test_payer_is_returning_only_when_gap_exceeds_lapse_days(spark, shop):
    curves_df = analysis.payer_status_curve(spark, shop, lapse_days=6).filter(
        col("d_preset") == 60
    )
    assert collect_sorted_rows(curves_df, "product_id", "status", "users", "spend") == [
        ("A", "new", 4, 100),
        ("B", "continuing", 1, 40),
        ("B", "returning", 1, 5),
        ("C", "continuing", 1, 1),
    ]


def test_audience_groups_are_connected_components_of_similar_products(spark, shop):
    overlaps_df = analysis.product_buyer_overlap(spark, shop, min_shared=1)
    assert collect_sorted_rows(
        overlaps_df, "product_a", "product_b", "jaccard", "lift"
    ) == [
        ("A", "B", 0.5, 1),
        ("A", "C", 0.25, 1),
        ("B", "C", 0.5, 2),
    ]
    groups_df = analysis.audience_groups(spark, shop, min_similarity=0.5)
    assert collect_sorted_rows(groups_df, "product_id", "group_product", "links") == [
        ("A", "A", 1),
        ("B", "A", 2),
        ("C", "A", 1),
    ]


def test_tier_mix_projection_applies_observed_transition_rates(spark, warehouse_of):
    march_end, april_end = 16, 46
    tags = {1: ("Lv_1", "Lv_1"), 2: ("Lv_1", "Lv_3")}
    snapshots = [
        make_snapshot_row(user_id, snapshot_day, tag)
        for user_id in tags
        for snapshot_day, tag in zip((march_end, april_end), tags[user_id])
    ]
    data_dir = warehouse_of(tier_snapshot=snapshots)
    may_settings = Settings(run_date=date(2024, 5, 10))
    projection_df = analysis.tier_mix_projection(
        spark, data_dir, may_settings, months=2
    ).filter(col("expected_users") > 0)
    assert collect_sorted_rows(
        projection_df, "months_ahead", "pay_level", "expected_users"
    ) == [
        (0, "Lv_1", 1),
        (0, "Lv_3", 1),
        (1, "Lv_1", 0.5),
        (1, "Lv_3", 1.5),
        (2, "Lv_1", 0.25),
        (2, "Lv_3", 1.75),
    ]


@pytest.mark.parametrize(("lag_days", "late_rows"), [(3, 1), (4, 0)])
def test_late_arrival_audit_uses_configured_lag(spark, shop, lag_days, late_rows):
    first_day = (
        audits.late_arrival_audit(spark, shop, Settings(lag_days=lag_days))
        .orderBy("dt")
        .first()
    )
    assert (first_day.row_count, first_day.late_rows, first_day.lag_99) == (
        2,
        late_rows,
        3,
    )


def test_stale_store_audit_counts_missing_cube_cells(spark, shop):
    (row,) = audits.stale_store_audit(spark, shop, Settings(horizon=0)).collect()
    assert row[2:] == (1, 0, 6, 0, True, False)


def test_tier_at_purchase_uses_highest_tier_from_latest_snapshot_day(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("A", [0, 9]),
        box_usage=[
            make_usage_row(1, "A", event_day, amount)
            for event_day, amount in ((0, 1), (2, 10), (4, 100), (5, 1000))
        ],
        tier_snapshot=[
            make_snapshot_row(1, *snapshot)
            for snapshot in ((1, "Lv_5"), (5, "Lv_1"), (5, "Lv_2"), (3, "Lv_7", "KR"))
        ],
    )
    assert collect_sorted_rows(
        analysis.tier_at_purchase(spark, data_dir),
        "pay_level",
        "buyer_days",
        "spend",
        "max_age_days",
    ) == [
        ("Lv_2", 1, 1000, 0),
        ("Lv_5", 2, 110, 3),
    ]


def test_spend_based_tiers_normalize_spend_to_monthly_rate(spark, warehouse_of):
    # Spending 500 in ten days scales to 1,500 a month. December to February spend totals 9,900, including 900 in February.
    spend_by_day = {
        0: 100.0,
        9: 400.0,
        10: 7e4,
        -1: 7e4,
        ANCHOR_1M: 900.0,
        -105: 9000.0,
        -106: 7e4,
    }
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("A", [0, 9]),
        box_usage=[make_usage_row(1, "A", 3, 25)],
        spin_ledger=[
            make_debit_row(1, "gift", event_day, amount)
            for event_day, amount in spend_by_day.items()
        ],
    )
    assert collect_sorted_rows(
        analysis.spend_based_tier_totals(spark, data_dir),
        "method",
        "pay_level",
        "users",
        "total_uc",
    ) == [
        ("1m", "Lv_1", 1, 25),
        ("3m", "Lv_3", 1, 25),
        ("period", "Lv_2", 1, 25),
    ]


def test_tier_history_has_one_row_per_contiguous_tier_interval(spark, warehouse_of):
    tags = {0: "Lv_1", 3: "Lv_1", 5: None, 6: "Lv_0", 9: "Lv_1"}
    data_dir = warehouse_of(
        tier_snapshot=[
            make_snapshot_row(1, snapshot_day, tag)
            for snapshot_day, tag in tags.items()
        ]
    )
    assert [
        row[2:] for row in collect_sorted_rows(analysis.tier_history(spark, data_dir))
    ] == [
        (day(0), day(5), day(3), "Lv_1", None, 2),
        (day(5), day(9), day(6), "Non-Paid", "Lv_1", 2),
        (day(9), None, day(9), "Lv_1", "Non-Paid", 1),
    ]


def test_penetration_is_the_share_of_launch_day_users_who_bought(spark, shop):
    assert [
        row[1:] for row in collect_sorted_rows(analysis.tier_penetration(spark, shop))
    ] == [
        ("A", "Lv_2", 5, 4, 100, 0.8, 25),
        ("B", "Lv_2", 5, 2, 45, 0.4, 22.5),
    ]


def test_category_rollup_counts_distinct_buyers_across_products(spark, warehouse_of):
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("Car A", [0, 9])
        + make_kpi_rows("Car B", [5, 9], launch=5)
        + make_kpi_rows("Hat", [0, 9]),
        box_usage=[
            make_usage_row(1, "Car A", 5, 10),
            make_usage_row(1, "Car B", 5, 30),
            make_usage_row(1, "Hat", 5, 40),
        ],
        tier_snapshot=[
            make_snapshot_row(1, 0, "Lv_1"),
            make_snapshot_row(1, 5, "Lv_2"),
        ],
        category_rules=[
            ("box", "vehicle", "prefix", "Car"),
            ("box", "vehicle", "suffix", "A"),
        ],
    )
    assert collect_sorted_rows(analysis.category_tier_rollup(spark, data_dir)) == [
        ("all", "Lv_1", 2, 1, 50, 1, 0.625),
        ("all", "Lv_2", 1, 1, 30, 1, 0.375),
        ("other", "Lv_1", 1, 1, 40, 1, 1.0),
        ("vehicle", "Lv_1", 1, 1, 10, 1, 0.25),
        ("vehicle", "Lv_2", 1, 1, 30, 1, 0.75),
    ]


def test_upsert_merges_late_arrivals_without_double_counting(spark, warehouse_of):
    usage = [
        make_usage_row(1, "A", 0, 1),
        make_usage_row(1, "A", 1, 10),
        make_usage_row(1, "A", 1, 100, lag=4),
        make_usage_row(1, "A", 5, 1000),
    ]
    upserted_df = plans.buyer_day_upsert(
        spark,
        warehouse_of(box_kpi=make_kpi_rows("A", [0, 9]), box_usage=usage),
        Settings(),
        day(5),
    )
    assert collect_sorted_rows(upserted_df, "dt", "purchases", "spend", "outcome") == [
        (day(0), 1, 1, "kept"),
        (day(1), 2, 110, "updated"),
        (day(5), 1, 1000, "inserted"),
    ]


def test_source_validation_counts_violations_per_check(spark, warehouse_of):
    data_dir = warehouse_of(
        spin_ledger=[
            make_debit_row(1, " 7 ", 0, 1.0),
            make_debit_row(None, "gift", 0, 1.0, direction=2),
        ],
        tier_snapshot=[
            make_snapshot_row(1, 0, tag) for tag in ("Lv_0", "Lv_0", "lv_3", None)
        ],
    )
    assert collect_sorted_rows(
        audits.source_validation(spark, data_dir).filter(col("row_count") > 0)
    ) == [
        ("spin_ledger", "non_numeric_reason", 1, 0.5),
        ("spin_ledger", "null_user_id", 1, 0.5),
        ("spin_ledger", "rows", 2, 1.0),
        ("spin_ledger", "unknown_direction", 1, 0.5),
        ("tier_snapshot", "null_tier_tag", 1, 0.25),
        ("tier_snapshot", "repeated_keys", 3, 0.75),
        ("tier_snapshot", "repeated_rows", 1, 0.25),
        ("tier_snapshot", "rows", 4, 1.0),
        ("tier_snapshot", "unknown_tag", 1, 0.25),
    ]


def test_launch_dates_and_buyers_are_computed_per_market(spark, warehouse_of):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(7, [0, 9])
        + make_kpi_rows(7, [4, 9], launch=4, country="KR"),
        box_kpi=make_kpi_rows("A", [0, 9])
        + make_kpi_rows("A", [4, 9], launch=4, country="KR"),
        spin_ledger=[
            make_debit_row(1, "7", 2, 1.0),
            make_debit_row(1, "7", 5, 10.0),
            make_debit_row(2, "7", 5, 100.0),
        ],
        box_usage=[
            make_usage_row(1, "A", 2, 1),
            make_usage_row(1, "A", 2, 10, country="KR"),
            make_usage_row(2, "A", 5, 100, country="KR"),
        ],
        tier_snapshot=[
            make_snapshot_row(1, 0, "Lv_1"),
            make_snapshot_row(1, 4, "Lv_2", "KR"),
            make_snapshot_row(2, 4, "Lv_2", "KR"),
        ],
    )
    summary_df = plans.all_market_summary(spark, data_dir).filter(
        col("family") == "box"
    )
    assert collect_sorted_rows(summary_df, "country", "launch_lag", "markets") == [
        ("JP", 0, 2),
        ("KR", 4, 2),
    ]

    def collect_period_totals(cube_df):
        totals_df = cube_df.filter(
            (col("method") == "period") & (col("d_preset") == "total")
        )
        return collect_sorted_rows(
            totals_df, "country", "pay_level", "users", "total_uc"
        )

    assert collect_period_totals(plans.all_market_box_cube(spark, data_dir)) == [
        ("JP", "Lv_1", 1, 1),
        ("KR", "Lv_2", 1, 100),
    ]
    assert collect_period_totals(plans.all_market_spin_cube(spark, data_dir)) == [
        ("JP", "Lv_1", 1, 11),
        ("KR", "Lv_2", 2, 110),
    ]


def test_four_day_gap_starts_a_rerun(spark, warehouse_of):
    usage = [
        make_usage_row(1, "A", 1, 40),
        make_usage_row(2, "A", 5, 999),
        make_usage_row(1, "A", 7, 4),
        make_usage_row(2, "A", 8, 6),
    ]
    runs_df = analysis.rerun_performance(
        spark,
        warehouse_of(box_kpi=make_kpi_rows("A", [0, 3, 7, 8, 50]), box_usage=usage),
    )
    assert [row[2:] for row in collect_sorted_rows(runs_df)] == [
        (1, day(0), day(3), 1, 40, 0, 0, 1.0),
        (2, day(7), day(8), 2, 10, 1, 4, 0.25),
        (3, day(50), day(50), 0, 0, 0, 0, 0.0),
    ]


def test_monthly_spend_bridge_tracks_lapsed_and_returning_buyer(spark, warehouse_of):
    march_end = 16
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("A", [0, CUTOFF_DAY]),
        box_usage=[
            make_usage_row(1, "A", 0, 10),
            make_usage_row(1, "A", march_end + 1, 30),
            make_usage_row(1, "A", CUTOFF_DAY, 5),
        ],
        tier_snapshot=[make_snapshot_row(1, march_end, "Lv_1")],
    )
    assert collect_sorted_rows(analysis.monthly_spend_bridge(spark, data_dir)) == [
        (date(2024, 3, 1), "Non-Paid", "new", 1, 0, 10, 10),
        (date(2024, 4, 1), "Lv_1", "up", 1, 10, 30, 20),
        (date(2024, 5, 1), "Non-Paid", "lapsed", 1, 30, 0, -30),
        (date(2024, 6, 1), "Non-Paid", "returning", 1, 0, 5, 5),
    ]


def test_payer_survival_treats_active_payers_as_right_censored(spark, warehouse_of):
    days_by_user = {
        1: [0, 31],
        2: [0, 30],
        3: [CUTOFF_DAY - 40, CUTOFF_DAY - 29],
        4: [CUTOFF_DAY - 30],
    }
    usage = [
        make_usage_row(user_id, "A", event_day, 1)
        for user_id, days in days_by_user.items()
        for event_day in days
    ]
    curves_df = analysis.payer_survival(
        spark,
        warehouse_of(box_kpi=make_kpi_rows("A", [0, CUTOFF_DAY]), box_usage=usage),
    )
    assert collect_sorted_rows(curves_df.drop("pay_level")) == [
        ("new", 30, 4, 2, 0, 0.5),
        ("new", 40, 2, 0, 1, 0.5),
        ("new", 60, 1, 1, 0, 0.0),
        ("returning", 30, 1, 1, 0, 0.0),
    ]


def test_debits_consume_credits_fifo_and_never_use_future_credits(spark, warehouse_of):
    credits = [
        make_debit_row(1, "top-up", event_day, amount, direction=1)
        for event_day, amount in ((1, 100.0), (11, 100.0))
    ]
    data_dir = warehouse_of(
        spin_ledger=[
            make_debit_row(1, "7", 0, -40.0),
            *credits,
            make_debit_row(1, "7", 21, 150.0),
        ]
    )
    assert collect_sorted_rows(analysis.currency_balance_aging(spark, data_dir)) == [
        (date(2024, 3, 1), 200, 0, 40, 200, None, 10),
        (date(2024, 4, 1), 0, 150, 0, 50, 2500 / 150, 35),
        (date(2024, 5, 1), 0, 0, 0, 50, None, 66),
        (date(2024, 6, 1), 0, 0, 0, 50, None, 94),
    ]
