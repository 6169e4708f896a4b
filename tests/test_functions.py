"""Tests for row-level transformations."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from launchlens import Settings
from launchlens.operators.products import anchor_dates, parse_name_sheet
from launchlens.operators.purchases import build_date_filter, normalize_reason_id
from launchlens.operators.scaling import log_bucket
from launchlens.operators.tiers import (
    get_market_snapshots,
    tier_sort_key,
    spend_to_tier,
)
from launchlens.sources.schemas import SCHEMAS


def apply_rule(spark, rule, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"dt {data_type}")
    return dict(df.select("dt", rule(col("dt"))).collect())


def test_reason_normalization_strips_only_outer_spaces_and_leading_zeros(spark):
    expected = {
        "7": "7",
        " 007 ": "7",
        "70": "70",
        "000": "0",
        "": None,
        " ": None,
        "-1": None,
        "+7": None,
        None: None,
    }
    assert apply_rule(spark, normalize_reason_id, expected, "string") == expected


def test_sheet_ids_are_parsed_as_decimals_and_truncated(spark):
    valid_ids = {
        "11": "11",
        "012": "12",
        "13.7": "13",
        "1.4E+1": "14",
        "　+15.\n": "15",
        "-.9": "0",
        "-3.5": "-3",
    }
    invalid_ids = [
        "",
        "x",
        "12?",
        "12d",
        "1 2",
        "NaN",
        "Infinity",
        "1e999",
        str(2**63),
        "１２",
        None,
    ]
    rows = [
        (row_number, cell, f"as {cell}")
        for row_number, cell in enumerate([*valid_ids, *invalid_ids], start=3)
    ]
    names = parse_name_sheet(
        spark.createDataFrame(rows, SCHEMAS["product_names"])
    ).collect()
    assert {row.name.removeprefix("as "): row.product_id for row in names} == valid_ids


def test_tier_upper_bounds_are_inclusive(spark):
    expected = {
        0.0: "Non-Paid",
        1200.0: "Lv_1",
        1200.25: "Lv_2",
        60000.0: "Lv_6",
        60001.0: "Lv_7",
    }
    expected |= {-5.0: "Lv_1", None: "Lv_7"}
    assert apply_rule(spark, spend_to_tier, expected, "double") == expected


def test_zero_spend_tags_normalize_to_non_paid(spark):
    expected = {
        None: "Non-Paid",
        "Lv_0": "Non-Paid",
        "Non-Paid": "Non-Paid",
        "Lv_3": "Lv_3",
        "lv_0": "lv_0",
        "": "",
    }
    rows = [
        (user_id, date(2024, 1, 1), "JP", tag) for user_id, tag in enumerate(expected)
    ]
    tiers_df = get_market_snapshots(
        spark.createDataFrame(rows, SCHEMAS["tier_snapshot"]), "JP"
    ).orderBy("user_id")
    assert [row.pay_level for row in tiers_df.collect()] == list(expected.values())


def test_unknown_tags_rank_below_every_tier(spark):
    expected_order = ["", "Lv_10", "lv_3", "Non-Paid", "Lv_1", "Lv_7"]
    tiers_df = spark.createDataFrame(
        [(tier,) for tier in sorted(expected_order)], "tier string"
    )
    assert [
        row.tier for row in tiers_df.orderBy(tier_sort_key(col("tier"))).collect()
    ] == expected_order


def test_month_end_anchors_handle_year_boundaries_and_leap_days(spark):
    expected = {
        date(2024, 5, 31): date(2024, 2, 29),
        date(2024, 2, 1): date(2023, 11, 30),
        None: None,
    }
    launches_df = spark.createDataFrame([(day,) for day in expected], "launch date")
    assert (
        dict(launches_df.select("launch", anchor_dates()["3m"]).collect()) == expected
    )


@pytest.mark.parametrize("offsets", [[], [3], [1, 2, 3, 7, 8], range(0, 40, 3)])
def test_date_filter_matches_only_selected_dates(spark, offsets):
    dates = [date(2024, 2, 1) + timedelta(days=offset) for offset in range(-2, 45)]
    selected_dates = {dates[offset + 2] for offset in offsets}
    assert apply_rule(
        spark,
        lambda date_col: build_date_filter(date_col, selected_dates),
        dates,
        "date",
    ) == {day: day in selected_dates for day in dates}


def test_log_buckets_are_non_decreasing(spark):
    amounts = [-1e15, -3.0, -0.25, 0.0, 0.25, 1.0, 1.25, 1000.0, 1e15]
    buckets = apply_rule(spark, log_bucket, amounts, "double")
    assert [buckets[amount] for amount in amounts] == sorted(buckets.values())


def test_settings_derive_dates_from_run_date():
    settings = Settings(run_date=date(2024, 3, 1))
    assert (settings.cutoff, settings.active_since) == (
        date(2024, 2, 28),
        date(2024, 2, 27),
    )
    assert Settings(fixed_cutoff=date(2020, 1, 1)).cutoff == date(2020, 1, 1)
    with pytest.raises(ValueError, match="horizon"):
        Settings(horizon=-1)
