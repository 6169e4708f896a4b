"""Tests comparing approximate, sketch-based jobs with exact results."""

import math
from collections import defaultdict

import pytest

from launchlens import analysis
from launchlens.analysis.sql import ALL_AUDIENCE_OVERLAPS
from launchlens.plans.sql import (
    BUYER_DAILY_SPEND,
    CLASSIFIED_BUYERS,
    REASON_TO_SPIN_ID_EXPR,
)
from tests.support import run_sql
from tests.warehouses import (
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


@pytest.fixture(scope="module")
def crowded(warehouse_of):
    """Build a warehouse with more distinct users and reasons than any sketch can track exactly."""
    audiences = {
        "A": range(20_000),
        "B": range(10_000, 30_000),
        "C": range(28_000, 40_000),
    }
    return warehouse_of(
        box_kpi=[row for box in audiences for row in make_kpi_rows(box, [0, 70])],
        box_usage=[
            make_usage_row(user, box, user % 65, user % 997)
            for box, users in audiences.items()
            for user in users
        ],
        tier_snapshot=[make_snapshot_row(user, 0, "Lv_1") for user in range(40_000)],
        spin_kpi=make_kpi_rows(7, [0]),
        spin_ledger=[
            *(make_debit_row(1, f"note {i}", 1, 1.0) for i in range(30_000)),
            *[make_debit_row(1, "007", 1, 1.0)] * 650,
            *[make_debit_row(1, "rare", 1, 1.0)] * 300,
        ],
    )


@pytest.fixture(params=["messy", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(query, folder, num_key_columns):
    rows = [tuple(row.values()) for row in run_sql(query, folder).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_close_counts(count_pairs):
    errors = [(abs(estimate - count), count) for estimate, count in count_pairs]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_buyer_reach_counts_distinct_users_per_period(spark, folder):
    query = """
        SELECT country, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(dt, '%Y-%m'), strftime(dt, '%Y'), 'all']) AS period FROM box_usage)
        WHERE user_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL"""
    expected = query_exact_results(query, folder, 2)
    actual = {
        row[:2]: row for row in analysis.approx_buyer_reach(spark, folder).collect()
    }
    assert {key: row.purchases for key, row in actual.items()} == {
        key: row_count for key, (row_count, _) in expected.items()
    }
    assert_close_counts(
        (actual[key].approx_buyers, user_count)
        for key, (_, user_count) in expected.items()
    )


def test_cumulative_buyers_are_within_tolerance_and_non_decreasing(spark, folder):
    query = f"""
        SELECT family, product_id, n, sum(spend), count(DISTINCT user_id)
        FROM (SELECT *, unnest(range(day_n, 61)) AS n FROM ({BUYER_DAILY_SPEND})) GROUP BY ALL"""
    expected = query_exact_results(query, folder, 3)
    actual = {
        row[:3]: row
        for row in analysis.approx_cumulative_buyers(spark, folder).collect()
    }
    assert {key: row.spend for key, row in actual.items()} == {
        key: spend for key, (spend, _) in expected.items()
    }
    assert_close_counts(
        (actual[key].approx_users, user_count)
        for key, (_, user_count) in expected.items()
    )
    for (family, product, horizon), row in actual.items():
        assert (
            actual.get((family, product, horizon + 1), row).approx_users
            >= row.approx_users
        )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, folder):
    totals_by_group = query_exact_results(
        f"SELECT family, lv_period, list(total) FROM ({CLASSIFIED_BUYERS}) GROUP BY ALL",
        folder,
        2,
    )
    actual = analysis.approx_spend_quantiles(spark, folder).collect()
    assert {row[:2]: row.buyers for row in actual} == {
        key: len(totals) for key, (totals,) in totals_by_group.items()
    }
    for row in actual:
        (totals,) = totals_by_group[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in totals
            assert (
                sum(total < value for total in totals)
                <= (quantile + 0.005) * len(totals) + 1
            )
            assert (
                sum(total <= value for total in totals)
                >= (quantile - 0.005) * len(totals) - 1
            )


def test_heavy_hitters_include_frequent_reasons_and_exclude_rare_ones(spark, folder):
    query = f"""
        SELECT CAST(date_trunc('month', dt) AS DATE), reason_id, count(*),
               bool_or({REASON_TO_SPIN_ID_EXPR} IN (SELECT CAST(product_id AS VARCHAR) FROM spin_kpi))
        FROM spin_ledger WHERE direction = 0 AND reason_id IS NOT NULL GROUP BY ALL"""
    expected = query_exact_results(query, folder, 2)
    monthly_counts = defaultdict(int)
    for (month, _), (row_count, _) in expected.items():
        monthly_counts[month] += row_count
    actual = {
        row[:2]: row for row in analysis.approx_heavy_reasons(spark, folder).collect()
    }
    assert (
        set(actual)
        >= {
            key
            for key, (row_count, _) in expected.items()
            if row_count >= 0.02 * monthly_counts[key[0]]
        }
        != set()
    )
    for key, row in actual.items():
        row_count, is_known_spin = expected[key]
        assert (row.month_rows, row.known_spin) == (
            monthly_counts[row.month_start],
            bool(is_known_spin),
        )
        assert (
            row_count >= 0.01 * row.month_rows
            and abs(row.approx_rows - row_count) <= 0.005 * row.month_rows
        )


def test_similar_audiences_include_high_jaccard_pairs_and_exclude_low_ones(
    spark, folder
):
    query = f"SELECT family_a, product_a, family_b, product_b, jaccard FROM ({ALL_AUDIENCE_OVERLAPS})"
    expected = {
        pair: jaccard
        for pair, (jaccard,) in query_exact_results(query, folder, 4).items()
    }
    actual = {
        row[:4]: row.approx_jaccard
        for row in analysis.approx_similar_audiences(spark, folder).collect()
    }
    similar_pairs = {pair for pair, jaccard in expected.items() if jaccard >= 0.25}
    assert similar_pairs and len(similar_pairs - set(actual)) <= math.floor(
        len(similar_pairs) / 10
    )
    assert all(
        expected[pair] >= 0.1 and abs(estimate - expected[pair]) <= 0.1
        for pair, estimate in actual.items()
    )
