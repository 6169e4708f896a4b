"""Tests for tier cube rules on handwritten rows and cube invariants on the sample dataset."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from launchlens import Settings, plans, steps
from launchlens.operators.tiers import by_method
from tests.support import collect_sorted_rows
from tests.warehouses import (
    ANCHOR_1M,
    ANCHOR_3M,
    CUTOFF_DAY,
    day,
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


def get_cells(cube_rows, product_id, method="period"):
    return {
        (row.d_preset, row.pay_level): (row.users, row.total_uc)
        for row in cube_rows
        if (row.product_id, row.method) == (product_id, method)
    }


def get_tier_totals(cube_rows, product_id, method="period"):
    return {
        tier: metrics
        for (horizon, tier), metrics in get_cells(cube_rows, product_id, method).items()
        if horizon == "total"
    }


@pytest.fixture(scope="module")
def shop(warehouse_of):
    fractional_amounts = (1.75, 1.75, -1.0, None)
    return warehouse_of(
        spin_kpi=make_kpi_rows(7, [0, 10]) + make_kpi_rows(8, [0, 10]),
        spin_ledger=[
            *(make_debit_row(1, "7", 0, delta) for delta in fractional_amounts),
            *(
                make_debit_row(1, reason, 0, 1.0)
                for reason in ("008", " 8 ", "8.0", "8x")
            ),
            make_debit_row(1, "8", 0, 100.0, direction=1),
        ],
        box_kpi=[
            *(
                row
                for box in ("Fractions", "Window", "Tiers", "Repeats", "Gate")
                for row in make_kpi_rows(box, [0, 10])
            ),
            *make_kpi_rows("Long", [0, CUTOFF_DAY + 1]),
            *make_kpi_rows("Later", [5, 10], launch=5),
        ],
        box_usage=[
            *(
                make_usage_row(1, "Fractions", 0, amount)
                for amount in fractional_amounts
            ),
            *(
                make_usage_row(1, "Window", day_offset, amount)
                for day_offset, amount in ((-1, 1000), (0, 1), (10, 10), (11, 100))
            ),
            *(
                make_usage_row(1, "Long", day_offset, amount)
                for day_offset, amount in (
                    (2, 10),
                    (60, 20),
                    (61, 40),
                    (CUTOFF_DAY + 1, 80),
                )
            ),
            make_usage_row(3, "Long", 61, 0),
            make_usage_row(2, "Tiers", 0, 5),
            make_usage_row(3, "Repeats", 0, 5),
            make_usage_row(4, "Gate", 0, 5),
            make_usage_row(5, "Gate", 0, 50),
        ],
        tier_snapshot=[
            make_snapshot_row(1, 0, "Lv_1"),
            make_snapshot_row(2, -1, "Lv_3"),
            make_snapshot_row(2, ANCHOR_1M, "Lv_2"),
            *(make_snapshot_row(3, 0, tag) for tag in ("Lv_1", "Lv_4", "Lv_10")),
            *(make_snapshot_row(3, ANCHOR_3M, tag) for tag in ("Lv_10", None)),
            make_snapshot_row(4, 5, "Lv_7"),
            make_snapshot_row(5, 0, "Lv_7", country="KR"),
        ],
    )


@pytest.fixture(scope="module")
def spins(spark, shop):
    return plans.spin_tier_cube(spark, shop).collect()


@pytest.fixture(scope="module")
def boxes(spark, shop):
    return plans.box_tier_cube(spark, shop).collect()


def test_spins_truncate_sum_and_boxes_truncate_each_row(spins, boxes):
    assert get_tier_totals(spins, "7") == {"Lv_1": (1, 4)}
    assert get_tier_totals(boxes, "Fractions") == {"Lv_1": (1, 1)}


def test_counts_only_debits_matching_spin_id(spins):
    assert get_tier_totals(spins, "8") == {"Lv_1": (1, 2)}


def test_sale_window_is_inclusive_and_cells_carry_forward(boxes):
    cells = get_cells(boxes, "Window")
    assert [
        cells[horizon, "Lv_1"][1] for horizon in ("0", "9", "10", "60", "total")
    ] == [1, 1, 11, 11, 11]


def test_days_after_horizon_count_only_in_total(boxes):
    expected = {(str(horizon), "Lv_1"): (1, 10) for horizon in range(2, 60)}
    expected |= {
        ("60", "Lv_1"): (1, 30),
        ("total", "Lv_1"): (1, 70),
        ("total", "Lv_4"): (1, 0),
    }
    assert get_cells(boxes, "Long") == expected


def test_tiers_use_exact_anchor_date(boxes):
    tiers = [
        list(get_tier_totals(boxes, "Tiers", method))
        for method in ("period", "3m", "1m")
    ]
    assert tiers == [["Non-Paid"], ["Non-Paid"], ["Lv_2"]]


def test_snapshots_are_deduplicated_to_highest_tier(boxes):
    assert get_tier_totals(boxes, "Repeats") == {"Lv_4": (1, 5)}
    assert get_tier_totals(boxes, "Repeats", "3m") == {"Non-Paid": (1, 5)}


def test_other_product_anchor_qualifies_buyer_only_with_run_wide_eligibility(
    spark, shop, boxes
):
    assert get_cells(boxes, "Gate") == {}
    assert get_tier_totals(plans.tier_cube_run_gate(spark, shop).collect(), "Gate") == {
        "Non-Paid": (1, 5)
    }


def test_batching_widens_eligibility_and_fans_out_duplicate_snapshots(spark, shop):
    default_batch_rows = plans.batched_tier_cube(spark, shop).collect()
    assert get_tier_totals(default_batch_rows, "Gate") == {"Non-Paid": (1, 5)}
    assert get_tier_totals(default_batch_rows, "Repeats") == {
        "Lv_1": (2, 10),
        "Lv_4": (2, 10),
        "Lv_10": (2, 10),
    }
    single_product_batch_rows = plans.batched_tier_cube(
        spark, shop, batch_sizes={"spin": 1, "box": 1}
    ).collect()
    assert get_tier_totals(single_product_batch_rows, "Gate") == {}


def test_batched_bigint_overflow_returns_null_and_keeps_row(spark, warehouse_of):
    duplicate_snapshots = [
        make_snapshot_row(1, day_offset, "Lv_1")
        for day_offset in (0, ANCHOR_3M, ANCHOR_1M)
    ] * 1000
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("Box", [0]),
        box_usage=[make_usage_row(1, "Box", 0, 1e10)],
        tier_snapshot=duplicate_snapshots,
    )
    assert get_tier_totals(
        plans.batched_tier_cube(spark, data_dir).collect(), "Box"
    ) == {"Lv_1": (10**9, None)}


def test_batched_spend_stays_exact_beyond_double_precision(spark, warehouse_of):
    duplicate_snapshots = [
        make_snapshot_row(1, day_offset, "Lv_1")
        for day_offset in (0, ANCHOR_3M, ANCHOR_1M)
    ] * 20_001
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("Box", [0]),
        box_usage=[make_usage_row(1, "Box", 0, 3001)],
        tier_snapshot=duplicate_snapshots,
    )
    assert get_tier_totals(
        plans.batched_tier_cube(spark, data_dir).collect(), "Box"
    ) == {"Lv_1": (20_001**3, 3001 * 20_001**3)}


def test_scan_bounds_cover_selected_products_and_default_to_cutoff(spark, shop):
    assert collect_sorted_rows(steps.scan_bounds(spark, shop, products=["Later"])) == [
        ("box", day(5), day(10)),
        ("spin", day(CUTOFF_DAY), day(CUTOFF_DAY)),
    ]


def test_cube_cells_sort_lexicographically_and_curve_points_numerically(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("Box", [0, 2, 10]) + make_kpi_rows("Box", [11], launch=1),
        box_usage=[make_usage_row(1, "Box", 2, 5)],
        tier_snapshot=[make_snapshot_row(1, 0, "Lv_1")],
    )
    rows = collect_sorted_rows(
        steps.order_detail_rows(spark, data_dir, Settings(horizon=10)),
        "detail",
        "position",
        "d_preset",
    )
    assert [preset for detail, _, preset in rows if detail == "npu_dn"] == [
        "0",
        "2",
        "10",
    ]
    assert [preset for detail, _, preset in rows if detail == "level"] == [
        "10",
        *"23456789",
        "total",
    ] * 3
    assert collect_sorted_rows(steps.align_to_launch(spark, data_dir), "day_n") == [
        (0,),
        (2,),
        (10,),
    ]


def test_prelaunch_spend_appears_only_in_unfiltered_total(spark, shop):
    cells = get_cells(plans.cube_from_daily_rows(spark, shop).collect(), "Window")
    assert [cells[horizon, "Lv_1"] for horizon in ("0", "60", "total")] == [
        (1, 1),
        (1, 111),
        (1, 1111),
    ]


def test_cutoff_horizon_and_products_are_configurable(spark, shop):
    cube_df = plans.box_tier_cube(
        spark, shop, Settings(fixed_cutoff=day(60), horizon=2), products=["Long"]
    )
    assert collect_sorted_rows(
        cube_df.filter(col("method") == "period"), "product_id", "d_preset", "total_uc"
    ) == [
        ("Long", "2", 10),
        ("Long", "total", 30),
    ]


def test_tier_rollup_matches_buyer_level_aggregation(spark, messy):
    expected_df = (
        by_method(steps.expand_horizons(spark, messy))
        .groupBy("family", "product_id", "method", "d_preset", "pay_level")
        .agg(count("*"), F.sum("spend").cast("long"))
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(
        steps.tier_rollup(spark, messy)
    )


@pytest.fixture(scope="module")
def sample_cube(spark, sample):
    return plans.box_tier_cube(spark, sample).collect()


def test_buyer_counts_are_non_decreasing_across_horizons(sample_cube):
    series = defaultdict(dict)
    for row in sample_cube:
        horizon = 61 if row.d_preset == "total" else int(row.d_preset)
        series[row.product_id, row.method, row.pay_level][horizon] = row.users
    for users_by_horizon in series.values():
        counts = [
            users_by_horizon[horizon] for horizon in range(min(users_by_horizon), 62)
        ]
        assert counts == sorted(counts) and counts[0] > 0


def test_buyer_and_spend_totals_match_across_methods(sample_cube):
    totals = defaultdict(Counter)
    for row in sample_cube:
        totals[row.method][row.product_id, row.d_preset, "users"] += row.users
        totals[row.method][row.product_id, row.d_preset, "spend"] += row.total_uc
    assert totals["period"] == totals["3m"] == totals["1m"]


def test_product_cube_is_independent_of_other_selected_products(
    spark, sample, sample_cube
):
    selected_ids = sorted({row.product_id for row in sample_cube})[::7]
    subset_rows = plans.box_tier_cube(spark, sample, products=selected_ids).collect()
    assert sorted(subset_rows) == sorted(
        row for row in sample_cube if row.product_id in selected_ids
    )
