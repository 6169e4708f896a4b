"""Tests for tier tag reconciliation and fuzzy name matching."""

import random
import unicodedata

from launchlens import audits
from launchlens.audits import attribution
from tests.support import get_physical_plan, collect_sorted_rows
from tests.warehouses import (
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


def edit_distance(left, right):
    left, right = (
        unicodedata.normalize("NFKC", name).lower().replace(" ", "")
        for name in (left, right)
    )
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_tier_tags_are_reconciled_against_30_day_debits(spark, warehouse_of):
    ledger = [
        make_debit_row(1, "x", -30, 9e4),
        make_debit_row(1, None, -29, -1000.0),
        make_debit_row(1, "7", 0, 200.0),
        make_debit_row(1, "7", 1, 1000.25),
    ]
    snapshots = [
        make_snapshot_row(1, 0, "Lv_1"),
        make_snapshot_row(1, 0, None),
        make_snapshot_row(1, 1, "Lv_1"),
        make_snapshot_row(2, 0, "Lv_0"),
    ]
    data_dir = warehouse_of(
        spin_ledger=[*ledger, make_debit_row(2, "7", 0, 5.0, direction=1)],
        tier_snapshot=snapshots,
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(audits.tier_tag_reconciliation(spark, data_dir))
    ] == [
        ("Lv_1", "Lv_1", 1, 1, 1200, 0.5),
        ("Lv_1", "Lv_2", 1, 1, 1200.25, 0.5),
        ("Non-Paid", "Non-Paid", 1, 1, 0, 1),
    ]


def test_nearest_names_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(attribution, "MATCHED_PREFIX", 5)
    rng = random.Random(1)
    names, known_names = (
        {"".join(rng.choices("aAｂb 箱😀", k=rng.randint(0, 10))) for _ in range(150)}
        for _ in range(2)
    )
    expected = []
    for name in names:
        distances = {
            candidate: edit_distance(name, candidate) for candidate in known_names
        }
        min_distance = min(distances.values())
        expected += [
            (name, candidate, min_distance)
            for candidate in known_names
            if distances[candidate] == min_distance <= 2
        ]
    input_dfs = (
        spark.createDataFrame([(name,) for name in name_set], "name string")
        for name_set in (names, known_names)
    )
    assert collect_sorted_rows(
        attribution.find_nearest_names(*input_dfs, most_edits=2)
    ) == sorted(expected)


def test_name_variants_are_not_broadcast(spark, warehouse_of):
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("Moss Crate", [0]),
        box_usage=[make_usage_row(1, "Mos Crate", 0, 5)],
    )
    names_df, known_names_df = (
        spark.read.parquet(f"{data_dir}/{table}.parquet").select("product_id")
        for table in ("box_usage", "box_kpi")
    )
    nearest_df = attribution.find_nearest_names(names_df, known_names_df, most_edits=2)
    (join_node,) = [
        node
        for node in get_physical_plan(nearest_df).split("\n\n")
        if "Left keys [1]: [variant" in node
    ]
    assert "Broadcast" not in join_node
    assert collect_sorted_rows(nearest_df) == [("Mos Crate", "Moss Crate", 1)]


def test_misspelled_name_matches_unique_nearest_box_on_sale(spark, warehouse_of):
    boxes = (
        make_kpi_rows("Moss Crate", [0, 10])
        + make_kpi_rows("moss crate", [10, 20], launch=10)
        + make_kpi_rows("Mist Crate", [0, 90])
    )
    usage = [
        make_usage_row(1, "ＭＯＳＳ Crate ", day_offset, 10.75)
        for day_offset in (1, 1, 10, 15, 30)
    ]
    usage += [
        make_usage_row(2, "Mist Crt", 5, None),
        make_usage_row(2, "x" * 5000, 5, 3),
        make_usage_row(2, "Moss Crate", 1, 9),
        make_usage_row(None, "y", 1, 9),
    ]
    usage.append(make_usage_row(2, None, 1, 9))
    assert collect_sorted_rows(
        audits.box_name_matching(spark, warehouse_of(box_kpi=boxes, box_usage=usage))
    ) == [
        ("Mist Crt", "matched", "Mist Crate", 2, 1, 1, 0),
        ("x" * 5000, "unknown", "", None, 1, 1, 3),
        ("ＭＯＳＳ Crate ", "ambiguous", "", 0, 1, 1, 10),
        ("ＭＯＳＳ Crate ", "matched", "Moss Crate", 0, 2, 1, 20),
        ("ＭＯＳＳ Crate ", "matched", "moss crate", 0, 1, 1, 10),
        ("ＭＯＳＳ Crate ", "off_sale", "", 0, 1, 1, 10),
    ]
