"""Tests for the result store across runs: recomputing, retaining and invalidating entries, and resuming backfills."""

import json
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from launchlens import Settings, audits, plans, steps
from launchlens.config import DEFAULT_SETTINGS
from launchlens.plans import refresh
from launchlens.plans.refresh import backfill
from launchlens.plans.report import run_daily
from launchlens.plans.sql import RESUMED_BACKFILL
from launchlens.sources.result_store import ResultStore
from launchlens.sources.schemas import SCHEMAS, SchemaMismatchError
from tests.support import assert_matches_sql, measure_shuffles, collect_sorted_rows
from tests.warehouses import (
    RUN_DAY,
    day,
    make_debit_row,
    make_stored_entry,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)

ACTIVE_SALE_DAYS = [0, RUN_DAY - 3]
FINISHED_SALE_DAYS = [0, RUN_DAY - 4]
TABLES = {
    "spin_kpi": make_kpi_rows(1, ACTIVE_SALE_DAYS)
    + make_kpi_rows(2, FINISHED_SALE_DAYS)
    + make_kpi_rows(3, FINISHED_SALE_DAYS)
    + make_kpi_rows(4, ACTIVE_SALE_DAYS, launch=-1),
    "spin_ledger": [make_debit_row(1, spin, 0, 10.0) for spin in "123"],
    "box_kpi": make_kpi_rows('宝 "Box"', ACTIVE_SALE_DAYS),
    "box_usage": [make_usage_row(1, '宝 "Box"', 0, 20.0)],
    "tier_snapshot": [make_snapshot_row(1, 0, "Lv_1")],
    "prior_store": [
        *(make_stored_entry("spin", spin) for spin in "1245"),
        make_stored_entry("spin", "3", version=7),
    ],
}


@pytest.fixture(scope="module")
def shop(warehouse_of):
    return warehouse_of(**TABLES)


def create_warehouse_without(warehouse_of, *tables):
    data_dir = warehouse_of(**TABLES)
    for table in tables:
        Path(data_dir, f"{table}.parquet").unlink()
    return data_dir


def load_tables(spark, data_dir):
    return {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in SCHEMAS}


def get_total_cell(row):
    return json.loads(row.level).get("period", {}).get("total", {}).get("Lv_1")


def test_refresh_recomputes_only_active_or_missing_products(spark, shop, tmp_path):
    prior_store_bytes = Path(shop, "prior_store.parquet").read_bytes()
    first_run_rows = plans.incremental_refresh(
        spark, shop, store_folder=str(tmp_path)
    ).collect()
    assert {
        row.product_id: (row.origin, get_total_cell(row)) for row in first_run_rows
    } == {
        "1": ("fresh", {"u": 1, "uc": 10}),
        "2": ("stored", {"u": 1, "uc": 999}),
        "3": ("fresh", {"u": 1, "uc": 10}),
        "4": ("fresh", None),
        "5": ("stored", {"u": 1, "uc": 999}),
        '宝 "Box"': ("fresh", {"u": 1, "uc": 20}),
    }
    audit_df = audits.stale_store_audit(spark, shop, store_folder=str(tmp_path))
    assert collect_sorted_rows(
        audit_df.filter(col("stale")), "product_id", "will_refresh"
    ) == [("2", False), ("5", False)]
    worklist_df = plans.refresh_worklist(spark, shop, store_folder=str(tmp_path))
    assert collect_sorted_rows(worklist_df, "product_id") == [
        ("1",),
        ("4",),
        ('宝 "Box"',),
    ]
    second_run_rows = plans.incremental_refresh(
        spark, shop, store_folder=str(tmp_path)
    ).collect()
    assert sorted(row[:2] + row[3:] for row in second_run_rows) == sorted(
        row[:2] + row[3:] for row in first_run_rows
    )
    assert {row.product_id for row in second_run_rows if row.origin == "fresh"} == {
        "1",
        "4",
        '宝 "Box"',
    }
    assert Path(shop, "prior_store.parquet").read_bytes() == prior_store_bytes


def test_prior_store_is_used_only_for_matching_market(spark, warehouse_of):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(2, FINISHED_SALE_DAYS, country="KR"),
        spin_ledger=[make_debit_row(1, "2", 0, 10.0)],
        tier_snapshot=[make_snapshot_row(1, 0, "Lv_1", country="KR")],
        prior_store=[make_stored_entry("spin", "2")],
    )
    kr_settings = Settings(market="KR")
    assert [
        get_total_cell(row)
        for row in plans.product_report(spark, data_dir, kr_settings).collect()
    ] == [[1, 10]]
    for job in (plans.quick_report, steps.attach_details):
        assert [row.level for row in job(spark, data_dir, kr_settings).collect()] == [
            "{}"
        ]
    assert plans.read_result_store(spark, data_dir, kr_settings).isEmpty()
    prior_entries_df = plans.read_result_store(
        spark, data_dir, Settings(market="KR", prior_store_market="KR")
    )
    assert collect_sorted_rows(prior_entries_df, "spend") == [(999,)]


def test_version_change_invalidates_all_entries_and_logs_warning(spark, shop, caplog):
    with caplog.at_level(logging.WARNING, logger="launchlens"):
        rebuilt_rows = plans.store_version_rebuild(spark, shop).collect()
    assert "version mismatch" in caplog.text
    assert {row.version for row in rebuilt_rows} == {9}
    assert "5" not in {row.product_id for row in rebuilt_rows}
    assert not any("999" in row.level for row in rebuilt_rows)


def test_interrupted_backfill_resumes_after_last_saved_batch(
    spark, shop, tmp_path, monkeypatch
):
    tables = load_tables(spark, shop)
    store = ResultStore(spark, DEFAULT_SETTINGS, str(tmp_path))

    def save_then_fail(entries_df):
        ResultStore.save_batch(store, entries_df)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "save_batch", save_then_fail)
        backfill(tables, store, {"spin": 3, "box": 1})
    assert collect_sorted_rows(store.read(), "product_id") == [("1",), ("2",), ("4",)]

    backfill(tables, store, {"spin": 3, "box": 1}, attempt=2)
    assert collect_sorted_rows(store.read(), "product_id", "attempt", "runs") == [
        ("1", 2, 2),
        ("2", 1, 1),
        ("3", 2, 1),
        ("4", 2, 2),
        ('宝 "Box"', 2, 1),
    ]


def test_backfill_batch_writes_only_its_own_entries(spark, warehouse_of, tmp_path):
    spin_ids = range(100, 120)
    data_dir = warehouse_of(
        spin_kpi=[row for spin in spin_ids for row in make_kpi_rows(spin, [0, 1])],
        spin_ledger=[make_debit_row(1, str(spin), 0, float(spin)) for spin in spin_ids],
        tier_snapshot=[make_snapshot_row(1, 0, "Lv_1")],
        prior_store=[make_stored_entry("box", "Old")],
    )
    tables = load_tables(spark, data_dir)
    store = ResultStore(
        spark, Settings(horizon=1), str(tmp_path), tables["prior_store"]
    )
    backfill(tables, store, {"spin": 2, "box": 2})
    assert [
        pq.read_table(edition.path).num_rows
        for edition in store.editions.newest_first()
    ] == [21] + [2] * 10

    for edition in store.editions.superseded():
        shutil.rmtree(edition.path)
    assert len(list(store.editions.newest_first())) == 1
    spend = [row.level["period"]["total"]["Lv_1"].uc for row in store.read().collect()]
    assert sorted(spend) == [*spin_ids, 999]


def test_backfill_scans_ledger_once_across_batches_and_waves(
    spark, warehouse_of, monkeypatch
):
    monkeypatch.setattr(refresh, "BATCHES_PER_WAVE", 2)
    data_dir = warehouse_of(
        spin_kpi=[row for spin in range(1, 6) for row in make_kpi_rows(spin, [0, 1])],
        spin_ledger=[
            make_debit_row(i % 3, str(1 + i % 5), i % 2, 1.0 + i % 5)
            for i in range(30_000)
        ],
        box_kpi=make_kpi_rows("Box", [0, 1]),
        box_usage=[make_usage_row(1, "Box", 1, 20.0)],
        tier_snapshot=[
            make_snapshot_row(user_id, 0, f"Lv_{user_id}") for user_id in range(3)
        ],
    )
    with measure_shuffles(spark) as metrics:
        stored_df = plans.resume_backfill(
            spark, data_dir, batch_sizes={"spin": 1, "box": 1}
        )
    assert 30_000 <= metrics.rows_scanned < 60_000
    assert_matches_sql(stored_df, RESUMED_BACKFILL, data_dir)


def test_settle_store_processes_late_arriving_rows_once_and_only_when_due(
    spark, warehouse_of, tmp_path
):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(1, [0, 10]),
        spin_ledger=[
            make_debit_row(1, "1", 0, 10.0),
            make_debit_row(1, "1", 10, 5.0, lag=46),
        ],
        tier_snapshot=[make_snapshot_row(1, 0, "Lv_1")],
    )
    run_daily(
        load_tables(spark, data_dir),
        ResultStore(spark, Settings(run_date=day(14)), str(tmp_path)),
    )
    for run_day, expected in (
        (56, (day(14), 1, 10)),
        (57, (day(57), 2, 15)),
        (58, (day(57), 2, 15)),
    ):
        settled_df = plans.settle_store(
            spark, data_dir, Settings(run_date=day(run_day)), str(tmp_path)
        )
        assert collect_sorted_rows(settled_df, "computed_on", "runs", "total_uc") == [
            expected
        ]


def test_quick_mode_needs_no_user_level_tables_and_does_not_write_store(
    spark, warehouse_of, tmp_path
):
    data_dir = create_warehouse_without(
        warehouse_of, "spin_ledger", "box_usage", "tier_snapshot", "product_names"
    )
    report_rows = plans.quick_report(
        spark, data_dir, store_folder=str(tmp_path)
    ).collect()
    expected = {
        "1": [1, 999],
        "2": [1, 999],
        "3": None,
        "4": [1, 999],
        '宝 "Box"': None,
    }
    assert {row.name: get_total_cell(row) for row in report_rows} == expected
    assert list(tmp_path.iterdir()) == []


def test_boxes_only_mode_needs_no_ledger_and_preserves_spin_entries(
    spark, shop, warehouse_of, tmp_path
):
    report_rows = plans.boxes_only_report(
        spark,
        create_warehouse_without(warehouse_of, "spin_ledger"),
        store_folder=str(tmp_path),
    ).collect()
    expected = {
        "1": [1, 999],
        "2": [1, 999],
        "3": None,
        "4": [1, 999],
        '宝 "Box"': [1, 20],
    }
    assert {row.product_id: get_total_cell(row) for row in report_rows} == expected
    stored_df = plans.read_result_store(spark, shop, store_folder=str(tmp_path)).filter(
        col("family") == "spin"
    )
    assert collect_sorted_rows(stored_df, "product_id", "spend") == [
        (spin, 999) for spin in "1245"
    ]


def test_rejects_unknown_mode_or_family(spark, shop):
    with pytest.raises(ValueError, match="mode"):
        plans.product_report(spark, shop, mode="fast")
    with pytest.raises(ValueError, match="families"):
        plans.product_report(spark, shop, mode=["crate"])


def test_missing_store_reads_as_empty(spark, warehouse_of):
    assert plans.read_result_store(
        spark, create_warehouse_without(warehouse_of, "prior_store")
    ).isEmpty()


def test_daily_run_is_marked_done_only_after_publishing(spark, shop, tmp_path):
    tables = load_tables(spark, shop)
    output_dir = tmp_path / "site"
    store = ResultStore(
        spark, DEFAULT_SETTINGS, str(tmp_path / "store"), tables["prior_store"]
    )
    with pytest.raises(SchemaMismatchError, match="category_rules"):
        run_daily(
            tables | {"category_rules": tables["name_overrides"]},
            store,
            output_folder=str(output_dir),
        )
    assert not store.is_done() and not output_dir.exists()

    assert run_daily(
        tables, store, output_folder=str(output_dir), generated_at="2024-06-30 07:15"
    )
    assert not run_daily(tables, store, output_folder=str(output_dir))
    assert not ResultStore(
        spark, Settings(run_date=day(RUN_DAY + 1)), store.folder
    ).is_done()
    assert not ResultStore(spark, Settings(market="KR"), store.folder).is_done()

    (file,) = output_dir.glob("json/*/family=box/*.json")
    (line,) = file.read_text("utf-8").splitlines()
    assert line.startswith('{"product_id":"宝 \\"Box\\"","position":1,')
    record = json.loads(line)
    assert (record["spin_type"], record["launch"], record["active"]) == (
        None,
        "2024-03-15",
        True,
    )
    assert (record["cutoff"], record["generated_at"]) == (
        "2024-06-28",
        "2024-06-30 07:15",
    )
    assert record["level"]["period"]["60"] == {"Lv_1": [1, 20]} and record[
        "npu_dn"
    ] == {"0": [0, 0]}


def test_release_audit_reports_each_issue_type(spark, warehouse_of):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(1, [0], total_users=3, total_amount=30.0)
        + make_kpi_rows(2, [1], total_users=1)
        + make_kpi_rows(3, [0]),
        box_kpi=make_kpi_rows("Long", [0, 1], total_amount=5.0)
        + make_kpi_rows("Long", [70], launch=10),
        spin_ledger=[make_debit_row(1, "2", 1, 10.0)],
        tier_snapshot=[make_snapshot_row(1, 1, "Lv_1")],
        product_names=[(3, "2", "Twin")],
        name_overrides=[("spin", "3", "Twin"), ("box", "1", "Misfiled")],
        category_rules=[
            ("box", "relic", "prefix", "Lo"),
            ("box", "other", "suffix", "g"),
            ("spin", "relic", "?", "1"),
        ],
    )
    assert collect_sorted_rows(audits.report_release_audit(spark, data_dir)) == [
        ("frozen_totals", "box", "Long", 5),
        ("no_cube", "spin", "1", 30),
        ("no_curve", "spin", "2", 0),
        ("shared_name", "spin", "2", 0),
        ("shared_name", "spin", "3", 0),
        ("unnamed", "spin", "1", 30),
        ("unused_override", "box", "1", None),
        ("unused_rule", "box", "g", None),
        ("unused_rule", "spin", "1", None),
    ]
