"""Tests for streaming tables with out-of-order data and mid-batch failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from launchlens import streaming
from launchlens.operators.purchases import build_date_filter
from launchlens.sources.schemas import SCHEMAS
from launchlens.sources.tables import KeyedTable
from launchlens.streaming import sql
from launchlens.streaming.live_table import BATCH_BYTES_SETTING
from launchlens.streaming.products import (
    get_first_day_table,
    start_box_payer_curve_stream,
    start_daily_box_spend_stream,
    start_spin_summary_stream,
)
from launchlens.streaming.users import (
    start_cross_family_days_stream,
    start_current_tier_stream,
    start_tier_crossings_stream,
)
from tests.stated_results import REFERENCE_QUERIES
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    temporary_session_setting,
)
from tests.warehouses import (
    day,
    make_debit_row,
    make_kpi_rows,
    read_table,
    make_snapshot_row,
    make_usage_row,
    write_table,
)

# Maps each job to its (streaming, static) input tables.
INPUTS = {
    streaming.stream_spin_summary: (["spin_kpi"], []),
    streaming.stream_box_payer_curve: (["box_kpi"], []),
    streaming.stream_box_tier_cube: (["box_usage"], ["box_kpi", "tier_snapshot"]),
    streaming.stream_daily_box_spend: (["box_usage"], []),
    streaming.stream_spin_buyer_totals: (["spin_ledger"], ["spin_kpi"]),
    streaming.stream_cross_family_days: (["spin_ledger", "box_usage"], []),
    streaming.stream_current_tier: (["tier_snapshot"], []),
    streaming.stream_tier_crossings: (["spin_ledger"], []),
}


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests write rows to."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self.table = table
        self.folder = parent_dir / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, rows):
        """Write rows to a hidden file, then rename it so a running stream never reads a partial file."""
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        write_table(self.folder / f"_{filename}", self.table, rows)
        (self.folder / f"_{filename}").rename(self.folder / filename)


def shuffle_and_split(folder, table):
    rows = read_table(folder, table)
    random.Random(1).shuffle(rows)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def crash_after_first_write(run_stream, monkeypatch):
    """Run a micro-batch that fails after its first upsert, before the batch is committed to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, df, label):
        original_upsert(table, df, label)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        with pytest.raises(StreamingQueryException):
            run_stream()


@pytest.mark.parametrize("job", INPUTS)
def test_stream_handles_out_of_order_rows_and_recovers_from_crash_after_write(
    spark, messy, tmp_path, monkeypatch, job
):
    streaming_tables, static_tables = INPUTS[job]
    for table in static_tables:
        shutil.copy(f"{messy}/{table}.parquet", tmp_path)
    batches_by_source = {
        FileStreamSource(spark, tmp_path, table): shuffle_and_split(messy, table)
        for table in streaming_tables
    }

    def run_stream():
        return job(spark, str(tmp_path), live_folder=f"{tmp_path}/live")

    for source, (first_batch, _) in batches_by_source.items():
        source.deliver(first_batch)
    run_stream()
    for source, (_, second_batch) in batches_by_source.items():
        source.deliver(second_batch)
    crash_after_first_write(run_stream, monkeypatch)
    assert_matches_sql(run_stream(), REFERENCE_QUERIES[job], messy)


def test_partitioned_source_streams_in_place_with_bounded_batches_and_rocksdb_state(
    spark, warehouse_of, tmp_path
):
    folder = warehouse_of(
        tier_snapshot=[
            make_snapshot_row(user, offset, f"Lv_{offset}")
            for user in (1, 2)
            for offset in range(4)
        ]
    )
    source_path = tmp_path / "tier_snapshot.parquet"
    live_path = tmp_path / "live"
    pq.write_to_dataset(
        pq.read_table(f"{folder}/tier_snapshot.parquet"), source_path, ["dt"]
    )
    with temporary_session_setting(spark, BATCH_BYTES_SETTING, "1"):
        tiers_df = streaming.stream_current_tier(spark, str(tmp_path), str(live_path))
    assert_matches_sql(tiers_df, sql.CURRENT_TIERS, folder)
    assert (
        len(list(live_path.glob("progress/commits/[0-9]"))) == 4
        and not (live_path / "staged").exists()
    )
    assert "RocksDBStateStoreProvider" in (live_path / "progress/offsets/0").read_text()


def test_launch_filter_is_pushed_down_to_every_first_day_table_scan(spark, tmp_path):
    first_day_table = get_first_day_table(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [[("A", 1, day(0), 5), ("B", 1, day(9), 5)], [("A", 1, day(0), 2)]]
    ):
        first_day_table.upsert(
            spark.createDataFrame(rows, first_day_table.schema), f"batch-{batch_id}"
        )
    stored_df = first_day_table.read()
    filtered_df = stored_df.filter(
        build_date_filter(stored_df.launch, [day(0), day(3)])
    )
    pushed_filters = [
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 3 and all(
        "LessThanOrEqual(launch" in line for line in pushed_filters
    )
    assert collect_sorted_rows(filtered_df, "product_id", "first_day") == [("A", 2)]


def test_single_file_source_is_split_into_batches_only_once(spark, messy, tmp_path):
    for _ in range(2):
        crossings_df = streaming.stream_tier_crossings(spark, messy, str(tmp_path))
        assert_matches_sql(crossings_df, sql.TIER_CROSSINGS, messy)
        assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3


def test_batch_retry_is_idempotent_and_late_rows_are_stored_separately(
    spark, messy, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "box_usage")
    live_table = start_daily_box_spend_stream(source.stream, str(tmp_path))
    first_batch, second_batch = shuffle_and_split(messy, "box_usage")
    source.deliver(first_batch)
    crash_after_first_write(live_table.catch_up, monkeypatch)
    source.deliver(second_batch)
    live_table.catch_up()
    assert_matches_sql(live_table.read(), sql.DAILY_BOX_SPEND, messy)
    late_purchases = sum(row.late_purchases for row in live_table.read().collect())
    assert spark.read.parquet(f"{tmp_path}/late-rows/*").count() == late_purchases > 0


def test_spin_summary_ignores_arrival_order_and_writes_plain_parquet(
    spark, messy, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "spin_kpi")
    live_table = start_spin_summary_stream(source.stream, str(tmp_path))
    for rows in shuffle_and_split(messy, "spin_kpi"):
        source.deliver(rows)
        live_table.catch_up()
    latest_version_path = max((tmp_path / "table").iterdir())
    assert_matches_sql(
        spark.read.parquet(str(latest_version_path)), sql.CURRENT_SPIN_SUMMARY, messy
    )


def test_cross_family_days_match_regardless_of_stream_arrival_order(spark, tmp_path):
    ledger_source = FileStreamSource(spark, tmp_path, "spin_ledger")
    usage_source = FileStreamSource(spark, tmp_path, "box_usage")
    live_table = start_cross_family_days_stream(
        ledger_source.stream, usage_source.stream, str(tmp_path)
    )
    for ledger_user, usage_user, matched_users in ((1, 2, []), (2, 1, [1, 2])):
        ledger_source.deliver([make_debit_row(ledger_user, "gift", 0, -1.25)] * 2)
        usage_source.deliver([make_usage_row(usage_user, None, 0, 1.75)] * 3)
        live_table.catch_up()
        assert collect_sorted_rows(live_table.read()) == [
            (user, day(0), 2, 3, 2.5, 3) for user in matched_users
        ]


def test_payer_curve_is_recomputed_when_most_frequent_launch_changes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "box_kpi")
    live_table = start_box_payer_curve_stream(source.stream, str(tmp_path))
    unchanged_row = ("Steady", day(0), 0)
    batches = [
        (
            make_kpi_rows("Steady", [0])
            + make_kpi_rows("Box", [0, 1])
            + make_kpi_rows("Box", [9], launch=5),
            [("Box", day(0), 0), ("Box", day(0), 1), unchanged_row],
        ),
        (
            make_kpi_rows("Box", [5, 99], launch=5),
            [("Box", day(5), 0), ("Box", day(5), 4), unchanged_row],
        ),
        (make_kpi_rows("Box", [1, 1, 1], launch=None), [unchanged_row]),
    ]
    for rows, expected in batches:
        source.deliver(rows)
        live_table.catch_up()
        assert (
            collect_sorted_rows(live_table.read(), "product_id", "launch", "d_preset")
            == expected
        )
    assert pq.read_table(max((tmp_path / "table").iterdir()))[
        "product_id"
    ].to_pylist() == ["Box"]


def test_late_debit_moves_tier_crossing_to_earlier_date(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "spin_ledger")
    live_table = start_tier_crossings_stream(source.stream, str(tmp_path))
    batches = [
        (
            [make_debit_row(1, "7", 2, 1200.0), make_debit_row(1, "7", 9, -1800.0)],
            [("Lv_2", day(9), 3000.0)],
        ),
        (
            [make_debit_row(1, "gift", 0, 0.25)],
            [("Lv_2", day(2), 1200.25), ("Lv_3", day(9), 3000.25)],
        ),
    ]
    for rows, expected in batches:
        source.deliver(rows)
        live_table.catch_up()
        assert (
            collect_sorted_rows(
                live_table.read(), "pay_level", "crossed_on", "running_spend"
            )
            == expected
        )


def test_late_snapshot_updates_peak_tier_but_not_current_tier(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "tier_snapshot")
    live_table = start_current_tier_stream(source.stream, str(tmp_path))
    query = live_table.start(every="100 milliseconds")
    try:
        for row in (make_snapshot_row(1, 5, "Lv_2"), make_snapshot_row(1, 0, "Lv_6")):
            source.deliver([row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(live_table.read()) == [
        (1, "JP", day(0), day(5), "Lv_2", "Lv_6")
    ]
