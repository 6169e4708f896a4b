"""Tests for reading warehouse tables and writing results safely."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, repeat

from launchlens import plans
from launchlens.plans.loads import QUARANTINE, read_loaded_table
from launchlens.plans.report import filter_arrived_before
from launchlens.plans.sql import BOX_TIER_CUBE, LOAD_OUTCOMES, SPIN_TIER_CUBE
from launchlens.session import SMALL_ARROW_BATCH_OPTIONS, override_session_options
from launchlens.sources import workspace
from launchlens.sources.schemas import SchemaMismatchError
from launchlens.sources.tables import VersionedFolder, KeyedTable
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.warehouses import (
    day,
    make_debit_row,
    make_kpi_rows,
    make_snapshot_row,
    make_usage_row,
)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("recorded_launch"), "recorded_launch is missing"),
        (
            lambda df: df.withColumn("dt", col("dt").cast("string")),
            "dt is string, expected date",
        ),
    ],
)
def test_job_raises_on_schema_mismatch(spark, messy, tmp_path, change, complaint):
    change(spark.read.parquet(f"{messy}/spin_kpi.parquet")).write.parquet(
        f"{tmp_path}/spin_kpi.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        plans.spin_summary(spark, str(tmp_path))


@pytest.mark.parametrize("is_there", [False, True], ids=["missing", "unreadable"])
def test_missing_or_unreadable_product_names_logs_warning(
    spark, warehouse_of, caplog, is_there
):
    folder = warehouse_of(
        spin_kpi=make_kpi_rows(1, [0]) + make_kpi_rows(2, [0]),
        name_overrides=[("spin", "1", "First")],
    )
    names_path = Path(folder, "product_names.parquet")
    names_path.unlink()
    if is_there:
        # Deliberately corrupted for the test.
        names_path.write_text("this is not a Parquet file")
    with caplog.at_level(logging.WARNING, logger="launchlens"):
        assert collect_sorted_rows(plans.product_labels(spark, folder), "name") == [
            ("2",),
            ("First",),
        ]
    assert "without product_names" in caplog.text


def test_missing_store_reads_as_empty_but_corrupt_store_raises(spark, warehouse_of):
    folder = warehouse_of(spin_kpi=make_kpi_rows(1, [0]))
    Path(folder, "prior_store.parquet").unlink()
    assert collect_sorted_rows(plans.refresh_worklist(spark, folder)) == [
        ("spin", "1", "new")
    ]
    # Deliberately corrupted for the test.
    Path(folder, "prior_store.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Py4JJavaError, match="prior_store"):
        plans.refresh_worklist(spark, folder)


def test_cubes_from_loaded_partitions_match_reference_sql(spark, messy, tmp_path):
    plans.partitioned_warehouse_load(spark, messy, str(tmp_path))
    reload_outcomes_df = plans.partitioned_warehouse_load(
        spark, messy, str(tmp_path), day(0), day(9)
    )
    assert_matches_sql(reload_outcomes_df, LOAD_OUTCOMES, messy)
    assert_matches_sql(
        plans.spin_tier_cube(spark, messy, loaded_folder=str(tmp_path)),
        SPIN_TIER_CUBE,
        messy,
    )
    assert_matches_sql(
        plans.box_tier_cube(spark, messy, loaded_folder=str(tmp_path)),
        BOX_TIER_CUBE,
        messy,
    )
    assert all(
        "/dt=" in file
        for file in read_loaded_table(spark, str(tmp_path), "box_usage").inputFiles()
    )


def test_load_overwrites_partitions_in_date_range_even_without_new_rows(
    spark, warehouse_of, tmp_path
):
    initial_folder = warehouse_of(
        box_usage=[make_usage_row(1, "Box", offset, 10) for offset in range(4)]
        + [make_usage_row(None, None, 2, 5)]
    )
    updated_folder = warehouse_of(
        box_usage=[make_usage_row(2, "Box", offset, 20) for offset in (0, 1)]
        + [make_usage_row(2, None, 1, 7, country=None)]
    )
    plans.partitioned_warehouse_load(spark, initial_folder, str(tmp_path))
    outcomes_df = plans.partitioned_warehouse_load(
        spark, updated_folder, str(tmp_path), day(1), day(2)
    )
    assert collect_sorted_rows(outcomes_df, "dt", "outcome", "amount") == [
        (day(0), "loaded", 10),
        (day(1), "loaded", 20),
        (day(1), "no_market", 7),
        (day(3), "loaded", 10),
    ]
    assert collect_sorted_rows(
        read_loaded_table(spark, str(tmp_path), "box_usage", QUARANTINE), "user_id"
    ) == [(2,)]


def test_daily_loads_use_one_pruned_scan_and_active_versions_are_not_superseded(
    spark, tmp_path
):
    versions = VersionedFolder(spark, f"{tmp_path}/tier_snapshot")
    paths = []
    for load_id, (start, end) in enumerate(
        [*((offset, offset) for offset in range(30)), (10, 14), (12, 12), (12, 12)]
    ):
        dates = [day(offset) for offset in range(start, end + 1)]
        with versions.publish(f"{dates[0]}_{dates[-1]}") as path:
            pq.write_to_dataset(
                pa.table({"user_id": [load_id] * len(dates), "dt": dates}),
                f"{path}/loaded",
                ["dt"],
            )
        paths.append(path)

    loaded_df = read_loaded_table(spark, str(tmp_path), "tier_snapshot")
    latest_load_ids = [*range(10), 30, 30, 32, 30, 30, *range(15, 30)]
    assert collect_sorted_rows(loaded_df, "dt", "user_id") == [
        (day(offset), load_id) for offset, load_id in enumerate(latest_load_ids)
    ]
    plan = get_physical_plan(loaded_df.filter(col("dt") == day(3)))
    assert (
        plan.count(") Scan parquet") == 1 and "PartitionFilters: [isnotnull(dt" in plan
    )
    assert [version.path for version in versions.superseded()] == [
        *paths[10:15],
        paths[31],
    ]


def test_filter_arrived_before_excludes_later_arrivals(spark, warehouse_of):
    folder = warehouse_of(
        spin_ledger=[
            make_debit_row(1, "7", 0, 1.0, lag=1),
            make_debit_row(2, "7", 0, 1.0, lag=2),
        ],
        tier_snapshot=[make_snapshot_row(1, 1, None), make_snapshot_row(2, 2, None)],
    )
    for table in ("spin_ledger", "tier_snapshot"):
        assert collect_sorted_rows(
            filter_arrived_before(
                spark.read.parquet(f"{folder}/{table}.parquet"), day(2)
            ),
            "user_id",
        ) == [(1,)]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with versions.publish("monday") as first_path:
        Path(first_path).mkdir()
    with pytest.raises(OSError), versions.publish("tuesday") as failed_path:
        Path(failed_path).mkdir()
        raise OSError("disk full")
    assert versions.latest().path == first_path
    with versions.publish("tuesday") as retry_path:
        Path(retry_path).mkdir()
    assert [version.path for version in versions.newest_first()] == [
        retry_path,
        first_path,
    ]
    assert [version.path for version in versions.superseded()] == [
        first_path,
        failed_path,
    ]
    with pytest.raises(ValueError, match="label"), versions.publish("../elsewhere"):
        pass


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_pending=2)
    batches = [
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4), ("c", 5)],
        [("c", 6), ("c", 7)],
        [],
        [("b", None)],
    ]
    expected = []
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), f"write-{batch_id}")
        expected = rows + [row for row in expected if row[0] not in dict(rows)]
        assert collect_sorted_rows(table.read()) == sorted(expected)
    table.upsert(spark.createDataFrame([("a", 99)], schema), "write-1")
    assert collect_sorted_rows(table.read()) == sorted(expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_scratch_save_uses_small_arrow_batches_for_wide_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = spark.range(3000, numPartitions=1).select(repeat(lit("x"), 10_000))
    with override_session_options(
        spark, dict.fromkeys(SMALL_ARROW_BATCH_OPTIONS, "64m")
    ), workspace.ScratchFolder(spark, "test") as scratch:
        assert max(
            collect_sorted_rows(
                scratch.save(wide_df.mapInArrow(get_batch_sizes, "size long"))
            )
        ) < (8 << 20,)


def create_mock_session(master, conf):
    """Return a mock session and the checkpoint directories set on it, since tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_workspace_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = create_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert workspace.new_output_path(session, "store").startswith("hdfs:///work/store-")
    assert checkpoint_dirs == ["hdfs:///work/"]


def test_local_session_creates_checkpoint_dir_when_unset():
    session, checkpoint_dirs = create_mock_session("local[2]", {})
    assert [workspace.get_shared_folder(session)] == checkpoint_dirs and Path(
        checkpoint_dirs[0]
    ).is_dir()


def test_cluster_session_raises_when_checkpoint_dir_is_unset():
    session, _ = create_mock_session("yarn", {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
