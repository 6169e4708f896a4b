"""Tests for the command-line interface."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from launchlens.cli import JOBS, main
from launchlens.plans.report import REPORT_TABLES
from tests.support import collect_sorted_rows
from tests.warehouses import make_kpi_rows


@pytest.fixture(scope="module")
def source(warehouse_of):
    data_dir = warehouse_of(
        spin_kpi=make_kpi_rows(1, [0, 1]) + make_kpi_rows(2, [0, 1], country="KR")
    )
    return ["--data", data_dir, "--run-date", "2024-04-01", "--market", "KR"]


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_writes_job_output(spark, source, tmp_path):
    main(["run", "spin_summary", *source, "--output", f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "product_id"
    ) == [("2",)]


def read_published_records(output_dir):
    return [
        json.loads(line)
        for file in output_dir.glob("json/*/*/*.json")
        for line in file.read_text().splitlines()
    ]


def test_quick_mode_publishes_results_backfilled_from_loaded_tables(
    spark, source, tmp_path, capsys
):
    store_args = ["--store", f"{tmp_path}/store"]
    loaded_args = ["--loaded", f"{tmp_path}/loaded"]
    main(["load", *source[:2], *loaded_args])
    main(["backfill", *source, *store_args, *loaded_args, "--spin-batch", "5"])
    main(
        [
            "daily",
            *source,
            *store_args,
            "--output",
            f"{tmp_path}/site",
            "--mode",
            "quick",
        ]
    )
    (record,) = read_published_records(tmp_path / "site")
    assert (record["product_id"], record["cutoff"], record["npu_dn"]) == (
        "2",
        "2024-03-30",
        {"0": [0, 0], "1": [0, 0]},
    )

    capsys.readouterr()
    main(["superseded", *store_args, "--market", "KR"])
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/store/market-KR/00000001-changes-2024-04-01-v8"
    ]


def test_reads_catalog_tables_with_extra_columns(spark, source, tmp_path):
    for table in REPORT_TABLES:
        spark.read.parquet(f"{source[1]}/{table}.parquet").withColumn(
            "note", lit("x")
        ).createGlobalTempView(table)
    daily_args = [
        "daily",
        "--database",
        "global_temp",
        *source[2:],
        "--store",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        main(daily_args)
    main([*daily_args, "--mode", "quick"])
    assert [record["name"] for record in read_published_records(tmp_path)] == ["2"]

    main(
        [
            "run",
            "launch_votes",
            "--database",
            "global_temp",
            *source[2:],
            "--output",
            f"{tmp_path}/votes",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/votes"), "product_id", "votes"
    ) == [("2", 2)]
    with pytest.raises(SystemExit, match="needs --data"):
        main(["run", "stream_spin_summary", "--database", "global_temp", *source[2:]])


def test_rejects_directory_option_unsupported_by_job(source):
    with pytest.raises(SystemExit, match="--store"):
        main(["run", "spin_summary", *source, "--store", "somewhere"])
