"""Tests for publishing the report to catalog tables and diffing two report versions."""

import pytest

from launchlens import plans
from launchlens.plans.publishing import diff_reports
from launchlens.plans.report import REPORT_SCHEMA
from launchlens.sources.schemas import SCHEMAS, SchemaMismatchError
from tests.support import collect_sorted_rows
from tests.warehouses import day, make_kpi_rows, make_snapshot_row, make_usage_row


def test_publish_overwrites_tables_on_success_and_preserves_them_on_failure(
    spark, warehouse_of, tmp_path
):
    buyer_tables = {
        "box_usage": [make_usage_row(1, "A", 59, 70)],
        "tier_snapshot": [make_snapshot_row(1, 0, "Lv_2")],
    }
    data_dir = warehouse_of(
        box_kpi=make_kpi_rows("A", [0, 2, 10, 61], total_amount=5.0)
        + make_kpi_rows("B", [0]),
        **buyer_tables,
    )
    view_names = {
        table: f"renamed_{table}" for table in SCHEMAS if table != "prior_store"
    }
    for table, view_name in view_names.items():
        spark.read.parquet(f"{data_dir}/{table}.parquet").createOrReplaceTempView(
            view_name
        )
    spark.sql(f"CREATE NAMESPACE mart LOCATION '{tmp_path}'")
    published_rows = collect_sorted_rows(
        plans.catalog_mart_publish(spark, view_names, namespace="mart")
    )
    assert published_rows == [
        ("box", "A", "A", day(0), False, 5, 9, 6, 1, 70, 10),
        ("box", "B", "B", day(0), False, 0, 0, 2, 0, 0, 0),
    ]

    with pytest.raises(SchemaMismatchError):
        plans.catalog_mart_publish(
            spark, view_names | {"box_usage": view_names["box_kpi"]}, namespace="mart"
        )
    assert spark.table("mart.curve_points").count() == 8

    spark.table(view_names["box_kpi"]).filter(
        "product_id = 'A'"
    ).createOrReplaceTempView("fewer_boxes")
    republished_df = plans.catalog_mart_publish(
        spark, view_names | {"box_kpi": "fewer_boxes"}, namespace="mart"
    )
    assert (
        collect_sorted_rows(republished_df) == published_rows[:1]
        and spark.table("mart.curve_points").count() == 6
    )


def test_only_metrics_for_closed_days_are_flagged_as_restated(spark):
    def make_report(**curves):
        common_fields = {"family": "box", "launch": day(0), "level": {}, "ret_dn": {}}
        records = [
            {**common_fields, "product_id": product_id, "npu_dn": curve}
            for product_id, curve in curves.items()
        ]
        return spark.createDataFrame(records, REPORT_SCHEMA)

    previous_df = make_report(
        A={"0": [1, 1], "1": [2, 2], "5": [3, 3]}, Gone={"0": [9, 9]}
    )
    current_df = make_report(A={"0": [1, 1], "5": [3, 4], "6": [5, 5]})
    changes_df = (
        diff_reports(previous_df, current_df, day(5))
        .filter("section = 'npu_dn'")
        .drop("family", "section", "pay_level")
    )
    assert collect_sorted_rows(changes_df) == [
        ("A", "1", "removed", 2, 2, None, None, True),
        ("A", "5", "changed", 3, 3, 3, 4, True),
        ("A", "6", "added", None, None, 5, 5, False),
        ("Gone", "0", "removed", 9, 9, None, None, False),
    ]
