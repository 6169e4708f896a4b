"""Publish the report to downstream consumers as flat catalog tables and as a change feed between two versions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, Settings
from launchlens.operators.details import CURVE_COLUMNS, DETAIL_COLUMNS, flatten_details
from launchlens.operators.tiers import TOTAL_HORIZON
from launchlens.plans.report import (
    filter_arrived_before,
    flatten_report_metrics,
    write_report,
)
from launchlens.sources.result_store import ResultStore
from launchlens.sources.schemas import SCHEMAS
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import Source, read_tables
from launchlens.sources.workspace import new_output_path

METRIC_KEY = [*PRODUCT_KEY, "section", "d_preset", "pay_level"]


@contextmanager
def _register_source_tables(
    spark: SparkSession, source: Source
) -> Iterator[Mapping[str, str]]:
    """Yield catalog names for the source tables. A folder's tables are registered as global temp views until exit."""
    if isinstance(source, Mapping):
        yield source
        return
    views = {table: f"{table}_{uuid.uuid4().hex}" for table in SCHEMAS}
    try:
        for table, df in read_tables(spark, source, SCHEMAS).items():
            df.createGlobalTempView(views[table])
        yield {table: f"global_temp.{view}" for table, view in views.items()}
    finally:
        for view in views.values():
            spark.catalog.dropGlobalTempView(view)


def publish_mart(report: DataFrame, namespace: str, label: str) -> None:
    """Publish a report as the ``products``, ``cells`` and ``curve_points`` tables in a namespace.

    All three are written as a new version under the namespace's location before any table location is updated.
    A failed write therefore publishes nothing, and in-flight queries on the previous files can finish.
    """
    spark = report.sparkSession
    metrics = flatten_details(report, PRODUCT_KEY, array())
    is_curve = col("section").isin(*CURVE_COLUMNS)
    point_columns = [
        col("section").alias("curve"),
        col("d_preset").try_cast("int").alias("day"),
        "users",
        "spend",
    ]
    tables = {
        "products": report.drop(*DETAIL_COLUMNS),
        "cells": metrics.filter(~is_curve).withColumnRenamed("section", "method"),
        "curve_points": metrics.filter(is_curve).select(*PRODUCT_KEY, *point_columns),
    }

    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)",
        {"namespace": namespace},
    )
    with VersionedFolder(
        spark, f"{spark.catalog.getDatabase(namespace).locationUri}/editions"
    ).publish(label) as path:
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")
    for name, df in tables.items():
        table = f"{namespace}.{name}"
        location = f"{path}/{name}"
        if spark.catalog.tableExists(table):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :files",
                {"table": table, "files": location},
            )
        else:
            spark.catalog.createTable(table, location, "parquet", df.schema)


def catalog_mart_publish(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    namespace: str | None = None,
    store_folder: str | None = None,
) -> DataFrame:
    """Run the daily job against catalog tables and publish its report as flat tables for analysts to query.

    The tables are written to ``namespace`` (default: a new one in the shared folder), replacing any previous version.
    Return a per-product summary of the published tables: headline fields, row counts and full-sale cube totals.
    """
    with _register_source_tables(spark, source) as table_names:
        tables = read_tables(spark, table_names, SCHEMAS)
        report = write_report(
            tables,
            ResultStore(spark, settings, store_folder, prior=tables["prior_store"]),
        )
    if namespace is None:
        namespace = f"launchlens_{uuid.uuid4().hex}"
        sql_args = {"namespace": namespace, "folder": new_output_path(spark, "mart")}
        spark.sql("CREATE NAMESPACE IDENTIFIER(:namespace) LOCATION :folder", sql_args)
    publish_mart(report, namespace, str(settings.run_date))

    is_sale_total = (col("method") == "period") & (col("d_preset") == TOTAL_HORIZON)
    cube_stats = (
        spark.table(f"{namespace}.cells")
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("cells"),
            F.sum(when(is_sale_total, col("users"))).alias("cube_users"),
            F.sum(when(is_sale_total, col("spend"))).alias("cube_uc"),
        )
    )
    curve_points = spark.table(f"{namespace}.curve_points")
    curve_stats = curve_points.groupBy(*PRODUCT_KEY).agg(
        count("*").alias("curve_points"), F.max("day").alias("last_curve_day")
    )
    stat_columns = (
        zeroifnull(name).alias(name)
        for name in ("cells", "curve_points", "cube_users", "cube_uc")
    )
    return (
        spark.table(f"{namespace}.products")
        .join(cube_stats, PRODUCT_KEY, "left")
        .join(curve_stats, PRODUCT_KEY, "left")
        .select(
            *PRODUCT_KEY,
            "name",
            "launch",
            "active",
            "total_uc",
            *stat_columns,
            "last_curve_day",
        )
    )


def diff_reports(
    earlier_report: DataFrame, later_report: DataFrame, earlier_cutoff: date
) -> DataFrame:
    """Return the (users, spend) metrics that were 'added', 'removed' or 'changed' between two report versions.

    A metric is ``restated`` if its product is in both reports and its day was already closed at ``earlier_cutoff``.
    """
    before, after = (
        flatten_report_metrics(report, PRODUCT_KEY).select(
            *METRIC_KEY, struct("users", "spend").alias(name)
        )
        for report, name in ((earlier_report, "before"), (later_report, "after"))
    )
    closed_days = datediff(lit(earlier_cutoff), "launch").alias("closed_days")
    common_products = earlier_report.select(*PRODUCT_KEY, closed_days).join(
        later_report, PRODUCT_KEY, "left_semi"
    )
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, METRIC_KEY, "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .join(common_products, PRODUCT_KEY, "left")
        .select(
            *METRIC_KEY,
            change_type.alias("change"),
            col("before.users").alias("users_before"),
            col("before.spend").alias("spend_before"),
            "after.*",
            coalesce(
                col("d_preset").try_cast("int") <= col("closed_days"), lit(False)
            ).alias("restated"),
        )
    )


def report_change_feed(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    earlier_run_date: date | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Return the metrics added, removed or changed since an earlier report version (default: two weeks earlier).

    Each version is built from an empty result store using only rows ingested before its run date. Both are written to
    ``feed_folder`` and compared as persisted, and the changes are written alongside them with both run dates.
    """
    feed_folder = feed_folder or new_output_path(spark, "change-feed")
    earlier_settings = replace(
        settings, run_date=earlier_run_date or settings.run_date - timedelta(days=14)
    )
    tables = read_tables(spark, source, SCHEMAS.keys() - {"prior_store"})

    def write_report_version(run_settings: Settings) -> DataFrame:
        as_of_tables = {
            name: filter_arrived_before(table, run_settings.run_date)
            for name, table in tables.items()
        }
        return write_report(
            as_of_tables,
            ResultStore(spark, run_settings),
            report_folder=f"{feed_folder}/report",
        )

    changes = diff_reports(
        write_report_version(earlier_settings),
        write_report_version(settings),
        earlier_settings.cutoff,
    )
    dated_changes = changes.withColumns(
        {
            "earlier_run_date": lit(earlier_settings.run_date),
            "run_date": lit(settings.run_date),
        }
    )
    with VersionedFolder(spark, f"{feed_folder}/changes").publish(
        f"{earlier_settings.run_date}-to-{settings.run_date}"
    ) as path:
        dated_changes.write.parquet(path)
    return spark.read.schema(changes.schema).parquet(path)
