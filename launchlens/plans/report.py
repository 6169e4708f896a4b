"""Build the product report and publish it in a daily job.

The report has one record per recent product, with its headline metrics, labels and nested details. It is written
as Parquet for analysts and as JSON Lines for the dashboard.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, create_map, lit, to_json
from pyspark.sql.types import StructType

from launchlens.config import (
    BOX,
    DEFAULT_SETTINGS,
    FAMILIES,
    PRODUCT_KEY,
    SPIN,
    Settings,
)
from launchlens.operators.details import (
    DETAIL_COLUMNS,
    compact_level,
    build_metric_row,
    flatten_details,
)
from launchlens.operators.products import (
    build_headline_records,
    select_kpi_rows,
    summarize_sales,
    with_category_flags,
    with_display_names,
)
from launchlens.plans.refresh import (
    SALES_TABLES,
    TableMap,
    compute_refreshed_entries,
    get_store_freshness,
    build_worklist,
)
from launchlens.session import run_concurrently
from launchlens.sources.result_store import PRODUCTS_PER_FILE, ResultStore
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import OPTIONAL_TABLES, Source, read_tables
from launchlens.sources.workspace import checkpoint, new_output_path

log = logging.getLogger(__name__)

# The families whose details each mode refreshes. All modes report both families.
FAMILIES_BY_MODE = {
    "full": FAMILIES,
    "spins-only": (SPIN,),
    "boxes-only": (BOX,),
    "quick": (),
}
# Every report reads these tables, plus the user-level tables of the families it refreshes.
REPORT_TABLES = ("spin_kpi", "box_kpi", "name_overrides", "category_rules")
USER_TABLES = {
    SPIN: ("spin_ledger", "tier_snapshot"),
    BOX: ("box_usage", "tier_snapshot"),
}

REPORT_SCHEMA = """
    family string, product_id string, position int, name string, spin_type string,
    launch date, end_date date, days int, active boolean,
    total_u bigint, total_uc bigint, npu_u bigint, npu_uc bigint, ret_u bigint, ret_uc bigint,
    cat_streamer boolean, cat_cartoon boolean, cat_outfit boolean,
    cat_gilded boolean, cat_vehicle boolean, cat_relic boolean,
    level map<string, map<string, map<string, array<bigint>>>>,
    npu_dn map<string, array<bigint>>, ret_dn map<string, array<bigint>>"""
EXPORT_SCHEMA = f"{REPORT_SCHEMA}, cutoff string, generated_at string"


def with_details(records_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Left-join each product's stored details in compact form, defaulting to empty maps if it has no entry."""
    # Details are much larger in memory than on disk, so avoid a broadcast and repartition for parallelism.
    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    details_df = (
        entries_df.select(*PRODUCT_KEY, *DETAIL_COLUMNS)
        .repartition(num_partitions, *PRODUCT_KEY)
        .hint("merge")
    )
    return (
        records_df.join(details_df, PRODUCT_KEY, "left")
        .withColumn("level", compact_level(col("level")))
        .withColumns({name: coalesce(name, create_map()) for name in DETAIL_COLUMNS})
    )


def flatten_report_metrics(
    report_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Flatten the report to one row per (users, spend) pair, including headline metrics, keeping ``key_columns``."""
    headline_metrics = array(
        *(
            build_metric_row(s, col(f"{s}_u"), col(f"{s}_uc"))
            for s in ("total", "npu", "ret")
        )
    )
    return flatten_details(report_df, key_columns, headline_metrics)


def write_report(
    tables: TableMap,
    store: ResultStore,
    families: Sequence[str] = FAMILIES,
    report_folder: str | None = None,
) -> DataFrame:
    """Refresh the store for ``families``, publish the nested report of all products, and read it back.

    If ``families`` is empty, the store is not modified and no user-level tables are required.
    """
    spark, settings = store.spark, store.settings
    summary_df = checkpoint(
        summarize_sales(
            select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
            settings,
        )
    )

    def build_labeled_records() -> DataFrame:
        named_df = with_display_names(
            build_headline_records(summary_df, settings),
            tables["name_overrides"],
            tables["product_names"],
        )
        return with_category_flags(named_df, tables["category_rules"])

    def plan_refresh() -> DataFrame:
        return compute_refreshed_entries(
            tables,
            store,
            build_worklist(summary_df.filter(col("family").isin(*families)), store),
        )

    if families:
        records_df, entries_df = run_concurrently(
            spark, lambda: checkpoint(build_labeled_records()), plan_refresh
        )
        store.save(entries_df)
    else:
        records_df = build_labeled_records()

    report_df = with_details(records_df, store.read(ordered=True)).select(
        *StructType.fromDDL(REPORT_SCHEMA).names
    )
    with VersionedFolder(
        spark, report_folder or new_output_path(spark, "report")
    ).publish(str(settings.run_date)) as path:
        report_df.write.option("maxRecordsPerFile", PRODUCTS_PER_FILE).parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def write_export(
    report_df: DataFrame,
    folder: str,
    settings: Settings,
    generated_at: str | None = None,
) -> str:
    """Publish the report as compact UTF-8 JSON Lines, partitioned by family, and return the output path.

    Each product record includes the cutoff and ``generated_at``, which defaults to 09:00 on the run date.
    """
    metadata = {
        "cutoff": str(settings.cutoff),
        "generated_at": generated_at or f"{settings.run_date} 09:00",
    }
    export_df = report_df.withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    with VersionedFolder(report_df.sparkSession, folder).publish(
        str(settings.run_date)
    ) as path:
        writer = export_df.write.partitionBy("family")
        writer.json(
            path, encoding="UTF-8", dateFormat="yyyy-MM-dd", ignoreNullFields=False
        )
    return path


def product_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    mode: str | Sequence[str] = "full",
    store_folder: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Publish and return the report for the run date, with detail columns returned as JSON strings.

    ``mode`` is either a key of ``FAMILIES_BY_MODE`` or a sequence of families to refresh.
    """
    if isinstance(mode, str) and mode not in FAMILIES_BY_MODE:
        raise ValueError(f"mode must be one of {list(FAMILIES_BY_MODE)}, not {mode!r}")
    families = FAMILIES_BY_MODE[mode] if isinstance(mode, str) else mode
    if set(families) - set(FAMILIES):
        raise ValueError(f"families must be some of {FAMILIES}, not {families}")

    user_tables = [name for family in families for name in USER_TABLES[family]]
    tables = read_tables(
        spark, source, [*REPORT_TABLES, *OPTIONAL_TABLES, *user_tables]
    )
    store = ResultStore(spark, settings, store_folder, prior=tables["prior_store"])

    report_df = write_report(tables, store, families, report_folder)
    return report_df.withColumns({name: to_json(name) for name in DETAIL_COLUMNS})


def quick_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Build the report without refreshing the store, using headline metrics from the KPI tables and stored details."""
    return product_report(spark, source, settings, "quick", store_folder)


def boxes_only_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
    families: Sequence[str] = FAMILIES_BY_MODE["boxes-only"],
) -> DataFrame:
    """Build the report without reading the spin ledger: refresh boxes and reuse the stored details for spins."""
    return product_report(spark, source, settings, families, store_folder)


def export_report_json(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
    export_folder: str | None = None,
    generated_at: str | None = None,
) -> DataFrame:
    """Publish the report as JSON, then read the files back and return one row per (users, spend) pair.

    The report is fully materialized before the export starts, so nothing is published if building it fails.
    """
    tables = read_tables(
        spark, source, [*REPORT_TABLES, *OPTIONAL_TABLES, *SALES_TABLES]
    )
    store = ResultStore(spark, settings, store_folder, prior=tables["prior_store"])

    report_df = write_report(tables, store)
    path = write_export(
        report_df,
        export_folder or new_output_path(spark, "export"),
        settings,
        generated_at,
    )

    exported_df = spark.read.schema(EXPORT_SCHEMA).json(path, mode="FAILFAST")
    return flatten_report_metrics(
        exported_df, [*PRODUCT_KEY, "name", "cutoff", "generated_at"]
    ).select(
        *PRODUCT_KEY,
        "name",
        "section",
        "d_preset",
        "pay_level",
        "users",
        "spend",
        "cutoff",
        "generated_at",
    )


def filter_arrived_before(df: DataFrame, as_of_date: date) -> DataFrame:
    """Keep rows that arrived before ``as_of_date``, based on ``loaded_at`` if present, otherwise ``dt``.

    A table with neither column is returned unchanged.
    """
    if "loaded_at" in df.columns:
        return df.filter(col("loaded_at") < lit(as_of_date).cast("timestamp_ntz"))
    return df.filter(col("dt") < as_of_date) if "dt" in df.columns else df


def run_daily(
    tables: TableMap,
    store: ResultStore,
    families: Sequence[str] = FAMILIES,
    output_folder: str | None = None,
    generated_at: str | None = None,
) -> bool:
    """Run the daily job for the store's run date. Return False if it was skipped as already complete, else True.

    Full runs are idempotent, so a scheduler can trigger them repeatedly. The store is refreshed only from data that
    arrived before the run date, so a delayed run or a rerun produces the same metrics. If ``output_folder`` is set,
    the report and its JSON export are published there. A partial run (a subset of ``families``) is never skipped
    and does not mark the run date as complete.
    """
    settings = store.settings
    is_full_run = set(families) == set(FAMILIES)
    if is_full_run and store.is_done():
        log.info("The run of %s is already done", settings.run_date)
        return False
    store.warn_of_other_versions()

    tables = {
        name: filter_arrived_before(df, settings.run_date)
        for name, df in tables.items()
    }
    if output_folder:
        report_df = write_report(tables, store, families, f"{output_folder}/report")
        write_export(report_df, f"{output_folder}/json", settings, generated_at)
    elif families:
        summary_df = summarize_sales(
            select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
            settings,
        )
        store.save(
            compute_refreshed_entries(
                tables,
                store,
                build_worklist(summary_df.filter(col("family").isin(*families)), store),
            )
        )
    if is_full_run:
        store.mark_done()
    return True


def daily_run_sequence(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    days_back: Sequence[int] = (20, 19, 19, 0),
) -> DataFrame:
    """Replay a schedule of daily runs against an empty store and return the freshness of each entry.

    ``days_back`` gives each run's offset in days before the run date. The default schedule triggers twice on one
    day and then skips 18 days, so stored products that ended during the gap are left stale.
    """
    tables = read_tables(spark, source, SALES_TABLES)
    store = ResultStore(spark, settings)
    for offset_days in days_back:
        run_settings = replace(
            settings, run_date=settings.run_date - timedelta(days=offset_days)
        )
        run_daily(tables, ResultStore(spark, run_settings, store.folder))
    return get_store_freshness(store)
