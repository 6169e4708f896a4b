"""Incremental loads of user-level tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    lit,
    split,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    build_date_filter,
)
from launchlens.operators.scaling import (
    broadcast_if_small,
    sum_high_cardinality_groups,
    get_num_partitions,
)
from launchlens.sources.schemas import SCHEMAS, conform_to_schema
from launchlens.sources.tables import OutputVersion, VersionedFolder, KeyedTable
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import checkpoint, list_names, new_output_path

LOADED = "loaded"
QUARANTINE = "quarantine"
# Required columns per table, mapped to quarantine reasons. The first null column determines a row's outcome.
_REQUIRED_COLUMNS = {
    "spin_ledger": {"user_id": "no_user", "reason_id": "no_product"},
    "box_usage": {
        "user_id": "no_user",
        "country": "no_market",
        "product_id": "no_product",
    },
    "tier_snapshot": {"user_id": "no_user", "country": "no_market"},
}
_AMOUNT_COLUMNS = {"spin_ledger": "delta", "box_usage": "amount"}
LOADED_TABLES = tuple(_REQUIRED_COLUMNS)

BUYER_DAY_KEY = [*PRODUCT_KEY, "user_id", "dt"]
BUYER_DAY_SCHEMA = """
    family string, product_id string, user_id bigint, dt date,
    purchases bigint, spend double, first_load int, last_load int"""


def _resolve_load_paths(
    spark: SparkSession, load: OutputVersion, date_ranges: list[range]
) -> list[str]:
    """Return paths to a load's valid rows in ``date_ranges``. List partitions only if the load is partly superseded."""
    base_path = f"{load.path}/{LOADED}"
    if date_ranges == [load.days]:
        return [base_path]
    partition_dates = (
        name.removeprefix("dt=")
        for name in list_names(spark, base_path)
        if name.startswith("dt=")
    )
    return [
        f"{base_path}/dt={day}"
        for day in partition_dates
        if any(
            date.fromisoformat(day).toordinal() in date_range
            for date_range in date_ranges
        )
    ]


def read_loaded_table(
    spark: SparkSession, loaded_folder: str, table: str, subset: str = LOADED
) -> DataFrame:
    """Read a table written by ``partitioned_warehouse_load``, taking each date from the latest load that covers it.

    ``subset`` is ``LOADED`` for valid rows, or ``QUARANTINE`` for rejected rows with their ``outcome``. Either is
    read in a single scan, regardless of the number of loads.
    """
    active_ranges = VersionedFolder(spark, f"{loaded_folder}/{table}").live_days()
    if not active_ranges:
        raise FileNotFoundError(f"No {table} has been loaded into {loaded_folder}")

    if subset == LOADED:
        paths = [
            path
            for load, date_ranges in active_ranges.items()
            for path in _resolve_load_paths(spark, load, date_ranges)
        ]
        # These options let Spark read date directories from different loads as partitions of one table.
        options = {
            "basePath": f"{loaded_folder}/{table}",
            "ignoreInvalidPartitionPaths": "true",
        }
        return conform_to_schema(
            spark.read.schema(SCHEMAS[table]).options(**options).parquet(*paths), table
        )

    df = spark.read.schema(f"{SCHEMAS[table]}, outcome string").parquet(
        *(f"{load.path}/{subset}" for load in active_ranges)
    )
    if all(date_ranges == [load.days] for load, date_ranges in active_ranges.items()):
        return df
    bounds = [
        (load.number, *map(date.fromordinal, (date_range[0], date_range[-1])))
        for load in active_ranges
        for date_range in active_ranges[load]
    ]
    bounds_df = spark.createDataFrame(
        bounds, "load_number int, first_day date, last_day date"
    )
    load_number = (
        element_at(split("_metadata.file_path", "/"), -3).substr(1, 8).cast("int")
    )
    is_active = (col("number") == col("load_number")) & col("dt").between(
        col("first_day"), col("last_day")
    )
    return (
        df.withColumn("number", load_number)
        .join(broadcast_if_small(bounds_df), is_active, "left_semi")
        .drop("number")
    )


def partitioned_warehouse_load(
    spark: SparkSession,
    source: Source,
    loaded_folder: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Write the three user-level tables partitioned by date, quarantine invalid rows, and return audit totals.

    Partitioning lets the tier cubes scan only their sale dates and anchor dates. A load replaces all dates from
    ``first_day`` through ``last_day``, including those that no longer have rows. No files are overwritten: each load
    is a new table version, which takes precedence for those dates once it is complete. The audit totals cover all
    currently stored rows, not just this load.
    """
    if first_day > last_day:
        raise ValueError("first_day must not lie after last_day")
    loaded_folder = loaded_folder or new_output_path(spark, "warehouse")
    source_dfs = {
        table: conform_to_schema(read_table(spark, source, table), table)
        for table in _REQUIRED_COLUMNS
    }

    audit_dfs = []
    for table, df in source_dfs.items():
        null_checks = (
            when(col(column).isNull(), reason)
            for column, reason in _REQUIRED_COLUMNS[table].items()
        )
        in_range = col("dt").between(lit(str(first_day)), lit(str(last_day)))
        checked_df = df.filter(in_range).withColumn("outcome", coalesce(*null_checks))
        valid_df = checked_df.filter(col("outcome").isNull()).drop("outcome")
        num_partitions = get_num_partitions(spark, checked_df.count())
        with VersionedFolder(spark, f"{loaded_folder}/{table}").publish(
            f"{first_day}_{last_day}"
        ) as path:
            # Range partitioning writes one file for a low-volume date and splits a high-volume date across many tasks.
            valid_df.repartitionByRange(
                num_partitions, "dt", "user_id"
            ).write.partitionBy("dt").parquet(f"{path}/{LOADED}")
            checked_df.filter(col("outcome").isNotNull()).hint(
                "rebalance"
            ).write.parquet(f"{path}/{QUARANTINE}")

        loaded_df = read_loaded_table(spark, loaded_folder, table).withColumn(
            "outcome", lit(LOADED)
        )
        amount = (
            zeroifnull(_AMOUNT_COLUMNS[table]) if table in _AMOUNT_COLUMNS else lit(0.0)
        )
        stored_df = loaded_df.unionByName(
            read_loaded_table(spark, loaded_folder, table, QUARANTINE)
        )
        audit_dfs.append(
            stored_df.select(
                lit(table).alias("table_name"),
                "dt",
                "outcome",
                "user_id",
                amount.alias("uc"),
            )
        )

    combined_df = reduce(DataFrame.unionByName, audit_dfs).withColumn("rows", lit(1))
    return (
        sum_high_cardinality_groups(
            combined_df, ["rows", "uc"], dealt_by=["user_id", "dt"]
        )
        .groupBy("table_name", "dt", "outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            count("user_id").alias("users"),
            F.sum("uc").alias("amount"),
        )
    )


def merge_buyer_days(
    table: KeyedTable, load_number: int, buyer_days: DataFrame
) -> None:
    """Additively merge buyer-day rows into a ``BUYER_DAY_SCHEMA`` table. Idempotent: skips already applied loads."""
    label = f"load-{load_number}"
    if table.written_as(label):
        return
    incoming_df = checkpoint(buyer_days.select(*BUYER_DAY_KEY, "purchases", "spend"))
    affected_dates = incoming_df.agg(collect_set("dt")).first()[0]
    existing_df = table.read().filter(build_date_filter(col("dt"), affected_dates))
    updates_df = (
        incoming_df.alias("load")
        .join(existing_df.alias("stored"), BUYER_DAY_KEY, "left")
        .select(
            *BUYER_DAY_KEY,
            (col("load.purchases") + zeroifnull("stored.purchases")).alias("purchases"),
            (col("load.spend") + zeroifnull("stored.spend")).alias("spend"),
            coalesce("first_load", lit(load_number)).alias("first_load"),
            lit(load_number).alias("last_load"),
        )
    )
    table.upsert(updates_df, label)


def buyer_day_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    second_load_from: date | None = None,
) -> DataFrame:
    """Build a buyer-day spend table from two loads, retry the second, and return each row with its upsert outcome.

    The second load contains rows ingested on or after ``second_load_from`` (default: the start of the run's month).
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    purchases = find_purchases(calendar, ledger, usage)
    boundary = lit(second_load_from or settings.run_date.replace(day=1)).cast(
        "timestamp_ntz"
    )
    load_filters = {1: col("loaded_at") < boundary, 2: col("loaded_at") >= boundary}

    table = KeyedTable(
        spark,
        new_output_path(spark, "buyer-days"),
        BUYER_DAY_SCHEMA,
        BUYER_DAY_KEY,
        sort_by=["dt"],
    )
    for load_number in (1, 2, 2):
        merge_buyer_days(
            table,
            load_number,
            buyer_days(purchases.filter(load_filters[load_number])).join(
                calendar.names, "sale_id"
            ),
        )

    outcome = (
        when(col("last_load") == 1, "kept")
        .when(col("first_load") == 2, "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *BUYER_DAY_KEY, "purchases", "spend", outcome.alias("outcome")
    )
