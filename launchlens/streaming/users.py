"""Streaming user tables: spend and tier aggregations, each upserted into a live table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    size,
    struct,
    trunc,
    when,
)

from launchlens.config import DEFAULT_SETTINGS, MARKET_USER_KEY, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    find_purchases,
    get_ledger_debits,
    get_market_usage,
)
from launchlens.operators.tiers import (
    TIER_UPPER_BOUNDS,
    TIERS,
    get_market_snapshots,
    tier_sort_key,
)
from launchlens.sources.workspace import new_output_path
from launchlens.streaming.live_table import (
    LiveTable,
    read_batched_stream,
    upsert_stream,
)

_DAYS_OF_MONTH = range(1, 32)


def start_spin_buyer_totals_stream(
    ledger: DataFrame,
    spin_kpi: DataFrame,
    live_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain each spin buyer's first and last day, purchase count and spend, given a complete, static KPI table."""
    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi=spin_kpi), settings.cutoff
        ),
        settings.market,
    )
    totals = (
        find_purchases(calendar, ledger=ledger)
        .groupBy("product_id", "user_id")
        .agg(
            F.min(datediff("dt", "launch")).alias("first_day"),
            F.max(datediff("dt", "launch")).alias("last_day"),
            count("*").alias("purchases"),
            F.sum("spend").alias("total"),
        )
    )
    return upsert_stream(totals, live_folder, ["product_id", "user_id"])


def stream_spin_buyer_totals(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """Process all available ledger rows and return the spin buyer totals."""
    live_folder = live_folder or new_output_path(spark, "spin-buyers")
    ledger = read_batched_stream(
        spark, f"{folder}/spin_ledger.parquet", "spin_ledger", live_folder
    )
    spin_kpi = spark.read.parquet(f"{folder}/spin_kpi.parquet")
    return start_spin_buyer_totals_stream(
        ledger, spin_kpi, live_folder, settings
    ).catch_up()


def start_cross_family_days_stream(
    ledger: DataFrame,
    usage: DataFrame,
    live_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Maintain the days on which a user has spend in both the ledger and the usage records.

    The streams are unioned and aggregated, which keeps one state row per user and day. A stream-stream join
    would keep every transaction in state and produce a many-to-many match between the two sides.
    """
    user_day_key = ["user_id", "dt"]
    debits = get_ledger_debits(ledger).select(
        *user_day_key, col("spend").alias("debit")
    )
    usage_spend = get_market_usage(usage, settings.market).select(
        *user_day_key, col("spend").cast("long").alias("use")
    )
    matched_days = (
        debits.unionByName(usage_spend, allowMissingColumns=True)
        .groupBy(*user_day_key)
        .agg(
            count("debit").alias("ledger_rows"),
            count("use").alias("usage_rows"),
            F.sum("debit").alias("ledger_spend"),
            F.sum("use").alias("usage_spend"),
        )
        .filter((col("ledger_rows") > 0) & (col("usage_rows") > 0))
    )
    return upsert_stream(matched_days, live_folder, user_day_key)


def stream_cross_family_days(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """Process all available ledger and usage records and return the user-days with spend in both."""
    live_folder = live_folder or new_output_path(spark, "cross-family-days")
    ledger = read_batched_stream(
        spark, f"{folder}/spin_ledger.parquet", "spin_ledger", live_folder
    )
    usage = read_batched_stream(
        spark, f"{folder}/box_usage.parquet", "box_usage", live_folder
    )
    return start_cross_family_days_stream(
        ledger, usage, live_folder, settings
    ).catch_up()


def start_current_tier_stream(snapshots: DataFrame, live_folder: str) -> LiveTable:
    """Maintain each user's latest and highest tier per market. A late snapshot never overwrites a newer tier."""
    sort_key = tier_sort_key(col("pay_level"))
    user_tiers = (
        get_market_snapshots(snapshots, market=None)
        .groupBy(*MARKET_USER_KEY)
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.max(struct("dt", sort_key.alias("tier")))["tier"]["pay_level"].alias(
                "pay_level"
            ),
            F.max(sort_key)["pay_level"].alias("peak_level"),
        )
    )
    return upsert_stream(user_tiers, live_folder, MARKET_USER_KEY)


def stream_current_tier(
    spark: SparkSession, folder: str, live_folder: str | None = None
) -> DataFrame:
    """Process all available snapshots and return the current tiers."""
    live_folder = live_folder or new_output_path(spark, "current-tiers")
    snapshots = read_batched_stream(
        spark, f"{folder}/tier_snapshot.parquet", "tier_snapshot", live_folder
    )
    return start_current_tier_stream(snapshots, live_folder).catch_up()


def start_tier_crossings_stream(ledger: DataFrame, live_folder: str) -> LiveTable:
    """Maintain the date on which each user's month-to-date spend first exceeded each tier threshold.

    The state per user and month holds the cumulative spend for every day, so a late debit can move a crossing
    to an earlier date. Spend only increases, so a crossing may be updated but is never retracted.
    """
    user_month_key = ["user_id", "month_start"]
    running_totals = (
        F.sum(when(col("day") <= day, col("spend")).otherwise(0.0))
        for day in _DAYS_OF_MONTH
    )
    tier_thresholds = map_from_arrays(
        lit(list(TIERS[2:])), lit(list(TIER_UPPER_BOUNDS))
    )
    crossings = (
        get_ledger_debits(ledger)
        .withColumns({"month_start": trunc("dt", "month"), "day": dayofmonth("dt")})
        .groupBy(*user_month_key)
        .agg(array(*running_totals).alias("running"))
        .select("*", explode(tier_thresholds).alias("pay_level", "floor"))
        .filter(element_at("running", -1) > col("floor"))
        .withColumn(
            "days_below", size(F.filter("running", lambda spend: spend <= col("floor")))
        )
        .select(
            *user_month_key,
            "pay_level",
            date_add("month_start", "days_below").alias("crossed_on"),
            get("running", "days_below").alias("running_spend"),
        )
    )
    return upsert_stream(crossings, live_folder, [*user_month_key, "pay_level"])


def stream_tier_crossings(
    spark: SparkSession, folder: str, live_folder: str | None = None
) -> DataFrame:
    """Process all available ledger rows and return the tier crossings."""
    live_folder = live_folder or new_output_path(spark, "tier-crossings")
    ledger = read_batched_stream(
        spark, f"{folder}/spin_ledger.parquet", "spin_ledger", live_folder
    )
    return start_tier_crossings_stream(ledger, live_folder).catch_up()
