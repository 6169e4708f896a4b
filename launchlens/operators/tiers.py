"""Look up buyers' spend tiers in the dated snapshots, and build the cube of buyers and spend by tier."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    exists,
    get,
    greatest,
    last_day,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from launchlens.config import BOX, MARKET_USER_KEY, SPIN
from launchlens.operators.products import anchor_dates
from launchlens.operators.purchases import (
    SaleCalendar,
    is_first_purchase_day,
    build_date_filter,
)
from launchlens.operators.scaling import forward_fill
from launchlens.sources.schemas import conform_to_schema

NON_PAID = "Non-Paid"
# Ordered from lowest to highest.
TIERS = (NON_PAID, "Lv_1", "Lv_2", "Lv_3", "Lv_4", "Lv_5", "Lv_6", "Lv_7")
# Inclusive upper bounds on monthly spend for Lv_1 to Lv_6.
TIER_UPPER_BOUNDS = (1200, 3000, 6000, 18000, 30000, 60000)
# As-of dates for a buyer's tier: launch day, and the month ends three months and one month earlier.
TIER_METHODS = ("period", "3m", "1m")
TIER_COLUMNS = [f"lv_{method}" for method in TIER_METHODS]

TOTAL_HORIZON = "total"
CELL_KEY = ["method", "d_preset", "pay_level"]


def spend_to_tier(spend: Column) -> Column:
    """Map monthly spend to a tier. Nulls and values above every upper bound map to the top tier."""
    tier = when(spend == 0, NON_PAID)
    for name, upper_bound in zip(TIERS[1:], TIER_UPPER_BOUNDS):
        tier = tier.when(spend <= upper_bound, name)
    return tier.otherwise(TIERS[-1])


def tier_to_number(tier: Column) -> Column:
    """Map a tier name to its ordinal, from 0 (Non-Paid) to 7 (Lv_7), or to null if it is unknown."""
    ordinal = when(tier == NON_PAID, 0)
    for index, name in enumerate(TIERS[1:], start=1):
        ordinal = ordinal.when(tier == name, index)
    return ordinal


def tier_sort_key(tier: Column) -> Column:
    """Return a struct that sorts from lowest to highest tier. Unknown tags sort lexicographically below Non-Paid."""
    return struct(tier_to_number(tier).alias("number"), tier.alias("pay_level"))


def get_market_snapshots(
    snapshots: DataFrame, market: str | None, dates: Collection[date] | None = None
) -> DataFrame:
    """Return snapshots with a non-null user id, optionally filtered by market and dates.

    Null and Lv_0 tags are normalized to Non-Paid. Unknown tags pass through unchanged.
    """
    in_market = (
        col("country").isNotNull() if market is None else col("country") == market
    )
    df = conform_to_schema(snapshots, "tier_snapshot").filter(
        in_market & col("user_id").isNotNull()
    )
    if dates is not None:
        df = df.filter(build_date_filter(col("dt"), dates))
    tag = col("tier_tag")
    return df.select(
        *MARKET_USER_KEY,
        "dt",
        when(tag != "Lv_0", tag).otherwise(NON_PAID).alias("pay_level"),
    )


def get_daily_tiers(
    snapshots: DataFrame, market: str | None, dates: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate snapshots to one row per market, user and date, keeping the highest tier."""
    max_tier = F.max(tier_sort_key(col("pay_level")))["pay_level"]
    return (
        get_market_snapshots(snapshots, market, dates)
        .groupBy(*MARKET_USER_KEY, "dt")
        .agg(max_tier.alias("pay_level"))
    )


def get_month_end_tiers(snapshots: DataFrame, market: str | None) -> DataFrame:
    """Return one row per market, user and month end, with ``tier`` from 0 to 7. Unknown tags are ignored.

    ``next_tier`` is the user's tier at the end of the following month, or null if there is none.
    """
    user_window = Window.partitionBy(*MARKET_USER_KEY).orderBy("dt")
    has_next_month = lead("dt").over(user_window) == last_day(add_months("dt", 1))
    return (
        get_market_snapshots(snapshots, market)
        .withColumn("tier", tier_to_number(col("pay_level")))
        .filter((col("dt") == last_day("dt")) & col("tier").isNotNull())
        .groupBy(*MARKET_USER_KEY, "dt")
        .agg(F.max("tier").alias("tier"))
        .withColumn("next_tier", when(has_next_month, lead("tier").over(user_window)))
    )


def build_tier_lookup(snapshots: DataFrame, calendar: SaleCalendar) -> DataFrame:
    """Build one row per market and user, with parallel arrays of the calendar's anchor dates and the user's tiers.

    A single join on user then covers every anchor of every product, instead of one join on user and date
    per anchor. Entries are deduplicated before the shuffle, so the arrays grow with the number of dates
    rather than rows. The highest tier for each date sorts first, so lookups return it.
    """
    entry = struct("dt", tier_to_number(col("pay_level")).alias("number"), "pay_level")
    tier_lookup = (
        get_market_snapshots(snapshots, calendar.market, calendar.anchor_days())
        .groupBy(*MARKET_USER_KEY)
        .agg(sort_array(collect_set(entry), asc=False).alias("card"))
        .select(
            *MARKET_USER_KEY,
            col("card.dt").alias("card_days"),
            col("card.pay_level").alias("card_tiers"),
        )
    )
    # Never broadcast: the lookup grows with the user count and is far larger than its Parquet source suggests.
    return tier_lookup.hint("merge")


def has_sale_anchor_snapshot() -> Column:
    """Sale-level market filter: check that the joined tier lookup has a snapshot on any anchor of the row's sale."""
    has_period, has_3m, has_1m = (
        array_contains("card_days", day) for day in anchor_dates().values()
    )
    return has_period | has_1m | has_3m


def has_family_anchor_snapshot(calendar: SaleCalendar) -> Column:
    """Family-level market filter: check that the joined tier lookup has a snapshot on any anchor in the row's family."""
    has_spin_anchor = exists(
        "card_days", lambda day: build_date_filter(day, calendar.anchor_days(SPIN))
    )
    has_box_anchor = exists(
        "card_days", lambda day: build_date_filter(day, calendar.anchor_days(BOX))
    )
    return when(col("family") == SPIN, has_spin_anchor).otherwise(has_box_anchor)


def with_tiers(joined_df: DataFrame) -> DataFrame:
    """Replace the joined lookup arrays with a tier column per method, Non-Paid if no snapshot has that exact date."""
    tiers = {}
    for method, anchor_date in anchor_dates().items():
        tier = get(
            "card_tiers", array_position("card_days", anchor_date).cast("int") - 1
        )
        tiers[f"lv_{method}"] = coalesce(tier, lit(NON_PAID))
    return joined_df.withColumns(tiers).drop("card_days", "card_tiers")


def classify(buyers_df: DataFrame, tier_lookup: DataFrame) -> DataFrame:
    """Keep the buyers who pass the sale-level market filter, and add their three tier columns.

    The filter uses only the sale's own anchor dates, so a product's result does not depend on which other
    products are in the same run.
    """
    return with_tiers(
        buyers_df.join(tier_lookup, MARKET_USER_KEY).filter(has_sale_anchor_snapshot())
    )


def by_method(classified_df: DataFrame) -> DataFrame:
    """Unpivot the three tier columns into rows of ``method`` and ``pay_level``."""
    id_cols = [name for name in classified_df.columns if name not in TIER_COLUMNS]
    tier_cols = [
        col(column).alias(method) for method, column in zip(TIER_METHODS, TIER_COLUMNS)
    ]
    return classified_df.unpivot(id_cols, tier_cols, "method", "pay_level")


def build_tier_cube(
    classified_days: DataFrame, horizon: int, tasks: int | None = None
) -> DataFrame:
    """Compute cumulative buyers and spend by sale, method, day since launch and tier from classified buyer-day rows.

    Counting each buyer only on their first day makes both measures sums of daily increments, so buyers are never
    replicated per horizon. Sales are spread over ``tasks`` partitions, by default the session's shuffle partitions.
    """
    increments = by_method(
        classified_days.withColumn("arrivals", is_first_purchase_day().cast("long"))
    )
    return accumulate_cube(increments, horizon, tasks=tasks)


def accumulate_cube(
    increments: DataFrame, horizon: int, sale: str = "sale_id", tasks: int | None = None
) -> DataFrame:
    """Build the cumulative cube from increments of ``arrivals`` and ``spend`` per sale, method, tier and ``day_n``.

    The input is pre-aggregated to one increment per cell before computing running totals. Cells run from a tier's
    first increment to the horizon, even if the sale ends earlier. Days after the horizon count only toward the sale
    total. So does pre-launch spend, although those buyers are counted from day 0. Values that overflow bigint are null.
    """
    series = [sale, "method", "pay_level"]
    day = col("day_n")
    # Day horizon + 1 is a sentinel for the sale total.
    clamped_day = least(greatest(day, lit(-1)), lit(horizon + 1)).alias("day_n")
    daily = increments.groupBy(*series, clamped_day).agg(
        F.sum("arrivals").alias("users"), F.sum("spend").alias("spend")
    )

    # Repartition explicitly: the forward fill explodes rows, and AQE would size the tasks by the small input.
    num_partitions = tasks or int(
        increments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    running_window = (
        Window.partitionBy(*series)
        .orderBy("day_n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = daily.repartition(num_partitions, sale).select(
        *series,
        "day_n",
        F.sum("users").over(running_window).alias("users"),
        F.sum("spend").over(running_window).alias("all_spend"),
        F.sum(when(day >= 0, col("spend")))
        .over(running_window)
        .alias("spend_since_launch"),
    )
    spend = when(day > horizon, col("all_spend")).otherwise(
        zeroifnull("spend_since_launch")
    )
    d_preset = when(day > horizon, TOTAL_HORIZON).otherwise(day.cast("string"))
    return (
        forward_fill(running_totals, series, "day_n", last=lit(horizon + 1))
        .filter(day >= 0)
        .withColumns(
            {"users": col("users").try_cast("long"), "total_uc": spend.try_cast("long")}
        )
        .select(
            sale, "method", d_preset.alias("d_preset"), "pay_level", "users", "total_uc"
        )
    )
