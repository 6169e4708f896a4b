"""What buyers go on to do: how deep they draw on a product, and what they spend after one has brought them in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from launchlens.config import DEFAULT_SETTINGS, MARKET_USER_KEY, PRODUCT_KEY, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import SaleCalendar, buyer_days, find_purchases
from launchlens.operators.scaling import log_bucket, with_position
from launchlens.operators.tiers import classify, build_tier_lookup
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import checkpoint

_DEPTH_KEY = ["sale_id", "pay_level", "draw_no"]


def launch_acquisition_value(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    horizons: Sequence[int] = (30, 90, 180),
    lapse_days: int = 30,
) -> DataFrame:
    """What the new and the returning payers that each product brought in went on to spend, on it and on others.

    A user arrives on their first day of purchases, and again after a gap of more than ``lapse_days``. The product on
    which they spent most that day gets the credit, for their spend up to each horizon or until their next arrival.
    An arrival counts at a horizon only once that has passed the cutoff, so young launches are not marked down.
    """
    kpi = select_kpi_rows(
        settings.market,
        read_table(spark, source, "spin_kpi"),
        read_table(spark, source, "box_kpi"),
    )
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)

    # In this order an arrival begins with the row of its credited product, so one pass finds the owner of every row.
    in_order = Window.partitionBy("user_id").orderBy("dt", desc("spend"), *PRODUCT_KEY)
    gap = datediff("dt", lag("dt").over(in_order))
    arrives = col("status").isNotNull()
    latest_arrival = last(
        when(arrives, struct(*PRODUCT_KEY, "status", "sale_id", "dt")), ignorenulls=True
    )
    last_day = date_add("arrival.dt", "horizon")
    is_own = col("sale_id") == col("arrival.sale_id")
    return (
        buyer_days(find_purchases(calendar, ledger, usage))
        .join(calendar.names, "sale_id")
        .withColumn(
            "status", when(gap.isNull(), "new").when(gap > lapse_days, "returning")
        )
        .withColumn(
            "arrival",
            latest_arrival.over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("horizon", explode(lit(sorted(set(horizons)))))
        .filter(last_day.between(col("dt"), settings.cutoff))
        .groupBy("arrival.family", "arrival.product_id", "arrival.status", "horizon")
        .agg(
            count_if(arrives).alias("arrivals"),
            F.sum(when(is_own, col("spend")).otherwise(0.0)).alias("own_spend"),
            F.sum(when(is_own, 0.0).otherwise(col("spend"))).alias("other_spend"),
        )
        .withColumn(
            "value_per_arrival",
            (col("own_spend") + col("other_spend")) / col("arrivals"),
        )
    )


def _number_draws(draws: DataFrame, cards: DataFrame) -> DataFrame:
    """Each draw of an in-market buyer with its ``draw_no``, what was ``paid`` through it, and the ``wait`` before it.

    Draws are ordered within their day, and days by their totals, so no task sorts all the draws of a heavy buyer.
    """
    buyer_day = [*MARKET_USER_KEY, "sale_id", "dt"]
    by_day = Window.partitionBy(*MARKET_USER_KEY, "sale_id").orderBy("dt")
    days = classify(buyer_days(draws), cards).select(
        *buyer_day,
        "purchases",
        col("lv_period").alias("pay_level"),
        (F.sum("purchases").over(by_day) - col("purchases")).alias("draws_before"),
        (F.sum("spend").over(by_day) - col("spend")).alias("paid_before"),
        datediff("dt", lag("dt").over(by_day)).alias("gap"),
        lead("dt").over(by_day).isNull().alias("is_last_day"),
    )
    in_day = (
        Window.partitionBy(*buyer_day)
        .orderBy("loaded_at", "spend")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    place = col("place")
    return (
        draws.join(days, buyer_day)
        .withColumns(
            {
                "place": row_number().over(in_day),
                "paid_today": F.sum("spend").over(in_day),
            }
        )
        .select(
            "sale_id",
            "pay_level",
            "spend",
            (col("draws_before") + place).alias("draw_no"),
            (col("paid_before") + col("paid_today")).alias("paid"),
            when(place == 1, col("gap")).otherwise(0).alias("wait"),
            (col("is_last_day") & (place == col("purchases"))).alias("is_last"),
        )
    )


def draw_depth_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """How many draws the buyers of each product and launch-day tier make before they stop, and what they pay.

    A draw is a purchase with a spend above 0, and a refund undoes none. Each draw number has the ``buyers`` who reach
    it, those who ``stopped`` there, and the exact lower median of what they had paid by then.
    """
    kpi = select_kpi_rows(
        settings.market,
        read_table(spark, source, "spin_kpi"),
        read_table(spark, source, "box_kpi"),
    )
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")
    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)

    draws = find_purchases(calendar, ledger, usage).filter(col("spend") > 0)
    # Prices repeat, so there are far fewer amounts than buyers, and the median is found among the amounts.
    amounts = checkpoint(
        _number_draws(draws, build_tier_lookup(snapshots, calendar))
        .groupBy(*_DEPTH_KEY, "paid")
        .agg(
            count("*").alias("buyers"),
            count_if("is_last").alias("stopped"),
            F.sum("spend").alias("spend"),
            F.sum("wait").alias("wait"),
        )
    )
    ranked = with_position(
        amounts,
        _DEPTH_KEY,
        log_bucket(col("paid"), 4),
        ["paid"],
        F.sum("buyers"),
        col("buyers"),
    )
    depths = ranked.groupBy(*_DEPTH_KEY).agg(
        *(F.sum(name).alias(name) for name in ("buyers", "stopped", "spend")),
        F.min(when(2 * col("position") >= col("peers"), col("paid"))).alias(
            "median_paid"
        ),
        (F.sum("wait") / F.sum("buyers")).alias("mean_wait_days"),
    )

    starts = (
        amounts.filter(col("draw_no") == 1)
        .groupBy("sale_id", "pay_level")
        .agg(F.sum("buyers").alias("starters"))
    )
    reach = (col("buyers") / col("starters")).alias("reach")
    return (
        depths.join(starts, ["sale_id", "pay_level"])
        .join(calendar.names, "sale_id")
        .select(
            *PRODUCT_KEY,
            "pay_level",
            "draw_no",
            "buyers",
            "stopped",
            reach,
            "spend",
            "median_paid",
            "mean_wait_days",
        )
    )
