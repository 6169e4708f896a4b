"""Approximate aggregations using bounded-size sketches, for when exact computation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from launchlens.config import DEFAULT_SETTINGS, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    find_purchases,
    get_market_usage,
    aggregate_buyer_totals,
    normalize_reason_id,
)
from launchlens.operators.scaling import forward_fill
from launchlens.operators.tiers import classify, build_tier_lookup
from launchlens.sources.schemas import DEBIT
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import new_output_path

# 2^13 registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_buyer_reach(
    spark: SparkSession, source: Source, sketch_folder: str | None = None
) -> DataFrame:
    """Write daily HLL sketches, then merge them to estimate distinct box buyers per market by month, year and 'all'."""
    usage = read_table(spark, source, "box_usage")

    daily_sketches = (
        get_market_usage(usage, market=None)
        .groupBy("country", "dt")
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
        )
    )
    with VersionedFolder(
        spark, sketch_folder or new_output_path(spark, "reach")
    ).publish("sketches") as path:
        daily_sketches.write.parquet(path)

    periods = array(date_format("dt", "yyyy-MM"), date_format("dt", "yyyy"), lit("all"))
    approx_buyers = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        spark.read.schema(daily_sketches.schema)
        .parquet(path)
        .withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("purchases").alias("purchases"), approx_buyers.alias("approx_buyers")
        )
    )


def approx_cumulative_buyers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cumulative approximate buyers and exact spend by product and day since launch, with no user-level shuffle."""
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
    cumulative_window = Window.partitionBy("sale_id").orderBy("d_preset")
    running_totals = (
        find_purchases(calendar, ledger, usage)
        .withColumn("d_preset", datediff("dt", "launch"))
        .filter(col("d_preset") <= settings.horizon)
        .groupBy("sale_id", "d_preset")
        .agg(
            hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
            F.sum("spend").alias("spend"),
        )
        .withColumn(
            "estimate",
            hll_sketch_estimate(hll_union_agg("buyers").over(cumulative_window)),
        )
        .withColumns(
            {
                "approx_users": F.max("estimate").over(cumulative_window),
                "spend": F.sum("spend").over(cumulative_window),
            }
        )
        .select("sale_id", "d_preset", "approx_users", "spend")
    )
    curves = forward_fill(
        running_totals, ["sale_id"], "d_preset", lit(settings.horizon)
    )
    return calendar.names.join(curves, "sale_id").drop("sale_id")


def approx_spend_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of total spend per buyer and product, grouped by family and launch-day tier."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    quantiles = percentile_approx(
        "total", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        classify(
            aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
            build_tier_lookup(snapshots, calendar),
        )
        .join(calendar.names, "sale_id")
        .groupBy("family", col("lv_period").alias("pay_level"))
        .agg(
            count("*").alias("buyers"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_reasons(
    spark: SparkSession, source: Source, min_share: float = 0.015
) -> DataFrame:
    """Find ledger reasons with roughly ``min_share`` or more of a month's debit rows, flagging known spin products.

    A frequent-items sketch per month bounds memory use and shuffle size regardless of the cardinality of the
    free-text reasons. The count error is less than a tenth of ``min_share`` times the month's row count.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    ledger = read_table(spark, source, "spin_ledger")

    top_k = 2 * math.ceil(1 / min_share)
    top_reasons = call_function(
        "approx_top_k", col("reason_id"), lit(top_k), lit(20 * top_k)
    )
    heavy_hitters = (
        ledger.filter((col("direction") == DEBIT) & col("reason_id").isNotNull())
        .groupBy(trunc("dt", "month").alias("month_start"))
        .agg(count("*").alias("month_rows"), top_reasons.alias("reasons"))
        .select(
            "month_start",
            inline("reasons").alias("reason_id", "approx_rows"),
            "month_rows",
        )
        .filter(col("approx_rows") >= min_share * col("month_rows"))
    )
    spin_products = spin_kpi.select(col("product_id").cast("string")).distinct()
    return heavy_hitters.join(
        spin_products,
        normalize_reason_id(col("reason_id")) == col("product_id"),
        "left",
    ).select(*heavy_hitters.columns, col("product_id").isNotNull().alias("known_spin"))
