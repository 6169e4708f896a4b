"""Product dimensions and sales summaries, built only from KPI tables and manually maintained reference data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, SALE_KEY, Settings
from launchlens.operators.products import (
    CATEGORY_FLAGS,
    CURVE_METRICS,
    ProductIds,
    get_distinct_products,
    select_kpi_rows,
    newest_first,
    build_payer_curves,
    build_sale_windows,
    parse_name_sheet,
    summarize_sales,
    with_category_flags,
    with_display_names,
)
from launchlens.sources.schemas import MEASURES
from launchlens.sources.warehouse import Source, read_optional_table, read_table
from launchlens.sources.workspace import checkpoint

_SUMMARY_COLUMNS = ["launch", "end_date", "last_dt", "duration", *MEASURES]


def spin_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sale dates and latest cumulative metrics for each recent spin, ranked by launch date descending."""
    kpi = select_kpi_rows(
        settings.market, spin_kpi=read_table(spark, source, "spin_kpi")
    )
    summary = checkpoint(summarize_sales(kpi, settings))
    return newest_first(summary).select(
        "product_id", "position", "spin_type", *_SUMMARY_COLUMNS
    )


def box_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sale dates and cumulative metrics for each recent box, using its most frequently recorded launch date."""
    kpi = select_kpi_rows(settings.market, box_kpi=read_table(spark, source, "box_kpi"))
    summary = checkpoint(summarize_sales(kpi, settings))
    return newest_first(summary).select("product_id", "position", *_SUMMARY_COLUMNS)


def all_market_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales summaries for all markets, with each market's lag in days from the product's earliest launch."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")

    summary = summarize_sales(
        select_kpi_rows(None, spin_kpi, box_kpi),
        replace(settings, excluded_suffix=None),
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    return summary.select(
        *SALE_KEY,
        *_SUMMARY_COLUMNS,
        datediff("launch", F.min("launch").over(product_window)).alias("launch_lag"),
        count("*").over(product_window).cast("int").alias("markets"),
    )


def spin_payer_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """Build spin payer curves. A spin with no launch-day row has no curve, since its first day is not recorded."""
    kpi = select_kpi_rows(
        settings.market,
        spin_kpi=read_table(spark, source, "spin_kpi"),
        products=products,
    )
    curves = build_payer_curves(kpi, build_sale_windows(kpi, settings.cutoff), settings)
    return curves.select("product_id", "d_preset", *CURVE_METRICS)


def box_payer_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """Build box payer curves from the rows matching each box's most frequently recorded launch date."""
    kpi = select_kpi_rows(
        settings.market, box_kpi=read_table(spark, source, "box_kpi"), products=products
    )
    curves = build_payer_curves(kpi, build_sale_windows(kpi, settings.cutoff), settings)
    return curves.select("product_id", "d_preset", *CURVE_METRICS)


def product_calendar(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's sale window in the market and the anchor dates used to look up buyer tiers."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    return build_sale_windows(
        select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
    ).drop("country")


def name_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and deduplicate the name sheet to one name per spin, recording its source row."""
    return parse_name_sheet(read_optional_table(spark, source, "product_names"))


def product_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's display name, name source and category flags."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    overrides = read_table(spark, source, "name_overrides")
    rules = read_table(spark, source, "category_rules")
    name_sheet = read_optional_table(spark, source, "product_names")

    named_products = with_display_names(
        get_distinct_products(spin_kpi, box_kpi), overrides, name_sheet
    )
    return with_category_flags(named_products, rules).select(
        *PRODUCT_KEY, "name", "name_source", *CATEGORY_FLAGS
    )
