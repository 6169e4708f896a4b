"""Launch performance comparisons across products and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    first,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    min_by,
    month,
    posexplode,
    rank,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, SALE_KEY, Settings
from launchlens.operators.products import (
    anchor_dates,
    aggregate_daily_kpis,
    select_kpi_rows,
    build_sale_windows,
    summarize_sales,
)
from launchlens.operators.purchases import (
    BUYER_KEY,
    SaleCalendar,
    find_purchases,
    aggregate_buyer_totals,
)
from launchlens.operators.scaling import forward_fill, log_bucket, with_position
from launchlens.operators.tiers import classify, build_tier_lookup
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import checkpoint


def launch_pace_ranking(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    horizons: Sequence[int] = (0, 7, 14, 30, 60),
) -> DataFrame:
    """Rank each family's products by cumulative spend at each horizon. Spend is truncated per tier, as in the cubes."""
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
    days_since_launch = datediff("dt", "launch")
    buyers = (
        find_purchases(calendar, ledger, usage)
        .groupBy(*BUYER_KEY)
        .agg(
            F.min(days_since_launch).alias("first_day"),
            F.sum("spend").alias("total"),
            *(
                F.sum(when(days_since_launch <= horizon, col("spend"))).alias(
                    f"by_{horizon}"
                )
                for horizon in horizons
            ),
        )
    )

    def aggregate_horizon(horizon: int) -> Column:
        users = count_if(col("first_day") <= horizon)
        spend = F.sum(f"by_{horizon}").cast("long")
        return struct(
            lit(horizon).alias("horizon"), users.alias("users"), spend.alias("total_uc")
        )

    horizon_metrics = (
        classify(buyers, build_tier_lookup(snapshots, calendar))
        .groupBy("sale_id", "lv_period")
        .agg(
            F.sum("total").cast("long").alias("whole_sale"),
            array(*map(aggregate_horizon, horizons)).alias("cells"),
        )
        .select("sale_id", "whole_sale", inline("cells"))
        .groupBy("sale_id", "horizon")
        .agg(*(F.sum(name).alias(name) for name in ("users", "total_uc", "whole_sale")))
    )
    pace_metrics = checkpoint(
        calendar.rows.withColumn("horizon", explode(lit(list(horizons))))
        .filter(date_add("launch", "horizon") <= settings.cutoff)
        .join(horizon_metrics, ["sale_id", "horizon"], "left")
        .fillna(0)
        .select(
            *PRODUCT_KEY,
            "horizon",
            "users",
            "total_uc",
            try_divide("total_uc", "whole_sale").alias("share_of_sale"),
        )
    )
    ranked = with_position(
        pace_metrics,
        ["family", "horizon"],
        -log_bucket(col("total_uc")),
        [desc("total_uc")],
        rank(),
    )
    return ranked.select(
        *PRODUCT_KEY,
        "horizon",
        "users",
        "total_uc",
        col("position").alias("pace_rank"),
        "peers",
        "share_of_sale",
    )


def rerun_performance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    most_gap_days: int = 3,
) -> DataFrame:
    """Split the sales of a product relaunched under the same id into runs, and compare each run with the first.

    A new run starts when consecutive KPI dates are more than ``most_gap_days`` apart. Repeat buyers are those who
    bought in an earlier run of the same product.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    running_window = Window.partitionBy(*SALE_KEY).orderBy("dt")
    is_new_run = datediff("dt", lag("dt").over(running_window)) > most_gap_days
    anchors = anchor_dates()
    runs = (
        select_kpi_rows(settings.market, spin_kpi, box_kpi)
        .select(*SALE_KEY, "dt")
        .distinct()
        .withColumn("resumes", is_new_run)
        .withColumn(
            "run_no", (count_if("resumes").over(running_window) + 1).cast("int")
        )
        .groupBy(*SALE_KEY, "run_no")
        .agg(F.min("dt").alias("launch"), F.max("dt").alias("last_dt"))
        .withColumn("eff_end", least("last_dt", lit(settings.cutoff)))
        .withColumns({"anchor_3m": anchors["3m"], "anchor_1m": anchors["1m"]})
    )

    calendar = SaleCalendar(runs, settings.market)
    is_repeat = col("run_no") > F.min("run_no").over(
        Window.partitionBy("user_id", *PRODUCT_KEY)
    )
    run_metrics = (
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .join(calendar.lookup.select("sale_id", *PRODUCT_KEY, "run_no"), "sale_id")
        .withColumn("is_repeat", is_repeat)
        .groupBy("sale_id")
        .agg(
            count("*").alias("buyers"),
            F.sum("total").alias("spend"),
            count_if("is_repeat").alias("repeat_buyers"),
            F.sum(when(col("is_repeat"), col("total"))).alias("repeat_spend"),
        )
    )
    first_run_spend = first("spend").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("run_no")
    )
    return (
        calendar.rows.join(run_metrics, "sale_id", "left")
        .fillna(0)
        .select(
            *PRODUCT_KEY,
            "run_no",
            col("launch").alias("first_dt"),
            "last_dt",
            *run_metrics.columns[1:],
        )
        .withColumn("spend_vs_first", try_divide("spend", first_run_spend))
    )


def payer_mix_by_launch_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate new and returning payer spend by family and launch month, with the prior-year total for comparison."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")

    spend_cols = {
        "total_uc": "total_amount",
        "npu_uc": "new_amount",
        "ret_uc": "return_amount",
    }
    monthly_totals = (
        summarize_sales(select_kpi_rows(settings.market, spin_kpi, box_kpi), settings)
        .groupBy("family", trunc("launch", "month").alias("launch_month"))
        .agg(
            count("*").alias("products"),
            *(
                F.sum(zeroifnull(measure)).alias(name)
                for name, measure in spend_cols.items()
            ),
            min_by(
                "product_id", struct(-zeroifnull("total_amount"), "product_id")
            ).alias("top_product"),
        )
    )
    yoy_window = Window.partitionBy("family", month("launch_month")).orderBy(
        year("launch_month")
    )
    return monthly_totals.select(
        "family",
        "launch_month",
        "products",
        *spend_cols,
        try_divide("npu_uc", "total_uc").alias("npu_share"),
        try_divide("ret_uc", "total_uc").alias("ret_share"),
        "top_product",
        F.max("total_uc")
        .over(yoy_window.rangeBetween(-1, -1))
        .alias("total_uc_year_before"),
    )


def kpi_daily_increments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily increments in buyers and spend per product and market, filling in missing dates."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")

    running_window = Window.partitionBy(*SALE_KEY).orderBy("dt")
    metrics = ("users", "amount")
    cumulative_cols = {
        f"cum_{name}": zeroifnull(last(name, ignorenulls=True).over(running_window))
        for name in metrics
    }
    delta_cols = {
        f"added_{name}": col(f"cum_{name}")
        - lag(f"cum_{name}", 1, 0).over(running_window)
        for name in metrics
    }
    reported_days = (
        aggregate_daily_kpis(select_kpi_rows(None, spin_kpi, box_kpi))
        .withColumns(cumulative_cols)
        .withColumns(delta_cols)
        .withColumn("reported", lit(1))
    )
    filled_days = forward_fill(
        reported_days, SALE_KEY, "dt", last=col("dt"), reset=["reported", *delta_cols]
    )
    return filled_days.select(
        *SALE_KEY, "dt", col("reported").cast("boolean"), *cumulative_cols, *delta_cols
    )


def daily_market_activity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    trailing_days: int = 30,
) -> DataFrame:
    """Compute products on sale, buyers, spend and trailing-window buyers for each family and calendar day.

    Products on sale and trailing-window buyers are running sums of +1/-1 interval events, which avoids exploding
    each user across every day of the trailing window.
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
    interval_events = posexplode(array("enters", "leaves")).alias("event", "dt")
    delta = when(col("event") == 0, 1).otherwise(-1)

    # A user counts as a recent buyer from a purchase date until their next one, or until the trailing window expires.
    next_purchase_dt = lead("enters").over(
        Window.partitionBy("user_id", "family").orderBy("enters")
    )
    buyer_events = (
        find_purchases(calendar, ledger, usage)
        .join(calendar.names.drop("product_id"), "sale_id")
        .groupBy("user_id", "family", col("dt").alias("enters"))
        .agg(F.sum("spend").alias("spend"))
        .withColumn(
            "leaves", least(next_purchase_dt, date_add("enters", trailing_days))
        )
        .select("family", "spend", interval_events)
        .withColumn("buyer_step", delta)
    )
    # A product is on sale from its launch through its effective end date. This interval may be empty.
    sale_events = (
        calendar.rows.filter(col("launch").isNotNull())
        .withColumns(
            {
                "enters": col("launch"),
                "leaves": greatest("launch", date_add("eff_end", 1)),
            }
        )
        .select("family", interval_events)
        .withColumn("sale_step", delta)
    )

    is_purchase = col("buyer_step") > 0
    running_window = Window.partitionBy("family").orderBy("dt")
    daily_activity = (
        buyer_events.unionByName(sale_events, allowMissingColumns=True)
        .filter(col("dt") <= settings.cutoff)
        .groupBy("family", "dt")
        .agg(
            count_if(col("sale_step") > 0).alias("launches"),
            count_if(is_purchase).alias("buyers"),
            zeroifnull(F.sum(when(is_purchase, col("spend")))).alias("spend"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("sale_step", "buyer_step")
            ),
        )
        .withColumns(
            {
                "on_sale": F.sum("sale_step").over(running_window),
                "recent": F.sum("buyer_step").over(running_window),
            }
        )
    )
    daily_cols = ["launches", "buyers", "spend"]
    return forward_fill(
        daily_activity, ["family"], "dt", lit(settings.cutoff), reset=daily_cols
    ).select(
        "family",
        "dt",
        col("on_sale").alias("products_on_sale"),
        *daily_cols,
        col("recent").alias(f"buyers_{trailing_days}d"),
    )
