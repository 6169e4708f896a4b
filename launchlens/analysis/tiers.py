"""Spend tier analyses: buyer segmentation by product, tiers derived from spend, and tier changes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    element_at,
    explode,
    lag,
    last,
    last_day,
    lead,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, MARKET_USER_KEY, PRODUCT_KEY, Settings
from launchlens.operators.products import (
    CATEGORIES,
    select_kpi_rows,
    build_sale_windows,
    with_matched_rules,
)
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    get_ledger_debits,
    aggregate_buyer_totals,
)
from launchlens.operators.scaling import broadcast_if_small
from launchlens.operators.tiers import (
    TIERS,
    by_method,
    classify,
    get_daily_tiers,
    get_market_snapshots,
    get_month_end_tiers,
    build_tier_lookup,
    tier_to_number,
    spend_to_tier,
)
from launchlens.sources.schemas import DEBIT
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import new_output_path

DAYS_PER_MONTH = 30


def category_tier_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate distinct buyers and spend by category and launch-day tier, including 'other' and 'all' categories."""
    rules = read_table(spark, source, "category_rules")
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
    matched_categories = array_intersect("matched.category", lit(list(CATEGORIES)))
    rollup_categories = array_append(
        when(size(matched_categories) > 0, matched_categories).otherwise(
            array(lit("other"))
        ),
        "all",
    )
    sale_categories = with_matched_rules(calendar.rows, rules).select(
        "sale_id", rollup_categories.alias("categories")
    )

    # Flag one row per user to count distinct users while the data is still partitioned by user.
    user_category_window = Window.partitionBy(*MARKET_USER_KEY, "category").orderBy(
        "lv_period", "sale_id"
    )
    category_window = Window.partitionBy("category")
    return (
        classify(
            aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
            build_tier_lookup(snapshots, calendar),
        )
        .join(broadcast_if_small(sale_categories), "sale_id")
        .withColumn("category", explode("categories"))
        .withColumn("previous_tier", lag("lv_period").over(user_category_window))
        .groupBy("category", col("lv_period").alias("pay_level"))
        .agg(
            count_distinct("sale_id").alias("products"),
            count_if(~col("previous_tier").eqNullSafe(col("lv_period"))).alias(
                "buyers"
            ),
            F.sum("total").alias("spend"),
            count_if(col("previous_tier").isNull()).alias("category_buyers"),
        )
        .withColumn("category_buyers", F.sum("category_buyers").over(category_window))
        .withColumn(
            "spend_share", try_divide("spend", F.sum("spend").over(category_window))
        )
    )


def tier_migration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each product's buyer tier transitions from the two baseline month ends to launch day."""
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
    baseline_cols = [col(f"lv_{method}").alias(method) for method in ("3m", "1m")]
    baseline_buyers = F.sum("buyers").over(
        Window.partitionBy("sale_id", "baseline", "from_level")
    )
    tier_delta = tier_to_number(col("to_level")) - tier_to_number(col("from_level"))
    direction = (
        when(tier_delta > 0, "up")
        .when(tier_delta < 0, "down")
        .when(tier_delta == 0, "same")
        .otherwise("unknown")
    )
    transitions = (
        classify(
            aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
            build_tier_lookup(snapshots, calendar),
        )
        .unpivot(
            ["sale_id", "lv_period", "total"], baseline_cols, "baseline", "from_level"
        )
        .groupBy(
            "sale_id", "baseline", "from_level", col("lv_period").alias("to_level")
        )
        .agg(count("*").alias("buyers"), F.sum("total").alias("spend"))
        .withColumns({"share": col("buyers") / baseline_buyers, "move": direction})
    )
    return calendar.names.join(transitions, "sale_id").drop("sale_id")


def tier_penetration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of each tier's launch-day users who bought each product.

    Market users are aggregated once per launch date, which avoids a row per user and product.
    """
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
    launch_days = calendar.anchor_days(anchors=["launch"])
    launch_tiers = get_daily_tiers(
        snapshots, settings.market, launch_days
    ).withColumnRenamed("dt", "launch")
    sales_by_tier = (
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .join(launch_tiers, [*MARKET_USER_KEY, "launch"])
        .groupBy("sale_id", "pay_level")
        .agg(count("*").alias("buyers"), F.sum("total").alias("spend"))
    )
    return (
        launch_tiers.groupBy("launch", "pay_level")
        .agg(count("*").alias("market_users"))
        .join(calendar.lookup, "launch")
        .join(sales_by_tier, ["sale_id", "pay_level"], "left")
        .select(*PRODUCT_KEY, "pay_level", "market_users", "buyers", "spend")
        .fillna(0)
        .withColumn("penetration", col("buyers") / col("market_users"))
        .withColumn("spend_per_buyer", try_divide("spend", "buyers"))
    )


def tier_at_purchase(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each product's spend by the buyer's latest tier as of the purchase date.

    The as-of join unions purchases and snapshots and forward-fills the tier per user, so each purchase matches
    at most one snapshot. Within a day, snapshots sort from lowest to highest tier, followed by purchases.
    """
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
    market_snapshots = (
        get_market_snapshots(snapshots, settings.market)
        .filter(col("dt") <= settings.cutoff)
        .distinct()
    )
    is_purchase = col("sale_id").isNotNull()
    as_of_window = (
        Window.partitionBy(*MARKET_USER_KEY)
        .orderBy("dt", is_purchase, tier_to_number(col("pay_level")), "pay_level")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tier_metrics = (
        market_snapshots.withColumn("seen_on", col("dt"))
        .unionByName(
            buyer_days(find_purchases(calendar, ledger, usage)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in ("pay_level", "seen_on")
            }
        )
        .filter(is_purchase & col("seen_on").isNotNull())
        .groupBy("sale_id", "pay_level")
        .agg(
            count("*").alias("buyer_days"),
            count_distinct("user_id").alias("buyers"),
            F.sum("spend").alias("spend"),
            F.max(datediff("dt", "seen_on")).alias("max_age_days"),
        )
    )
    return calendar.names.join(tier_metrics, "sale_id").drop("sale_id")


def bucket_spend_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each user's spend per calendar month across all products and markets, and bucket it into a tier."""
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    debits = ledger.filter(col("direction") == DEBIT).select(
        "user_id", "dt", F.abs("delta").alias("amount")
    )
    return (
        debits.unionByName(usage.select(*debits.columns))
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", trunc("dt", "month").alias("month_start"))
        .agg(F.sum("amount").alias("spend"))
        .withColumn("pay_level", spend_to_tier(col("spend")))
    )


def spend_based_tier_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each product's buyers and spend by tiers derived from monthly ledger spend during and before the sale.

    Spend over a date range is the difference between the user's cumulative spend at its two boundaries. Each
    buyer therefore adds five boundary rows to the user's timeline, which avoids a join to every day in three ranges.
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
    boundary_dates = {
        "before_3m": last_day(add_months("launch", -4)),
        "before_1m": last_day(add_months("launch", -2)),
        "before_month": last_day(add_months("launch", -1)),
        "before_sale": date_sub("launch", 1),
        "after_sale": col("eff_end"),
    }
    buyer_cols = ["user_id", "sale_id", "total", "sale_days"]
    boundary_rows = (
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .join(calendar.lookup.select("sale_id", "eff_end"), "sale_id")
        .withColumns({"sale_days": datediff("eff_end", "launch") + 1, **boundary_dates})
        .unpivot(buyer_cols, list(boundary_dates), "reading", "dt")
    )
    daily_spend = (
        get_ledger_debits(ledger)
        .groupBy("user_id", "dt")
        .agg(F.sum("spend").alias("spend"))
    )
    cumulative_spend = (
        boundary_rows.unionByName(daily_spend, allowMissingColumns=True)
        .withColumn(
            "outlay",
            zeroifnull(
                F.sum("spend").over(Window.partitionBy("user_id").orderBy("dt"))
            ),
        )
        .filter(col("reading").isNotNull())
        .groupBy(*buyer_cols)
        .agg(
            *(
                F.max(when(col("reading") == name, col("outlay"))).alias(name)
                for name in boundary_dates
            )
        )
    )

    monthly_spend = {
        "lv_period": (col("after_sale") - col("before_sale"))
        * DAYS_PER_MONTH
        / col("sale_days"),
        "lv_3m": (col("before_month") - col("before_3m")) / 3,
        "lv_1m": col("before_month") - col("before_1m"),
    }
    buyer_tiers = cumulative_spend.select(
        "sale_id",
        "total",
        *(spend_to_tier(spend).alias(name) for name, spend in monthly_spend.items()),
    )
    totals = (
        by_method(buyer_tiers)
        .groupBy("sale_id", "method", "pay_level")
        .agg(count("*").alias("users"), F.sum("total").cast("long").alias("total_uc"))
    )
    return calendar.names.join(totals, "sale_id").drop("sale_id")


def tier_history(
    spark: SparkSession, source: Source, history_folder: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 tier history for all markets, with one row per continuous period in a tier.

    Only the first snapshot of each period is kept. Its end is derived from the first snapshot of the next period.
    """
    snapshots = read_table(spark, source, "tier_snapshot")

    user_window = Window.partitionBy(*MARKET_USER_KEY).orderBy("dt")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous_level": lag("pay_level").over(user_window),
        "previous_day": lag("dt").over(user_window),
        "days_before": row_number().over(user_window) - 1,
        "days": count("*").over(unbounded_window),
        "last_day": F.max("dt").over(unbounded_window),
    }
    tier_periods = (
        get_daily_tiers(snapshots, market=None)
        .withColumns(window_cols)
        .filter(~col("pay_level").eqNullSafe(col("previous_level")))
        .select(
            *MARKET_USER_KEY,
            col("dt").alias("valid_from"),
            lead("dt").over(user_window).alias("valid_to"),
            coalesce(lead("previous_day").over(user_window), "last_day").alias(
                "last_seen"
            ),
            "pay_level",
            "previous_level",
            (
                coalesce(lead("days_before").over(user_window), "days")
                - col("days_before")
            ).alias("snapshot_days"),
        )
    )

    with VersionedFolder(
        spark, history_folder or new_output_path(spark, "tier-history")
    ).publish("spells") as path:
        tier_periods.write.parquet(path)
    return spark.read.schema(tier_periods.schema).parquet(path)


def tier_mix_projection(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Project each market's expected users per tier by month, starting at the last month end before the run date.

    Uses a Markov chain whose transition probabilities are estimated from each market's month-to-month transitions.
    """
    snapshots = read_table(spark, source, "tier_snapshot")

    def transition_probability(target_tier: int) -> Column:
        identity_probability = (col("tier") == target_tier).cast("double")
        return coalesce(
            try_divide(count_if(col("next_tier") == target_tier), count("next_tier")),
            identity_probability,
        )

    # One row per market, holding its initial user count per tier and its transition matrix.
    start_date = last_day(add_months(lit(settings.run_date), -1))
    markov_chains = (
        get_month_end_tiers(snapshots, market=None)
        .groupBy("country", "tier")
        .agg(
            count_if(col("dt") == start_date).cast("double").alias("users"),
            array(*map(transition_probability, range(len(TIERS)))).alias("chances"),
        )
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("tier", "users"))).alias("start"),
            sort_array(collect_list(struct("tier", "chances"))).alias("origins"),
            F.sum("users").alias("users"),
        )
        .filter(col("users") > 0)
    )

    tier_indices = sequence(lit(0), lit(len(TIERS) - 1))

    def project_tier_users(mix: Column, target_tier: Column) -> Column:
        inflows = transform(
            "origins",
            lambda origin: mix[origin["tier"]] * origin["chances"][target_tier],
        )
        return aggregate(inflows, lit(0.0), lambda acc, inflow: acc + inflow)

    def append_next_month(mixes: Column, _: Column) -> Column:
        latest_mix = element_at(mixes, -1)
        return concat(
            mixes,
            array(
                transform(
                    tier_indices,
                    lambda target_tier: project_tier_users(latest_mix, target_tier),
                )
            ),
        )

    initial_mix = transform(
        tier_indices, lambda tier: coalesce(col("start")[tier], lit(0.0))
    )
    monthly_mixes = aggregate(
        array_repeat(lit(0), months),
        array(initial_mix).cast("array<array<double>>"),
        append_next_month,
    )
    return (
        markov_chains.select(
            "country", posexplode(monthly_mixes).alias("months_ahead", "mix")
        )
        .select(
            "country", "months_ahead", posexplode("mix").alias("tier", "expected_users")
        )
        .select(
            "country",
            "months_ahead",
            lit(list(TIERS))[col("tier")].alias("pay_level"),
            "expected_users",
        )
    )
