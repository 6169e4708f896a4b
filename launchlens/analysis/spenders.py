"""Buyer analyses: top spenders, spend concentration, new and returning payers, retention and currency balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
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
    last_day,
    lead,
    least,
    lit,
    make_ym_interval,
    min_by,
    months_between,
    product,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    aggregate_buyer_totals,
)
from launchlens.operators.scaling import forward_fill, log_bucket, with_position
from launchlens.operators.tiers import (
    NON_PAID,
    classify,
    get_daily_tiers,
    build_tier_lookup,
)
from launchlens.sources.schemas import CREDIT, DEBIT
from launchlens.sources.warehouse import Source, read_table


def top_spenders(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 10,
) -> DataFrame:
    """Return each product's top in-market spenders, with their launch-day tier and share of product spend.

    Spark applies the top-N limit within each task before the shuffle, so best-selling products do not cause skew.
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
    buyers = classify(
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
        build_tier_lookup(snapshots, calendar),
    )
    position = row_number().over(
        Window.partitionBy("sale_id").orderBy(desc("total"), "user_id")
    )
    spend_share = try_divide("total", "sale_total").alias("spend_share")
    return (
        buyers.withColumn("position", position)
        .filter(col("position") <= top)
        .join(
            buyers.groupBy("sale_id").agg(F.sum("total").alias("sale_total")), "sale_id"
        )
        .join(calendar.names, "sale_id")
        .select(*PRODUCT_KEY, "position", "user_id", "total", "lv_period", spend_share)
    )


def spend_concentration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute spend concentration per product: exact percentiles, the top 1%'s share, and the Gini coefficient.

    Buyers with equal totals are grouped first, so each distinct total represents a range of consecutive ranks.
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
    total = col("total")
    tie_count = col("tied")
    buyer_count = col("peers")
    spend_histogram = (
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .filter(total > 0)
        .groupBy("sale_id", "total")
        .agg(count("*").alias("tied"))
    )
    ranked = with_position(
        spend_histogram,
        ["sale_id"],
        log_bucket(total, steps=8),
        ["total"],
        F.sum(tie_count),
        weight=tie_count,
    )

    last_rank = col("position")
    top_rank_threshold = buyer_count - ceil(buyer_count / 100)
    top_buyer_count = least(tie_count, greatest(last_rank - top_rank_threshold, lit(0)))
    # The Gini coefficient weights rank i of n by 2i - n - 1. Use the mean weight across the tied ranks.
    gini_weight = 2 * last_rank - tie_count - buyer_count
    spend = F.sum(tie_count * total)
    metrics = ranked.groupBy("sale_id").agg(
        F.sum(tie_count).alias("buyers"),
        spend.alias("spend"),
        *(
            F.min(when(100 * last_rank >= percentile * buyer_count, total)).alias(
                f"p{percentile}"
            )
            for percentile in (50, 90, 99)
        ),
        (F.sum(top_buyer_count * total) / spend).alias("top_share"),
        (F.sum(gini_weight * (tie_count * total)) / (F.sum(tie_count) * spend)).alias(
            "gini"
        ),
    )
    return calendar.names.join(metrics, "sale_id").drop("sale_id")


def buyer_cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention and cumulative spend per user for cohorts defined by first purchase month."""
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
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_activity = (
        find_purchases(calendar, ledger, usage)
        .groupBy("user_id", trunc("dt", "month").alias("month"))
        .agg(F.sum("spend").alias("spend"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_users"), F.sum("spend").alias("spend"))
        .withColumns(
            {
                "cohort_users": first("active_users").over(cumulative_window),
                "cum_spend": F.sum("spend").over(cumulative_window),
            }
        )
    )
    months_to_cutoff = months_between(
        lit(settings.cutoff.replace(day=1)), "cohort_month"
    ).cast("int")
    return forward_fill(
        cohort_activity,
        ["cohort_month"],
        "months_since",
        months_to_cutoff,
        reset=["active_users", "spend"],
    ).select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        "spend",
        try_divide("active_users", "cohort_users").alias("retention"),
        try_divide("cum_spend", "cohort_users").alias("cum_spend_per_user"),
    )


def payer_status_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    lapse_days: int = 30,
) -> DataFrame:
    """Derive cumulative payer curves from purchase history, for reconciliation against the KPI tables.

    Status is assigned on the day a buyer first purchases a product: 'new' if they have no earlier purchases,
    'returning' after a gap of more than ``lapse_days``, and 'continuing' otherwise.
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
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("dt"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    user_sale_window = Window.partitionBy("user_id", "sale_id").orderBy("dt")
    gap_days = first("pause").over(user_sale_window)
    status = (
        when(gap_days.isNull(), "new")
        .when(gap_days > lapse_days, "returning")
        .otherwise("continuing")
    )
    series_keys = ["sale_id", "status"]
    cumulative_window = Window.partitionBy(*series_keys).orderBy("d_preset")
    running_totals = (
        buyer_days(find_purchases(calendar, ledger, usage))
        .withColumn("pause", datediff("dt", F.max("dt").over(prior_days_window)))
        .withColumns(
            {"status": status, "arrives": row_number().over(user_sale_window) == 1}
        )
        .filter(col("day_n") <= settings.horizon)
        .groupBy(*series_keys, col("day_n").alias("d_preset"))
        .agg(count_if("arrives").alias("users"), F.sum("spend").alias("spend"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("users", "spend")}
        )
    )
    curves = forward_fill(
        running_totals, series_keys, "d_preset", lit(settings.horizon)
    )
    return calendar.names.join(curves, "sale_id").drop("sale_id")


def monthly_spend_bridge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the month-over-month change in product spend by movement: new, returning, lapsed, up, down or same.

    Buyers are grouped by their tier on the last day of the previous month, defaulting to Non-Paid without a snapshot.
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
    user_window = Window.partitionBy("user_id").orderBy("month")
    monthly_spend = (
        find_purchases(calendar, ledger, usage)
        .groupBy("user_id", trunc("dt", "month").alias("month"))
        .agg(F.sum("spend").alias("spend"))
        .withColumns(
            {
                "months_since": months_between("month", lag("month").over(user_window)),
                "months_until": months_between(
                    lead("month").over(user_window), "month"
                ),
                "last_spend": lag("spend").over(user_window),
            }
        )
    )

    def build_movement_struct(*values: Column) -> Column:
        field_names = ("month_start", "movement", "spend_before", "spend")
        return struct(*(value.alias(name) for name, value in zip(field_names, values)))

    # Emit one movement per active user-month, plus a 'lapsed' row for the next month if it has no purchases.
    spend = col("spend")
    last_spend = col("last_spend")
    months_since = col("months_since")
    movement = (
        when(months_since.isNull(), "new")
        .when(months_since > 1, "returning")
        .when(spend > last_spend, "up")
        .when(spend < last_spend, "down")
        .otherwise("same")
    )
    active_row = build_movement_struct(
        col("month"),
        movement,
        when(months_since == 1, last_spend).otherwise(0.0),
        spend,
    )
    lapsed_row = build_movement_struct(
        add_months("month", 1), lit("lapsed"), spend, lit(0.0)
    )
    movements = monthly_spend.select(
        "user_id",
        inline(array(active_row, when(~col("months_until").eqNullSafe(1), lapsed_row))),
    )

    month_end_tiers = get_daily_tiers(
        snapshots.filter(col("dt") == last_day("dt")), settings.market
    )
    opening_tiers = month_end_tiers.select(
        "user_id", date_add("dt", 1).alias("month_start"), "pay_level"
    )
    return (
        movements.filter(col("month_start") <= settings.cutoff)
        .join(opening_tiers, ["user_id", "month_start"], "left")
        .fillna({"pay_level": NON_PAID})
        .groupBy("month_start", "pay_level", "movement")
        .agg(
            count("*").alias("users"),
            F.sum("spend_before").alias("spend_before"),
            F.sum("spend").alias("spend"),
        )
        .withColumn("spend_change", col("spend") - col("spend_before"))
    )


def payer_survival(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    lapse_days: int = 30,
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for new and returning payers, by starting tier.

    An active period ends after ``lapse_days`` without a purchase. Periods still open at the cutoff are
    right-censored: they count as at risk for their observed duration.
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
    purchase_days = (
        find_purchases(calendar, ledger, usage).select("user_id", "dt").distinct()
    )
    tiers = get_daily_tiers(
        snapshots.filter(col("dt") <= settings.cutoff), settings.market
    )

    # Union purchases with snapshots and forward-fill per user to get each purchase's as-of tier without a join.
    user_window = Window.partitionBy("user_id").orderBy("dt")
    active_periods = (
        purchase_days.withColumn("buys", lit(True))
        .unionByName(tiers, allowMissingColumns=True)
        .withColumn(
            "pay_level",
            coalesce(
                last("pay_level", ignorenulls=True).over(user_window), lit(NON_PAID)
            ),
        )
        .filter(col("buys"))
        .withColumn("returns", datediff("dt", lag("dt").over(user_window)) > lapse_days)
        .withColumn("earlier_spells", count_if("returns").over(user_window))
        .groupBy("user_id", "earlier_spells")
        .agg(
            min_by("pay_level", "dt").alias("pay_level"),
            F.min("dt").alias("first_dt"),
            date_add(F.max("dt"), lapse_days).alias("lapses_on"),
        )
    )

    status = (
        when(col("earlier_spells") == 0, "new").otherwise("returning").alias("status")
    )
    duration_days = datediff(
        least("lapses_on", lit(settings.cutoff)), "first_dt"
    ).alias("days")
    has_lapsed = col("lapses_on") <= settings.cutoff
    segment_window = Window.partitionBy("status", "pay_level")
    return (
        active_periods.groupBy(status, "pay_level", duration_days)
        .agg(
            count_if(has_lapsed).alias("lapsed"),
            count_if(~has_lapsed).alias("still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(col("lapsed") + col("still_open")).over(
                segment_window.orderBy(desc("days"))
            ),
        )
        .withColumn(
            "survival",
            product(1 - col("lapsed") / col("at_risk")).over(
                segment_window.orderBy("days")
            ),
        )
        .select(
            "status", "pay_level", "days", "at_risk", "lapsed", "still_open", "survival"
        )
    )


def _build_fifo_credit_lots(daily_totals: DataFrame) -> DataFrame:
    """Split each user's credits into FIFO lots with a ``size`` and ``credited_on`` and ``spent_on`` dates.

    Spend consumes the oldest credit first, so cumulative credit and cumulative funded spend can be sorted together.
    Each day contributes one breakpoint for each, and the interval between adjacent breakpoints is a lot. A spend
    breakpoint also carries that day's ``unfunded`` amount: the increase in the running maximum of the overdraft.
    """
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_days_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    overdraft = col("all_spent") - col("all_credited")
    cum_unfunded, prev_cum_unfunded = (
        greatest(F.max(overdraft).over(window), lit(0.0))
        for window in (cumulative_window, prior_days_window)
    )
    breakpoints = (
        daily_totals.withColumns(
            {
                "all_credited": F.sum("credited").over(cumulative_window),
                "all_spent": F.sum("spent").over(cumulative_window),
            }
        )
        .withColumn(
            "all_consumed", least(col("all_spent") - cum_unfunded, "all_credited")
        )
        .withColumn("unfunded", cum_unfunded - prev_cum_unfunded)
        .unpivot(
            ["user_id", "dt", "unfunded"],
            ["all_credited", "all_consumed"],
            "kind",
            "point",
        )
    )

    # Assign each lot to the first day whose running total reaches the lot's upper bound.
    descending_window = Window.partitionBy("user_id").orderBy(desc("point"), desc("dt"))
    is_credit = col("kind") == "all_credited"
    return breakpoints.select(
        "dt",
        when(~is_credit, col("unfunded")).alias("unfunded"),
        (col("point") - lead("point", 1, 0.0).over(descending_window)).alias("size"),
        F.min(when(is_credit, col("dt"))).over(descending_window).alias("credited_on"),
        F.min(when(~is_credit, col("dt"))).over(descending_window).alias("spent_on"),
    )


def currency_balance_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a monthly currency statement with credits, spend, closing balance, and mean holding time and age.

    Opening balances are zero. Each day's credits are applied before its debits, which consume credit in FIFO order.
    Spend exceeding the balance is reported as ``unfunded`` and is never offset against later credit.
    """
    ledger = read_table(spark, source, "spin_ledger")

    direction = col("direction")
    amount = F.abs(zeroifnull("delta"))
    daily_totals = (
        ledger.filter(
            col("user_id").isNotNull()
            & direction.isin(CREDIT, DEBIT)
            & (col("dt") <= settings.cutoff)
        )
        .groupBy("user_id", "dt")
        .agg(
            F.sum(when(direction == CREDIT, amount).otherwise(0.0)).alias("credited"),
            F.sum(when(direction == DEBIT, amount).otherwise(0.0)).alias("spent"),
        )
    )

    # Pre-aggregate lots by month so that only a few rows are exploded across the statement months.
    lot_size = col("size")
    cutoff = lit(settings.cutoff)
    one_month = make_ym_interval(months=lit(1))
    statement_months = sequence(
        least("dt", "credited_on"), trunc(cutoff, "month"), one_month
    )
    monthly_flows = (
        _build_fifo_credit_lots(daily_totals)
        .groupBy(
            *(
                trunc(name, "month").alias(name)
                for name in ("dt", "credited_on", "spent_on")
            )
        )
        .agg(
            F.sum("unfunded").alias("unfunded"),
            F.sum(lot_size).alias("size"),
            F.sum(lot_size * datediff("spent_on", "credited_on")).alias("days_held"),
            F.sum(lot_size * datediff(cutoff, "credited_on")).alias("days_to_cutoff"),
        )
        .withColumn("month_start", explode(statement_months))
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    month = col("month_start")
    is_spent = col("spent_on") == month
    is_held = (col("credited_on") <= month) & (
        col("spent_on").isNull() | (col("spent_on") > month)
    )
    weighted_age_days = col("days_to_cutoff") - lot_size * datediff(
        cutoff, least(last_day(month), cutoff)
    )
    return monthly_flows.groupBy(month).agg(
        sum_if(lot_size, col("credited_on") == month).alias("credited"),
        sum_if(lot_size, is_spent).alias("consumed"),
        sum_if(zeroifnull("unfunded"), col("dt") == month).alias("unfunded"),
        sum_if(lot_size, is_held).alias("balance"),
        try_divide(
            sum_if(col("days_held"), is_spent), sum_if(lot_size, is_spent)
        ).alias("mean_days_held"),
        try_divide(sum_if(weighted_age_days, is_held), sum_if(lot_size, is_held)).alias(
            "mean_age_days"
        ),
    )
