"""Tier cubes, and the buyers behind them.

A cube holds a product's cumulative buyers and spend by day since launch and by the buyer's tier.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from launchlens.config import (
    BOX,
    DEFAULT_SETTINGS,
    MARKET_USER_KEY,
    PRODUCT_KEY,
    SPIN,
    Settings,
)
from launchlens.operators.products import (
    ProductIds,
    anchor_dates,
    select_kpi_rows,
    build_sale_windows,
    summarize_sales,
)
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    is_first_purchase_day,
    get_market_usage,
    aggregate_buyer_totals,
    build_spend_vectors,
)
from launchlens.operators.scaling import broadcast_if_small
from launchlens.operators.tiers import (
    CELL_KEY,
    TIER_METHODS,
    NON_PAID,
    TIER_COLUMNS,
    accumulate_cube,
    classify,
    get_market_snapshots,
    has_family_anchor_snapshot,
    build_tier_lookup,
    build_tier_cube,
    with_tiers,
)
from launchlens.plans.loads import read_loaded_table
from launchlens.plans.refresh import with_batch, build_worklist
from launchlens.sources.result_store import ResultStore
from launchlens.sources.warehouse import Source, read_optional_table, read_table
from launchlens.sources.workspace import checkpoint

BATCH_SIZES = {SPIN: 20, BOX: 20}
_CUBE_COLUMNS = [*CELL_KEY, "users", "total_uc"]


def spin_tier_cube(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
    loaded_folder: str | None = None,
) -> DataFrame:
    """The cube of spins, from the ledger's debits. Spend is truncated after it is summed.

    With a ``loaded_folder``, user-level rows come from the day partitions of ``partitioned_warehouse_load``.
    """
    kpi = select_kpi_rows(
        settings.market,
        spin_kpi=read_table(spark, source, "spin_kpi"),
        products=products,
    )
    ledger, snapshots = (
        (
            read_loaded_table(spark, loaded_folder, table)
            if loaded_folder
            else read_table(spark, source, table)
        )
        for table in ("spin_ledger", "tier_snapshot")
    )

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)
    days = classify(
        buyer_days(find_purchases(calendar, ledger=ledger)),
        build_tier_lookup(snapshots, calendar),
    )
    return (
        build_tier_cube(days, settings.horizon)
        .join(calendar.names, "sale_id")
        .select("product_id", *_CUBE_COLUMNS)
    )


def box_tier_cube(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
    loaded_folder: str | None = None,
) -> DataFrame:
    """The cube of boxes, from the usage records. Refunds count against spend.

    With a ``loaded_folder``, user-level rows come from the day partitions of ``partitioned_warehouse_load``.
    """
    kpi = select_kpi_rows(
        settings.market, box_kpi=read_table(spark, source, "box_kpi"), products=products
    )
    usage, snapshots = (
        (
            read_loaded_table(spark, loaded_folder, table)
            if loaded_folder
            else read_table(spark, source, table)
        )
        for table in ("box_usage", "tier_snapshot")
    )

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)
    days = classify(
        buyer_days(find_purchases(calendar, usage=usage)),
        build_tier_lookup(snapshots, calendar),
    )
    return (
        build_tier_cube(days, settings.horizon)
        .join(calendar.names, "sale_id")
        .select("product_id", *_CUBE_COLUMNS)
    )


def all_market_spin_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The cube of spins for every market in one pass. A debit counts in each market whose gate its buyer passes."""
    kpi = select_kpi_rows(None, spin_kpi=read_table(spark, source, "spin_kpi"))
    ledger = read_table(spark, source, "spin_ledger")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), market=None)
    days = classify(
        buyer_days(find_purchases(calendar, ledger=ledger)),
        build_tier_lookup(snapshots, calendar),
    )
    return (
        build_tier_cube(days, settings.horizon)
        .join(calendar.lookup, "sale_id")
        .select("country", "product_id", *_CUBE_COLUMNS)
    )


def all_market_box_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The cube of boxes for every market in one pass, each with its own launches and snapshots."""
    kpi = select_kpi_rows(None, box_kpi=read_table(spark, source, "box_kpi"))
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), market=None)
    days = classify(
        buyer_days(find_purchases(calendar, usage=usage)),
        build_tier_lookup(snapshots, calendar),
    )
    return (
        build_tier_cube(days, settings.horizon)
        .join(calendar.lookup, "sale_id")
        .select("country", "product_id", *_CUBE_COLUMNS)
    )


def tier_cube_run_gate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Both families' cubes under the wide market gate. The buyers it adds are Non-Paid by every method."""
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
    admitted = (
        buyer_days(find_purchases(calendar, ledger, usage))
        .join(calendar.names.drop("product_id"), "sale_id")
        .join(build_tier_lookup(snapshots, calendar), MARKET_USER_KEY)
        .filter(has_family_anchor_snapshot(calendar))
    )
    return (
        build_tier_cube(with_tiers(admitted), settings.horizon)
        .join(calendar.names, "sale_id")
        .select(*PRODUCT_KEY, *_CUBE_COLUMNS)
    )


def cube_from_daily_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The cube of boxes with no sale window, cutoff or market gate, so that early and late purchases show."""
    kpi = select_kpi_rows(settings.market, box_kpi=read_table(spark, source, "box_kpi"))
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)
    spending = get_market_usage(usage, settings.market)
    days = buyer_days(
        calendar.attach(
            spending, ["product_id", "country"], sales=col("launch").isNotNull()
        )
    )
    days = with_tiers(
        days.join(build_tier_lookup(snapshots, calendar), MARKET_USER_KEY, "left")
    )
    cube = build_tier_cube(days.replace("", NON_PAID, TIER_COLUMNS), settings.horizon)
    return cube.join(calendar.names, "sale_id").select("product_id", *_CUBE_COLUMNS)


def _build_snapshot_count_lookup(snapshots: DataFrame) -> DataFrame:
    """Per market user, a map from day to that day's number of snapshot rows, in all and for each tier."""
    return (
        snapshots.groupBy(*MARKET_USER_KEY, "dt", "pay_level")
        .agg(count("*").alias("copies"))
        .repartition(*MARKET_USER_KEY)
        .groupBy(*MARKET_USER_KEY, "dt")
        .agg(
            F.sum("copies").alias("copies"),
            collect_list(struct("pay_level", "copies")).alias("tiers"),
        )
        .groupBy(*MARKET_USER_KEY)
        .agg(
            map_from_entries(
                collect_list(struct("dt", struct("copies", "tiers")))
            ).alias("card")
        )
        .hint("merge")
    )


def _compute_weighted_increments(admitted: DataFrame) -> DataFrame:
    """Cube increments that count a buyer once per combination of one snapshot row from each anchor."""

    def seen_on(anchor: Column) -> Column:
        one = lit(1).cast("long").alias("copies")
        unseen = struct(
            one, array(struct(lit(NON_PAID).alias("pay_level"), one)).alias("tiers")
        )
        return coalesce(
            when(array_contains("batch_days", anchor), col("card")[anchor]), unseen
        )

    def with_others(method: str) -> Column:
        copies = (
            col(other)["copies"].cast("decimal(12, 0)")
            for other in TIER_METHODS
            if other != method
        )
        return col(method).withField("others", operator.mul(*copies)).alias(method)

    # Weighted spend soon passes 2^53, beyond which a double would round it, and the weights can pass a long.
    weight = col("tier.copies").cast("decimal(12, 0)") * col("seen.others")
    weighted_spend = col("spend").cast("decimal(28, 6)") * weight
    return (
        admitted.withColumns(
            {method: seen_on(anchor) for method, anchor in anchor_dates().items()}
        )
        .withColumn("arrivals", is_first_purchase_day().cast("long"))
        .unpivot(
            ["sale_id", "day_n", "spend", "arrivals"],
            list(map(with_others, TIER_METHODS)),
            "method",
            "seen",
        )
        .withColumn("tier", explode("seen.tiers"))
        .withColumns({"arrivals": col("arrivals") * weight, "spend": weighted_spend})
        .select("sale_id", "method", "tier.pay_level", "day_n", "arrivals", "spend")
    )


def batched_tier_cube(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batch_sizes: Mapping[str, int] = BATCH_SIZES,
) -> DataFrame:
    """The cubes of the day's worklist, with the side effects of computing them in batches of these sizes.

    A job that filters its scans by the dates of a whole batch, and joins snapshots without resolving repeats, gives
    figures that depend on the batching and count some buyers more than once. This reproduces those figures, for
    checking a migration against what was published. It does so in one pass: each sale is given its batch's dates,
    and the repeats become weights.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")
    store = ResultStore(
        spark, settings, prior=read_optional_table(spark, source, "prior_store")
    )

    kpi = select_kpi_rows(settings.market, spin_kpi, box_kpi)
    work = checkpoint(build_worklist(summarize_sales(kpi, settings), store))
    calendar = SaleCalendar(
        build_sale_windows(kpi, settings.cutoff).join(work, PRODUCT_KEY, "left_semi"),
        settings.market,
    )
    scopes = checkpoint(
        with_batch(work, batch_sizes)
        .join(calendar.names, PRODUCT_KEY)
        .groupBy("family", "batch")
        .agg(
            collect_list("sale_id").alias("members"),
            F.min("launch").alias("scan_from"),
            F.max("end_date").alias("scan_to"),
            array_distinct(
                flatten(collect_list(array(*anchor_dates().values())))
            ).alias("batch_days"),
        )
        .select(
            explode("members").alias("sale_id"), "scan_from", "scan_to", "batch_days"
        )
    )
    scanned_days = (
        scopes.select(explode("batch_days").alias("dt"))
        .agg(collect_set("dt"))
        .first()[0]
    )

    admitted = (
        buyer_days(find_purchases(calendar, ledger, usage))
        .join(
            _build_snapshot_count_lookup(
                get_market_snapshots(snapshots, settings.market, scanned_days)
            ),
            MARKET_USER_KEY,
        )
        .join(broadcast_if_small(scopes), "sale_id")
        .filter(col("dt").between(col("scan_from"), col("scan_to")))
        .filter(arrays_overlap(map_keys("card"), "batch_days"))
    )
    cube = accumulate_cube(_compute_weighted_increments(admitted), settings.horizon)
    return cube.join(calendar.names, "sale_id").select(*PRODUCT_KEY, *_CUBE_COLUMNS)


def buyer_daily_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Purchases and spend of each user on each product, per day of its sale."""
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
    days = buyer_days(find_purchases(calendar, ledger, usage))
    return days.join(calendar.names, "sale_id").select(
        *PRODUCT_KEY, "user_id", "dt", "day_n", "purchases", "spend"
    )


def buyer_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """When each buyer of a product started and stopped, on how many days they bought, and for how much."""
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
    totals = (
        buyer_days(find_purchases(calendar, ledger, usage))
        .groupBy("sale_id", "user_id")
        .agg(
            F.min("dt").alias("first_dt"),
            F.min("day_n").alias("first_day"),
            F.max("day_n").alias("last_day"),
            count("*").alias("purchase_days"),
            F.sum("spend").alias("total"),
        )
    )
    return calendar.names.join(totals, "sale_id").drop("sale_id")


def buyer_cumulative_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each buyer's running spend at every day up to the horizon, for drilling into a cube cell."""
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
    vectors = build_spend_vectors(
        buyer_days(find_purchases(calendar, ledger, usage)), settings.horizon
    )
    return vectors.join(calendar.names, "sale_id").select(
        *PRODUCT_KEY, "user_id", "first_day", "cum_spend", "total"
    )


def classify_buyers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The buyers who belong to the market, with their tier on launch day and on two earlier month ends."""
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
    return buyers.join(calendar.names, "sale_id").select(
        *PRODUCT_KEY, "user_id", "first_day", "total", *TIER_COLUMNS
    )
