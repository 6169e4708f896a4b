"""The daily run one step at a time: from KPI rows to the calendar, to the cube's cells, to the report's records.

Later views start from earlier ones. Nested details are shown as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_format,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    to_json,
    when,
)

from launchlens.config import (
    BOX,
    DEFAULT_SETTINGS,
    FAMILIES,
    MARKET_USER_KEY,
    PRODUCT_KEY,
    SALE_KEY,
    SPIN,
    Settings,
)
from launchlens.operators.details import (
    CURVE_COLUMNS,
    DETAIL_COLUMNS,
    compact_level,
    nest_cube,
    nest_curves,
)
from launchlens.operators.products import (
    ProductIds,
    build_headline_records,
    is_domestic,
    is_recent,
    is_within_horizon,
    get_distinct_products,
    select_kpi_rows,
    latest_row_agg,
    newest_first,
    build_payer_curves,
    resolve_launches,
    build_sale_windows,
    summarize_sales,
    with_category_flags,
    with_display_names,
)
from launchlens.operators.purchases import (
    ANCHOR_COLUMNS,
    SaleCalendar,
    buyer_days,
    find_purchases,
    get_ledger_debits,
    build_date_filter,
    aggregate_buyer_totals,
    build_spend_vectors,
)
from launchlens.operators.scaling import get_num_partitions
from launchlens.operators.tiers import (
    TIER_METHODS,
    TIER_COLUMNS,
    TIERS,
    TOTAL_HORIZON,
    by_method,
    classify,
    get_market_snapshots,
    build_tier_lookup,
    build_tier_cube,
)
from launchlens.plans.refresh import (
    SALES_TABLES,
    refresh_worklist,
    compute_refreshed_entries,
    build_worklist,
)
from launchlens.plans.report import with_details
from launchlens.sources.result_store import ResultStore
from launchlens.sources.schemas import MEASURES
from launchlens.sources.warehouse import Source, read_optional_table, read_table
from launchlens.sources.workspace import checkpoint


def scan_product_kpi(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """The market's KPI rows of both families, in one shape."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    return select_kpi_rows(settings.market, spin_kpi, box_kpi, products)


def conform_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The KPI rows in the types that are published: ids and dates as text, and figures in whole units."""
    as_text = {
        name: date_format(name, "yyyy-MM-dd") for name in ("dt", "recorded_launch")
    }
    as_whole = {name: col(name).cast("long") for name in MEASURES}
    return scan_product_kpi(spark, source, settings).withColumns(as_text | as_whole)


def launch_lookback(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The KPI rows whose recorded launch is recent enough for the summaries."""
    return scan_product_kpi(spark, source, settings).filter(is_recent(settings))


def exclude_suffix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The KPI rows of the boxes that belong in the market's shop."""
    return scan_product_kpi(spark, source, settings).filter(
        (col("family") == BOX) & is_domestic(settings)
    )


def select_products(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The KPI rows of the products that the day's refresh computes."""
    work = refresh_worklist(spark, source, settings)
    return scan_product_kpi(spark, source, settings).join(
        work, PRODUCT_KEY, "left_semi"
    )


def product_lifespan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each KPI row with the first and last day on which its product is reported."""
    kpi = scan_product_kpi(spark, source, settings)
    return kpi.join(
        kpi.groupBy(*SALE_KEY).agg(
            F.min("dt").alias("first_dt"), F.max("dt").alias("end_date")
        ),
        SALE_KEY,
    )


def first_seen_launch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each spin's launch: the first day on which it is reported."""
    spins = scan_product_kpi(spark, source, settings).filter(col("family") == SPIN)
    return resolve_launches(spins).select("product_id", "launch")


def modal_launch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each box's launch: the date that most of its rows record."""
    boxes = scan_product_kpi(spark, source, settings).filter(col("family") == BOX)
    return resolve_launches(boxes).select("product_id", "launch")


def latest_kpi_row(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each spin's newest KPI row."""
    spins = scan_product_kpi(spark, source, settings).filter(col("family") == SPIN)
    return resolve_launches(spins).select("product_id", "latest.*")


def modal_launch_row(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each box's newest KPI row among those that record its launch."""
    boxes = scan_product_kpi(spark, source, settings).filter(col("family") == BOX)
    return (
        resolve_launches(boxes)
        .select("product_id", "launch", "latest.*")
        .drop("spin_type")
    )


def days_since_launch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each KPI row with the age of its sale, counted from the true launch."""
    kpi = scan_product_kpi(spark, source, settings)
    return kpi.join(
        resolve_launches(kpi).select(*SALE_KEY, "launch"), SALE_KEY
    ).withColumn("day_n", datediff("dt", "launch"))


def month_end_anchors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The three days on which each product's buyers' tiers are read."""
    return build_sale_windows(
        scan_product_kpi(spark, source, settings), settings.cutoff
    ).select(*PRODUCT_KEY, *ANCHOR_COLUMNS)


def effective_end(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's last reported day, and the last day whose purchases count."""
    windows = build_sale_windows(
        scan_product_kpi(spark, source, settings), settings.cutoff
    )
    return windows.select(*PRODUCT_KEY, "end_date", "eff_end")


def anchor_date_set(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The snapshot days that the cubes need, with the number of products that need each."""
    return (
        month_end_anchors(spark, source, settings)
        .filter(col("launch").isNotNull())
        .select(explode(array(*ANCHOR_COLUMNS)).alias("anchor_date"))
        .groupBy("anchor_date")
        .agg(count("*").alias("products"))
    )


def scan_bounds(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """The first and last day of transactions that each family's cubes can need. Without a sale, both are the cutoff."""
    windows = build_sale_windows(
        scan_product_kpi(spark, source, settings, products), settings.cutoff
    )
    # One blank row per family, so that a family without products is reported too.
    families = spark.range(1, numPartitions=1).select(
        explode(lit(list(FAMILIES))).alias("family")
    )
    return (
        windows.unionByName(families, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            coalesce(F.min("launch"), lit(settings.cutoff)).alias("scan_from"),
            coalesce(F.max("eff_end"), lit(settings.cutoff)).alias("scan_to"),
        )
    )


def align_to_launch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The KPI rows whose recorded launch has not slipped, with their day since launch."""
    return (
        days_since_launch(spark, source, settings)
        .filter(col("recorded_launch") == col("launch"))
        .drop("launch")
    )


def horizon_filter(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Of those rows, the ones that payer curves draw on: within the horizon and the cutoff."""
    return align_to_launch(spark, source, settings).filter(is_within_horizon(settings))


def dedupe_product_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Of the rows that payer curves draw on, the one that stands for each product and day."""
    days = (
        horizon_filter(spark, source, settings)
        .groupBy(*PRODUCT_KEY, "day_n")
        .agg(latest_row_agg().alias("latest"))
    )
    return days.select(*PRODUCT_KEY, "latest.*", "day_n")


def active_flag(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Whether each reported product counts as on sale."""
    summary = summarize_sales(scan_product_kpi(spark, source, settings), settings)
    active = coalesce(col("last_dt") >= settings.active_since, lit(False))
    return summary.select(*PRODUCT_KEY, "last_dt", active.alias("active"))


def order_by_launch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The order in which the report lists each family's products."""
    summary = checkpoint(
        summarize_sales(scan_product_kpi(spark, source, settings), settings)
    )
    return newest_first(summary).select(*PRODUCT_KEY, "launch", "position")


def summary_record(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The report's records before labels and details are added."""
    summary = checkpoint(
        summarize_sales(scan_product_kpi(spark, source, settings), settings)
    )
    return build_headline_records(summary, settings)


def scan_spin_ledger(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The ledger rows of the days on which any spin is on sale."""
    ledger = read_table(spark, source, "spin_ledger")
    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    return ledger.filter(build_date_filter(col("dt"), calendar.selling_days(SPIN)))


def scan_box_usage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The market's usage rows of the days on which any box is on sale."""
    usage = read_table(spark, source, "box_usage")
    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    return usage.filter(
        (col("country") == settings.market)
        & build_date_filter(col("dt"), calendar.selling_days(BOX))
    )


def scan_tier_snapshot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The market's snapshots on the anchor days."""
    snapshots = read_table(spark, source, "tier_snapshot")
    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    return get_market_snapshots(snapshots, settings.market, calendar.anchor_days())


def normalize_tier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """All of the market's snapshots, with their tags read as tiers."""
    return get_market_snapshots(
        read_table(spark, source, "tier_snapshot"), settings.market
    )


def ledger_spend(spark: SparkSession, source: Source) -> DataFrame:
    """The ledger's debits as positive spend."""
    ledger = read_table(spark, source, "spin_ledger")
    return get_ledger_debits(ledger).select("user_id", "dt", "reason_id", "spend")


def attribute_spin_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every debit that is a purchase of a spin on sale."""
    ledger = read_table(spark, source, "spin_ledger")
    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    purchases = find_purchases(calendar, ledger=ledger)
    return purchases.select(
        "product_id", "user_id", "dt", datediff("dt", "launch").alias("day_n"), "spend"
    )


def attribute_box_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every usage record that is a purchase of a box on sale."""
    usage = read_table(spark, source, "box_usage")
    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    purchases = find_purchases(calendar, usage=usage)
    return purchases.select(
        "product_id", "user_id", "dt", datediff("dt", "launch").alias("day_n"), "spend"
    )


def distinct_users(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each user who is in the market on some anchor day, or who bought anything, and which of the two."""
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    seen = get_market_snapshots(snapshots, settings.market, calendar.anchor_days())
    return (
        seen.select("user_id", lit(False).alias("bought"))
        .unionByName(
            find_purchases(calendar, ledger, usage).select(
                "user_id", lit(True).alias("bought")
            )
        )
        .groupBy("user_id")
        .agg((~F.min("bought")).alias("in_market"), F.max("bought").alias("is_buyer"))
    )


def buyer_snapshots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The anchor-day snapshots of users who bought anything."""
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    buyers = find_purchases(calendar, ledger, usage).select(*MARKET_USER_KEY).distinct()
    return get_market_snapshots(
        snapshots, settings.market, calendar.anchor_days()
    ).join(buyers, MARKET_USER_KEY, "left_semi")


def unpivot_tier_methods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each in-market buyer once per method, with the tier that it gives them."""
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    buyers = classify(
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
        build_tier_lookup(snapshots, calendar),
    )
    named = buyers.join(calendar.names, "sale_id")
    return by_method(
        named.select(*PRODUCT_KEY, "user_id", "first_day", "total", *TIER_COLUMNS)
    )


def spend_vector(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """Each in-market buyer with their tiers and one array: their spend by each day, then over the whole sale."""
    kpi = scan_product_kpi(spark, source, settings, products)
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)
    vectors = build_spend_vectors(
        buyer_days(find_purchases(calendar, ledger, usage)), settings.horizon
    )
    buyers = classify(vectors, build_tier_lookup(snapshots, calendar)).join(
        calendar.names, "sale_id"
    )
    spends = concat("cum_spend", array("total")).alias("spends")
    return buyers.select(*PRODUCT_KEY, "user_id", *TIER_COLUMNS, "first_day", spends)


def expand_horizons(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    products: ProductIds = None,
) -> DataFrame:
    """Each in-market buyer once per horizon in which they count. Name the ``products`` to list a cell's buyers."""
    day = col("day_n")
    d_preset = when(day > settings.horizon, TOTAL_HORIZON).otherwise(day.cast("string"))
    return (
        spend_vector(spark, source, settings, products)
        .select("*", posexplode("spends").alias("day_n", "spend"))
        .filter((day >= col("first_day")) | (day > settings.horizon))
        .select(
            *PRODUCT_KEY, "user_id", *TIER_COLUMNS, d_preset.alias("d_preset"), "spend"
        )
    )


def tier_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The cube cells of both families."""
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(scan_product_kpi(spark, source, settings), settings.cutoff),
        settings.market,
    )
    purchases = find_purchases(calendar, ledger, usage)
    tasks = get_num_partitions(spark, purchases.count() * len(TIER_METHODS))
    days = classify(
        buyer_days(purchases).repartition(tasks, *MARKET_USER_KEY),
        build_tier_lookup(snapshots, calendar),
    )
    return calendar.names.join(
        build_tier_cube(days, settings.horizon, tasks), "sale_id"
    ).drop("sale_id")


def order_detail_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's cube cells and curve points, numbered in the order of the ``detail`` that holds them.

    The cube sorts by method, horizon as text, and tier. The curves, which have no method or tier, sort by numeric day.
    """
    kpi = scan_product_kpi(spark, source, settings)
    cells = tier_rollup(spark, source, settings).withColumn("detail", lit("level"))
    points = (
        nest_curves(
            build_payer_curves(kpi, resolve_launches(kpi), settings), PRODUCT_KEY
        )
        .unpivot(PRODUCT_KEY, list(CURVE_COLUMNS), "detail", "curve")
        .select(*PRODUCT_KEY, "detail", explode("curve").alias("d_preset", "point"))
        .withColumns(
            {
                "day": col("d_preset").cast("int"),
                "users": get("point", 0),
                "total_uc": get("point", 1),
            }
        )
    )
    in_order = Window.partitionBy(*PRODUCT_KEY, "detail").orderBy(
        "day", "method", "d_preset", "pay_level"
    )
    rows_per_product = (len(TIER_METHODS) * len(TIERS) + len(CURVE_COLUMNS)) * (
        settings.horizon + 2
    )
    return (
        cells.unionByName(points, allowMissingColumns=True)
        .repartition(
            get_num_partitions(
                spark, kpi.select(*PRODUCT_KEY).distinct().count() * rows_per_product
            ),
            *PRODUCT_KEY,
            "detail",
        )
        .withColumn("position", row_number().over(in_order))
        .select(
            *PRODUCT_KEY,
            "detail",
            "method",
            "d_preset",
            "pay_level",
            "users",
            "total_uc",
            "position",
        )
    )


def nest_tier_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's cube as one nested value."""
    return nest_cube(tier_rollup(spark, source, settings), PRODUCT_KEY).withColumn(
        "level", to_json("level")
    )


def nest_payer_curves(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's two payer curves as nested values."""
    kpi = scan_product_kpi(spark, source, settings)
    curves = nest_curves(
        build_payer_curves(kpi, resolve_launches(kpi), settings), PRODUCT_KEY
    )
    return curves.withColumns({name: to_json(name) for name in CURVE_COLUMNS})


def merge_results(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The entries that a refresh would save, without saving them."""
    tables = {name: read_table(spark, source, name) for name in SALES_TABLES}
    store = ResultStore(
        spark, settings, prior=read_optional_table(spark, source, "prior_store")
    )

    summary = summarize_sales(
        select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
        settings,
    )
    entries = compute_refreshed_entries(tables, store, build_worklist(summary, store))
    return entries.select(
        *PRODUCT_KEY, *(to_json(name).alias(name) for name in DETAIL_COLUMNS)
    )


def write_result_store(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Save the prior entries of the current version as a store of their own, and return what reads back."""
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )
    store.save(store.read(ordered=True))
    return store.read().select(
        *PRODUCT_KEY, "version", *(to_json(name).alias(name) for name in DETAIL_COLUMNS)
    )


def compact_tier_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each stored cube in the report's compact form."""
    store = ResultStore(
        spark, settings, prior=read_optional_table(spark, source, "prior_store")
    )
    return store.read(ordered=True).select(
        *PRODUCT_KEY, to_json(compact_level(col("level"))).alias("level")
    )


def attach_details(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each reported product with the details that the store holds for it."""
    store = ResultStore(
        spark, settings, prior=read_optional_table(spark, source, "prior_store")
    )
    products = summarize_sales(
        scan_product_kpi(spark, source, settings), settings
    ).select(*PRODUCT_KEY)
    return with_details(products, store.read(ordered=True)).withColumns(
        {name: to_json(name) for name in DETAIL_COLUMNS}
    )


def resolve_names(spark: SparkSession, source: Source) -> DataFrame:
    """Each product's display name, and the list that it comes from."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    overrides = read_table(spark, source, "name_overrides")
    return with_display_names(
        get_distinct_products(spin_kpi, box_kpi),
        overrides,
        read_optional_table(spark, source, "product_names"),
    )


def category_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Each product's category flags."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    rules = read_table(spark, source, "category_rules")
    return with_category_flags(get_distinct_products(spin_kpi, box_kpi), rules)
