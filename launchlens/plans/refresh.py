"""Incremental refresh of the result store: only active or not yet stored products are computed."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    floor,
    least,
    lit,
    map_values,
    pmod,
    size,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from launchlens.config import (
    BOX,
    DEFAULT_SETTINGS,
    FAMILIES,
    PRODUCT_KEY,
    SPIN,
    Settings,
)
from launchlens.operators.details import (
    CURVE_COLUMNS,
    DETAIL_COLUMNS,
    build_metric_row,
    flatten_details,
    nest_cube,
    nest_curves,
)
from launchlens.operators.products import (
    select_kpi_rows,
    build_payer_curves,
    build_sale_windows,
    summarize_sales,
)
from launchlens.operators.purchases import SaleCalendar, buyer_days, find_purchases
from launchlens.operators.scaling import with_position
from launchlens.operators.tiers import (
    TOTAL_HORIZON,
    classify,
    build_tier_lookup,
    build_tier_cube,
)
from launchlens.sources.result_store import PRODUCTS_PER_FILE, ResultStore
from launchlens.sources.warehouse import (
    Source,
    read_optional_table,
    read_table,
    read_tables,
)
from launchlens.sources.workspace import ScratchFolder

log = logging.getLogger(__name__)

SALES_TABLES = ("spin_kpi", "box_kpi", "spin_ledger", "box_usage", "tier_snapshot")
BACKFILL_BATCH_SIZES = {SPIN: 1000, BOX: 1000}
# A single batch underutilizes the cluster, so batches are computed in groups ("waves") of this size.
BATCHES_PER_WAVE = 16
ACTIVE = "active"
NEW = "new"

# Input DataFrames keyed by table name, loaded from files or a catalog.
TableMap = Mapping[str, DataFrame]


def with_refresh_reason(summary_df: DataFrame, store: ResultStore) -> DataFrame:
    """Add a ``reason`` column: 'active' if on sale, 'new' if ended but not stored, or null if the entry is reusable.

    Also adds ``runs``, the number of times a stored product has been computed.
    """
    reason = when(col("last_dt") >= store.settings.active_since, ACTIVE).when(
        col("runs").isNull(), NEW
    )
    return summary_df.join(
        store.read().select(*PRODUCT_KEY, "runs"), PRODUCT_KEY, "left"
    ).withColumn("reason", reason)


def build_worklist(summary_df: DataFrame, store: ResultStore) -> DataFrame:
    """Return the products to compute, with their refresh reason, sale dates and run count."""
    pending_df = with_refresh_reason(summary_df, store).filter(
        col("reason").isNotNull()
    )
    return pending_df.select(*PRODUCT_KEY, "reason", "launch", "end_date", "runs")


def with_batch(worklist_df: DataFrame, batch_sizes: Mapping[str, int]) -> DataFrame:
    """Add a zero-based ``batch`` number per family, ordering active products first, then by launch date descending.

    Products with similar launch dates share a batch, which narrows the date range that a retry has to scan.
    """
    if any(batch_sizes.get(family, 0) < 1 for family in FAMILIES):
        raise ValueError(f"Each of {FAMILIES} needs a batch size of at least 1")
    batch_size = when(col("family") == SPIN, batch_sizes[SPIN]).otherwise(
        batch_sizes[BOX]
    )
    sort_key = struct(
        (col("reason") != ACTIVE).alias("finished"), (-unix_date("launch")).alias("age")
    )
    ranked_df = with_position(worklist_df, ["family"], sort_key, order=["product_id"])
    return ranked_df.select(
        *worklist_df.columns, floor((col("position") - 1) / batch_size).alias("batch")
    )


def _build_classified_buyer_days(tables: TableMap, calendar: SaleCalendar) -> DataFrame:
    """Build tier-classified buyer-day rows for the calendar's sales in a single scan of the user-level tables."""
    purchases_df = find_purchases(
        calendar, tables.get("spin_ledger"), tables.get("box_usage")
    )
    return classify(
        buyer_days(purchases_df), build_tier_lookup(tables["tier_snapshot"], calendar)
    )


def _build_store_entries(
    sales: DataFrame,
    days: DataFrame,
    settings: Settings,
    attempt: int = 1,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Build one store entry per row of ``sales``, passing through the columns listed in ``kept``.

    ``sales`` must include the curve columns. Missing details default to empty maps, so the sale still counts
    as computed.
    """
    # Force a sort-merge join: the optimizer greatly underestimates the nested cubes, which must not be broadcast.
    levels_df = nest_cube(build_tier_cube(days, settings.horizon), ["sale_id"]).hint(
        "merge"
    )
    return sales.join(levels_df, "sale_id", "left").select(
        *PRODUCT_KEY,
        lit(settings.store_version).alias("version"),
        *(coalesce(name, create_map()).alias(name) for name in DETAIL_COLUMNS),
        lit(settings.run_date).alias("computed_on"),
        lit(attempt).alias("attempt"),
        (zeroifnull("runs") + 1).alias("runs"),
        *kept,
    )


def _compute_refresh(
    tables: TableMap, store: ResultStore, worklist_df: DataFrame
) -> tuple[SaleCalendar, DataFrame]:
    """Return the worklist's sale calendar and the refreshed store entries, reading ``worklist_df`` only once."""
    settings = store.settings
    kpi_df = select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"])
    pending_df = build_sale_windows(kpi_df, settings.cutoff).join(
        worklist_df.select(*PRODUCT_KEY, "runs"), PRODUCT_KEY
    )
    calendar = SaleCalendar(pending_df, settings.market)
    curves_df = nest_curves(
        build_payer_curves(kpi_df, calendar.lookup, settings), PRODUCT_KEY
    )
    reused_df = store.read(ordered=True).join(calendar.lookup, PRODUCT_KEY, "left_anti")
    computed_df = _build_store_entries(
        calendar.rows.join(curves_df, PRODUCT_KEY, "left"),
        _build_classified_buyer_days(tables, calendar),
        settings,
    )
    return calendar, reused_df.unionByName(computed_df)


def compute_refreshed_entries(
    tables: TableMap, store: ResultStore, worklist_df: DataFrame
) -> DataFrame:
    """Return all store entries, recomputing the products in ``worklist_df`` in a single scan of the transactions.

    ``tables`` may omit the transaction table of any family with no products in ``worklist_df``.
    """
    return _compute_refresh(tables, store, worklist_df)[1]


def backfill(
    tables: TableMap,
    store: ResultStore,
    batch_sizes: Mapping[str, int] = BACKFILL_BATCH_SIZES,
    attempt: int = 1,
    families: Sequence[str] = FAMILIES,
) -> None:
    """Compute the worklist and save it in batches, so that a retry can skip the results already saved.

    Cost scales linearly with the input. The user-level tables are scanned once, and their buyer-day rows are
    staged, partitioned by wave (a group of batches). Each wave reads only its own partition, each batch writes only
    its own entries, and the store is compacted once, after all families are complete. An interruption loses the
    initial scan and the unsaved batches of the current wave.
    """
    settings = store.settings
    kpi_df = select_kpi_rows(
        settings.market, tables["spin_kpi"], tables["box_kpi"]
    ).filter(col("family").isin(*families))
    with ScratchFolder(store.spark, "backfill") as scratch:
        worklist_df = with_batch(
            scratch.save(build_worklist(summarize_sales(kpi_df, settings), store)),
            batch_sizes,
        )
        pending_df = build_sale_windows(kpi_df, settings.cutoff).join(
            worklist_df.select(*PRODUCT_KEY, "runs", "batch"), PRODUCT_KEY
        )
        calendar = SaleCalendar(
            pending_df.withColumn("wave", floor(col("batch") / BATCHES_PER_WAVE)),
            settings.market,
        )
        max_batch_by_family = dict(
            calendar.rows.groupBy("family").agg(F.max("batch")).collect()
        )

        def stage_by_wave(df: DataFrame) -> DataFrame:
            return scratch.save(
                df.hint("rebalance", "family", "batch"), partition_by=["family", "wave"]
            )

        curves_df = nest_curves(
            build_payer_curves(kpi_df, calendar.lookup, settings), PRODUCT_KEY
        ).hint("merge")
        sales_df = stage_by_wave(calendar.rows.join(curves_df, PRODUCT_KEY, "left"))
        wave_lookup_df = calendar.lookup.select("sale_id", "family", "wave", "batch")
        buyer_days_df = stage_by_wave(
            _build_classified_buyer_days(tables, calendar)
            .drop("launch", "dt", "purchases")
            .join(wave_lookup_df, "sale_id")
        )

        for family in families:
            batch_ids = range(max_batch_by_family.get(family, -1) + 1)
            # Entries are hash-partitioned, so target half-full files to leave headroom for skew.
            file_bucket = pmod(
                xxhash64(*PRODUCT_KEY),
                lit(math.ceil(2 * batch_sizes[family] / PRODUCTS_PER_FILE)),
            )
            for wave, wave_batch_ids in enumerate(batched(batch_ids, BATCHES_PER_WAVE)):
                in_wave = (col("family") == family) & (col("wave") == wave)
                entries_df = _build_store_entries(
                    sales_df.filter(in_wave),
                    buyer_days_df.filter(in_wave),
                    settings,
                    attempt,
                    kept=["batch"],
                )
                entries_df = scratch.save(
                    entries_df.repartition("batch", file_bucket), partition_by=["batch"]
                )
                for batch_id in wave_batch_ids:
                    store.save_batch(
                        entries_df.filter(col("batch") == batch_id).drop("batch")
                    )
                    log.info(
                        "Saved %s batch %d of %d", family, batch_id + 1, len(batch_ids)
                    )
    if set(families) == set(FAMILIES):
        store.save(store.read(ordered=True))


def get_store_freshness(store: ResultStore) -> DataFrame:
    """Return each entry's last computed date, run count, sale totals and curve length."""

    def sum_sale_metric(metric: str) -> Column:
        cells = map_values(col("level")["period"][TOTAL_HORIZON])
        return zeroifnull(
            aggregate(cells, lit(0).cast("long"), lambda acc, cell: acc + cell[metric])
        )

    return store.read().select(
        *PRODUCT_KEY,
        "computed_on",
        "runs",
        sum_sale_metric("u").alias("users"),
        sum_sale_metric("uc").alias("total_uc"),
        size("npu_dn").alias("curve_days"),
    )


def incremental_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Refresh the store and return its entries, with ``origin`` 'fresh' if computed in this run, else 'stored'."""
    tables = read_tables(spark, source, [*SALES_TABLES, "prior_store"])
    store = ResultStore(spark, settings, store_folder, prior=tables["prior_store"])

    summary_df = summarize_sales(
        select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
        settings,
    )
    calendar, entries_df = _compute_refresh(
        tables, store, build_worklist(summary_df, store)
    )
    store.save(entries_df)

    origin = (
        when(col("sale_id").isNotNull(), "fresh").otherwise("stored").alias("origin")
    )
    entries_df = store.read().join(calendar.names, PRODUCT_KEY, "left")
    return entries_df.select(
        *PRODUCT_KEY, origin, *(to_json(name).alias(name) for name in DETAIL_COLUMNS)
    )


def store_version_rebuild(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Bump the store version past the highest stored version, forcing a recompute of every reported product."""
    tables = read_tables(spark, source, [*SALES_TABLES, "prior_store"])
    prior_df = tables["prior_store"]

    max_version = (
        ResultStore(spark, settings, store_folder, prior_df)
        .entries()
        .agg(F.max("version"))
        .first()[0]
    )
    next_version = (settings.store_version if max_version is None else max_version) + 1
    store = ResultStore(
        spark, replace(settings, store_version=next_version), store_folder, prior_df
    )
    store.warn_of_other_versions()

    summary_df = summarize_sales(
        select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
        settings,
    )
    store.save(
        compute_refreshed_entries(tables, store, build_worklist(summary_df, store))
    )
    return store.read().select(
        *PRODUCT_KEY, "version", *(to_json(name).alias(name) for name in DETAIL_COLUMNS)
    )


def settle_store(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
    settle_days: int = 47,
) -> DataFrame:
    """Recompute each ended product one final time, after the window for late-arriving transactions has closed.

    The daily refresh stops updating a product a few days after it ends, so it misses late-arriving rows and data
    from skipped runs. This job recomputes reported products that ended at least ``settle_days`` ago and were last
    computed before that window closed. Use ``late_arrival_audit`` to choose ``settle_days``.
    """
    tables = read_tables(spark, source, [*SALES_TABLES, "prior_store"])
    store = ResultStore(spark, settings, store_folder, prior=tables["prior_store"])

    summary_df = summarize_sales(
        select_kpi_rows(settings.market, tables["spin_kpi"], tables["box_kpi"]),
        settings,
    )
    settle_date = date_add("end_date", settle_days)
    is_unsettled = col("computed_on").isNull() | (col("computed_on") < settle_date)
    pending_df = summary_df.join(store.read(), PRODUCT_KEY).filter(
        is_unsettled & (settle_date <= settings.run_date)
    )
    store.save(compute_refreshed_entries(tables, store, pending_df))
    return get_store_freshness(store)


def resume_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batch_sizes: Mapping[str, int] = BACKFILL_BATCH_SIZES,
) -> DataFrame:
    """Simulate failure recovery: backfill only the spins into an empty store, then finish in a second attempt.

    The ``attempt`` column shows which attempt wrote each entry. Only spins that are still on sale are recomputed.
    """
    tables = read_tables(spark, source, SALES_TABLES)
    store = ResultStore(spark, settings)
    backfill(tables, store, batch_sizes, attempt=1, families=[SPIN])

    reopened_store = ResultStore(spark, settings, store.folder)
    backfill(tables, reopened_store, batch_sizes, attempt=2)
    return reopened_store.read().select(
        *PRODUCT_KEY, "attempt", *(to_json(name).alias(name) for name in DETAIL_COLUMNS)
    )


def read_result_store(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Return the stored details as flat rows. An entry with no details counts as computed and gets an 'empty' row."""
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )
    is_empty = sum(size(name) for name in DETAIL_COLUMNS) == 0
    placeholder = when(
        is_empty, array(build_metric_row("empty", lit(0), lit(0)))
    ).otherwise(array())
    return flatten_details(store.read(), PRODUCT_KEY, placeholder)


def refresh_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Return the products that a refresh would compute and the reason for each (dry run)."""
    spin_kpi_df = read_table(spark, source, "spin_kpi")
    box_kpi_df = read_table(spark, source, "box_kpi")
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )

    summary_df = summarize_sales(
        select_kpi_rows(settings.market, spin_kpi_df, box_kpi_df), settings
    )
    return build_worklist(summary_df, store).select(*PRODUCT_KEY, "reason")


def refresh_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Return product counts by refresh reason and the date range to scan for each family."""
    spin_kpi_df = read_table(spark, source, "spin_kpi")
    box_kpi_df = read_table(spark, source, "box_kpi")
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )

    products_df = with_refresh_reason(
        summarize_sales(
            select_kpi_rows(settings.market, spin_kpi_df, box_kpi_df), settings
        ),
        store,
    )
    # Add a placeholder row per family so that families with no products still appear in the output.
    families_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(FAMILIES))).alias("family")
    )
    reason = col("reason")
    cutoff = lit(settings.cutoff)
    return (
        products_df.unionByName(families_df, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            count("product_id").alias("products"),
            count_if(reason == ACTIVE).alias("active_products"),
            count_if(reason == NEW).alias("new_products"),
            (count("product_id") - count(reason)).alias("reused_products"),
            coalesce(F.min(when(reason.isNotNull(), col("launch"))), cutoff).alias(
                "scan_from"
            ),
            least(F.max(when(reason.isNotNull(), col("end_date"))), cutoff).alias(
                "scan_to"
            ),
        )
    )
