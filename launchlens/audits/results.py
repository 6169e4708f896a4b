"""What the report's rules keep and drop, and whether the store and the report can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_values,
    size,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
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
    CATEGORIES,
    get_distinct_products,
    select_kpi_rows,
    build_sale_windows,
    summarize_sales,
    with_matched_rules,
    with_display_names,
)
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    aggregate_buyer_totals,
    normalize_reason_id,
)
from launchlens.operators.tiers import (
    classify,
    has_family_anchor_snapshot,
    has_sale_anchor_snapshot,
    build_tier_lookup,
    build_tier_cube,
)
from launchlens.plans.refresh import SALES_TABLES, build_worklist
from launchlens.plans.report import REPORT_TABLES, write_report
from launchlens.sources.result_store import ResultStore
from launchlens.sources.schemas import DEBIT
from launchlens.sources.tables import VersionedFolder
from launchlens.sources.warehouse import Source, read_optional_table, read_table
from launchlens.sources.workspace import new_output_path


def unattributed_spend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every transaction, by month, under the first rule that keeps it out of the cubes, or as 'counted'."""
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
    ledger_rows = ledger.select(
        lit(SPIN).alias("family"),
        normalize_reason_id(col("reason_id")).alias("product_id"),
        "user_id",
        "dt",
        F.abs(zeroifnull("delta")).alias("amount"),
        when(~col("direction").eqNullSafe(DEBIT), "not_spend").alias("outcome"),
    )
    usage_rows = usage.select(
        lit(BOX).alias("family"),
        "product_id",
        "user_id",
        "dt",
        zeroifnull(col("amount").cast("long")).cast("double").alias("amount"),
        when(~col("country").eqNullSafe(settings.market), "other_market").alias(
            "outcome"
        ),
    )

    day = col("dt")
    dropped_by = coalesce(
        "outcome",
        when(col("user_id").isNull(), "no_user")
        .when(col("end_date").isNull(), "unknown_product")
        .when(col("launch").isNull(), "no_launch")
        .when(day < col("launch"), "before_launch")
        .when(day > col("end_date"), "after_end")
        .when(day > settings.cutoff, "after_cutoff"),
    )
    # Only rows that still face the market gate keep their user. The others collapse to a few per month.
    for_gate = (
        when(col("outcome").isNull(), col(name)).alias(name)
        for name in ("user_id", "launch")
    )
    outcome = coalesce(
        "outcome", when(has_sale_anchor_snapshot(), "counted").otherwise("no_snapshot")
    )
    return (
        calendar.attach(ledger_rows.unionByName(usage_rows), PRODUCT_KEY, "left")
        .withColumn("outcome", dropped_by)
        .groupBy(
            "family", trunc("dt", "month").alias("month_start"), "outcome", *for_gate
        )
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
        .join(build_tier_lookup(snapshots, calendar), "user_id", "left")
        .groupBy("family", "month_start", outcome.alias("outcome"))
        .agg(F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount"))
    )


def market_user_gate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's buyers and spend: in all, under its own market gate, and under its family's wide one."""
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
    gates = {
        "product": has_sale_anchor_snapshot(),
        "run": has_family_anchor_snapshot(calendar),
    }
    figures = [count("*").alias("buyers"), F.sum("total").alias("spend")]
    for gate in gates:
        figures.append(count_if(gate).alias(f"{gate}_buyers"))
        figures.append(
            zeroifnull(F.sum(when(col(gate), col("total")))).alias(f"{gate}_spend")
        )
    gated = (
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .join(calendar.names, "sale_id")
        .join(build_tier_lookup(snapshots, calendar), MARKET_USER_KEY, "left")
        .withColumns(gates)
        .groupBy("sale_id")
        .agg(*figures)
    )
    return calendar.names.join(gated, "sale_id").drop("sale_id")


def kpi_spend_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each product's headline figures beside those of its transactions. The two come from different systems."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")

    kpi = select_kpi_rows(settings.market, spin_kpi, box_kpi)
    calendar = SaleCalendar(build_sale_windows(kpi, settings.cutoff), settings.market)
    totals = (
        classify(
            aggregate_buyer_totals(find_purchases(calendar, ledger, usage)),
            build_tier_lookup(snapshots, calendar),
        )
        .groupBy("sale_id")
        .agg(count("*").alias("buyers"), F.sum("total").alias("spend"))
    )

    kpi_users = col("total_users")
    kpi_uc = col("total_amount")
    txn_users = zeroifnull("buyers")
    txn_uc = zeroifnull("spend").cast("long")
    return (
        summarize_sales(kpi, settings)
        .join(
            calendar.rows.select(
                *PRODUCT_KEY, "sale_id", col("launch").alias("calendar_launch")
            ),
            PRODUCT_KEY,
        )
        .join(totals, "sale_id", "left")
        .select(
            *PRODUCT_KEY,
            kpi_users.alias("kpi_users"),
            kpi_uc.alias("kpi_uc"),
            txn_users.alias("txn_users"),
            txn_uc.alias("txn_uc"),
            (txn_users - kpi_users).alias("users_gap"),
            (txn_uc - kpi_uc).alias("uc_gap"),
            try_divide(txn_uc, kpi_uc).alias("uc_ratio"),
            col("launch").eqNullSafe(col("calendar_launch")).alias("same_launch"),
        )
    )


def stale_store_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
) -> DataFrame:
    """Compare each stored cube with a fresh one, cell by cell.

    An entry that is ``stale`` without ``will_refresh`` is one that the daily refresh never repairs.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")
    snapshots = read_table(spark, source, "tier_snapshot")
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )

    kpi = select_kpi_rows(settings.market, spin_kpi, box_kpi)
    entries = store.read()
    calendar = SaleCalendar(
        build_sale_windows(kpi, settings.cutoff).join(
            entries, PRODUCT_KEY, "left_semi"
        ),
        settings.market,
    )
    days = classify(
        buyer_days(find_purchases(calendar, ledger, usage)),
        build_tier_lookup(snapshots, calendar),
    )

    # Each fresh cell is looked up in its product's stored map where it is computed, so no cell is shuffled.
    levels = (
        entries.join(calendar.names, PRODUCT_KEY)
        .select("sale_id", "level")
        .hint("merge")
    )
    stored_cell = col("level")[col("method")][col("d_preset")][col("pay_level")]
    same = col("same")
    compared = (
        build_tier_cube(days, settings.horizon)
        .join(levels, "sale_id")
        .withColumn(
            "same",
            stored_cell == struct(col("users").alias("u"), col("total_uc").alias("uc")),
        )
        .groupBy("sale_id")
        .agg(
            count_if(same).alias("same_cells"),
            count_if(~same).alias("changed_cells"),
            count_if(same.isNull()).alias("missing_cells"),
        )
        .join(calendar.names, "sale_id")
    )

    tier_maps = flatten(
        transform(map_values("level"), lambda horizons: map_values(horizons))
    )
    stored_cells = aggregate(
        tier_maps, lit(0), lambda cells, tiers: cells + size(tiers)
    )
    extra = col("stored_cells") - col("same_cells") - col("changed_cells")
    return (
        entries.select(*PRODUCT_KEY, stored_cells.alias("stored_cells"))
        .join(compared, PRODUCT_KEY, "left")
        .fillna(0)
        .join(
            build_worklist(summarize_sales(kpi, settings), store), PRODUCT_KEY, "left"
        )
        .select(
            *PRODUCT_KEY,
            "same_cells",
            "changed_cells",
            "missing_cells",
            extra.alias("extra_cells"),
            (col("changed_cells") + col("missing_cells") + extra > 0).alias("stale"),
            col("reason").isNotNull().alias("will_refresh"),
        )
    )


def _audit_report_records(report: DataFrame, named_summary: DataFrame) -> DataFrame:
    """What looks wrong with the report's own records."""
    name_counts = report.groupBy("family", "name").agg(count("*").alias("namesakes"))
    has_buyers = col("total_u") > 0
    checks = {
        "unnamed": (col("family") == SPIN) & (col("name_source") == "id"),
        "shared_name": col("namesakes") > 1,
        "no_cube": has_buyers & col("lacks_cube"),
        "no_curve": has_buyers & col("lacks_curve"),
        "frozen_totals": (col("family") == BOX) & (col("last_dt") < col("end_date")),
    }
    finding = explode(
        array_compact(array(*(when(failed, name) for name, failed in checks.items())))
    )
    return (
        report.withColumn("lacks_cube", size("level") == 0)
        .withColumn("lacks_curve", (size("npu_dn") == 0) | (size("ret_dn") == 0))
        .join(name_counts, ["family", "name"])
        .join(named_summary.select(*PRODUCT_KEY, "name_source", "last_dt"), PRODUCT_KEY)
        .select(
            finding.alias("finding"),
            "family",
            col("product_id").alias("subject"),
            "total_uc",
        )
    )


def _find_unused_list_entries(
    products: DataFrame, overrides: DataFrame, rules: DataFrame
) -> DataFrame:
    """The entries of the hand-kept lists that have no effect on any product."""
    unused_overrides = overrides.join(products, PRODUCT_KEY, "left_anti").select(
        lit("unused_override").alias("finding"),
        "family",
        col("product_id").alias("subject"),
    )
    used_rules = (
        with_matched_rules(products, rules)
        .select("family", inline("matched"))
        .filter(col("category").isin(*CATEGORIES))
        .distinct()
    )
    unused_rules = rules.join(used_rules, used_rules.columns, "left_anti").select(
        lit("unused_rule").alias("finding"), "family", col("pattern").alias("subject")
    )
    return unused_overrides.unionByName(unused_rules).distinct()


def report_release_audit(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    store_folder: str | None = None,
    findings_folder: str | None = None,
) -> DataFrame:
    """Check the day's report before it is released, and write the findings. No finding changes a record.

    Records can be 'unnamed', have a 'shared_name', have buyers but 'no_cube' or 'no_curve', or show the
    'frozen_totals' of a box that sold on after its launch date slipped. List entries can be an 'unused_override'
    or an 'unused_rule'.
    """
    tables = {
        name: read_table(spark, source, name)
        for name in {*REPORT_TABLES, *SALES_TABLES}
    }
    tables["product_names"] = read_optional_table(spark, source, "product_names")
    store = ResultStore(
        spark,
        settings,
        store_folder,
        prior=read_optional_table(spark, source, "prior_store"),
    )

    spin_kpi = tables["spin_kpi"]
    box_kpi = tables["box_kpi"]
    overrides = tables["name_overrides"]
    summary = summarize_sales(
        select_kpi_rows(settings.market, spin_kpi, box_kpi), settings
    )
    of_records = _audit_report_records(
        write_report(tables, store),
        with_display_names(summary, overrides, tables["product_names"]),
    )
    of_lists = _find_unused_list_entries(
        get_distinct_products(spin_kpi, box_kpi), overrides, tables["category_rules"]
    )
    findings = of_records.unionByName(of_lists, allowMissingColumns=True)

    with VersionedFolder(
        spark, findings_folder or new_output_path(spark, "findings")
    ).publish(str(settings.run_date)) as path:
        findings.write.parquet(path)
    return spark.read.schema(findings.schema).parquet(path)
