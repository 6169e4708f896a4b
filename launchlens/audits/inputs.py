"""Pre-run data quality checks on the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, PRODUCT_KEY, SPIN, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import ANCHOR_COLUMNS, SaleCalendar
from launchlens.operators.scaling import sum_high_cardinality_groups
from launchlens.operators.tiers import TIERS, get_market_snapshots
from launchlens.sources.schemas import CREDIT, DEBIT, conform_to_schema
from launchlens.sources.warehouse import Source, read_table

# Expected unique key of each table. Transaction tables have none.
_TABLE_KEYS = {
    "spin_kpi": ("product_id", "country", "dt"),
    "box_kpi": ("product_id", "country", "dt"),
    "tier_snapshot": ("user_id", "country", "dt"),
}


def _check_table(
    table_name: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    """Run all checks on a table using a single shuffle that co-locates duplicate rows and rows sharing a key."""
    conditions = {
        **{f"null_{column}": col(column).isNull() for column in df.columns},
        **checks,
    }
    occurrences = col("copies")
    row_count = zeroifnull(F.sum(occurrences))
    counts = {
        "rows": row_count,
        "repeated_rows": row_count - F.count("*"),
        **{
            check: zeroifnull(F.sum(when(condition, occurrences)))
            for check, condition in conditions.items()
        },
    }
    partition_cols = _TABLE_KEYS.get(table_name) or [
        column for column, dtype in df.dtypes if dtype != "double"
    ]
    grouped_df = sum_high_cardinality_groups(
        df.withColumn("copies", lit(1)), ["copies"], partition_cols
    )
    if table_name in _TABLE_KEYS:
        counts["repeated_keys"] = row_count - 1
        grouped_df = grouped_df.groupBy(*_TABLE_KEYS[table_name]).agg(
            *(count.alias(check) for check, count in counts.items())
        )
        counts = {check: zeroifnull(F.sum(check)) for check in counts}
    share = try_divide("row_count", "table_rows")
    return (
        grouped_df.agg(
            counts["rows"].alias("table_rows"),
            *(count.alias(check) for check, count in counts.items()),
        )
        .unpivot("table_rows", list(counts), "check_name", "row_count")
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            "row_count",
            share.alias("share"),
        )
    )


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls, duplicates and invalid values in the five large tables. Raises an error on a schema mismatch."""
    kpi_checks = {"before_launch": col("dt") < col("recorded_launch")}
    checks_by_table = {
        "spin_kpi": kpi_checks,
        "box_kpi": kpi_checks,
        "spin_ledger": {
            "non_numeric_reason": ~col("reason_id").rlike(r"^ *[0-9]+ *\z"),
            "unknown_direction": ~col("direction").isin(DEBIT, CREDIT),
        },
        "box_usage": {"negative_amount": col("amount") < 0},
        "tier_snapshot": {"unknown_tag": ~col("tier_tag").isin("Lv_0", *TIERS)},
    }
    reports = (
        _check_table(
            table_name,
            conform_to_schema(read_table(spark, source, table_name), table_name),
            checks,
        )
        for table_name, checks in checks_by_table.items()
    )
    return reduce(DataFrame.unionByName, reports)


def late_arrival_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the configured lag by measuring, per day, the data that arrived after that day was first reported."""
    ledger, usage = (
        read_table(spark, source, table_name).select(
            lit(table_name).alias("table_name"),
            "dt",
            "loaded_at",
            F.abs(amount_col).alias("size"),
        )
        for table_name, amount_col in (
            ("spin_ledger", "delta"),
            ("box_usage", "amount"),
        )
    )

    day_key = ["table_name", "dt"]
    day_window = Window.partitionBy(*day_key)
    reaches_p99 = 100 * F.sum("rows").over(day_window.orderBy("lag")) >= 99 * F.sum(
        "rows"
    ).over(day_window)
    is_late = col("lag") >= settings.lag_days
    return (
        ledger.unionByName(usage)
        .groupBy(*day_key, datediff(col("loaded_at").cast("date"), "dt").alias("lag"))
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .withColumn("covers_99", reaches_p99)
        .groupBy(*day_key)
        .agg(
            F.sum("rows").alias("row_count"),
            zeroifnull(F.sum(when(is_late, col("rows")))).alias("late_rows"),
            zeroifnull(F.sum(when(is_late, col("size")))).alias("late_amount"),
            F.max("lag").alias("max_lag"),
            F.min(when(col("covers_99"), col("lag"))).alias("lag_99"),
        )
    )


def launch_votes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each product's recorded launch dates with their row counts and offsets from the resolved launch date."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")

    launch_counts = (
        select_kpi_rows(settings.market, spin_kpi, box_kpi)
        .groupBy(*PRODUCT_KEY, "recorded_launch")
        .agg(
            F.count("*").alias("votes"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    most_frequent_launch = min_by(
        "recorded_launch", struct(-col("votes"), "recorded_launch")
    ).over(product_window)
    resolved_launch = when(
        col("family") == SPIN, F.min("first_dt").over(product_window)
    ).otherwise(most_frequent_launch)
    return (
        launch_counts.withColumn("launch", resolved_launch)
        .filter(col("recorded_launch").isNotNull())
        .select(
            *launch_counts.columns,
            row_number()
            .over(product_window.orderBy(desc("votes"), "recorded_launch"))
            .alias("vote_rank"),
            datediff("recorded_launch", "launch").alias("shift_days"),
        )
    )


def anchor_date_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the snapshots on each anchor date that the cubes depend on. Dates with no snapshots have zero counts."""
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    snapshots = read_table(spark, source, "tier_snapshot")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    snapshot_counts = (
        get_market_snapshots(snapshots, settings.market, calendar.anchor_days())
        .groupBy(col("dt").alias("anchor_date"), "user_id")
        .agg(F.count("*").alias("copies"))
        .groupBy("anchor_date")
        .agg(
            F.sum("copies").alias("snapshot_rows"),
            F.count("*").alias("users"),
            count_if(col("copies") > 1).alias("repeated_users"),
        )
    )
    return (
        calendar.rows.filter(col("launch").isNotNull())
        .select(explode(array(*ANCHOR_COLUMNS)).alias("anchor_date"))
        .groupBy("anchor_date")
        .agg(F.count("*").alias("products"))
        .join(snapshot_counts, "anchor_date", "left")
        .fillna(0)
    )
