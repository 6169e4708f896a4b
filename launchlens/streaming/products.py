"""Live tables about products: summaries and payer curves from KPI rows, the cube and daily totals from usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, SALE_KEY, Settings
from launchlens.operators.products import (
    anchor_dates,
    is_recent,
    is_within_horizon,
    select_kpi_rows,
    latest_row_agg,
    build_payer_curves,
    build_sale_windows,
)
from launchlens.operators.purchases import (
    SaleCalendar,
    buyer_days,
    find_purchases,
    is_first_purchase_day,
    build_date_filter,
)
from launchlens.operators.scaling import broadcast_if_small
from launchlens.operators.tiers import (
    CELL_KEY,
    TIER_COLUMNS,
    accumulate_cube,
    by_method,
    classify,
    build_tier_lookup,
)
from launchlens.sources.schemas import MEASURES
from launchlens.sources.tables import CHANGES_PREFIX, VersionedFolder, KeyedTable
from launchlens.sources.workspace import checkpoint, new_output_path
from launchlens.streaming.live_table import (
    LiveTable,
    read_batched_stream,
    upsert_stream,
)

_CURVE_SCHEMA = "product_id string, d_preset int, npu_u bigint, npu_uc bigint, ret_u bigint, ret_uc bigint, launch date"
_CUBE_SCHEMA = "product_id string, method string, d_preset string, pay_level string, users bigint, total_uc bigint"
_FIRST_DAY_SCHEMA = "product_id string, user_id bigint, launch date, first_day int"
_DAY_KEY = ["country", "product_id", "dt"]
_DAY_SCHEMA = "country string, product_id string, dt date"
_DAY_METRICS = ("purchases", "buyers", "spend", "late_purchases", "late_spend")


def start_spin_summary_stream(
    spin_kpi: DataFrame, live_folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """One current row per recent spin. Its figures are those of the latest day, not of the latest arrival."""
    summary = (
        select_kpi_rows(settings.market, spin_kpi=spin_kpi)
        .filter(is_recent(settings))
        .groupBy("product_id")
        .agg(F.min("dt").alias("launch"), latest_row_agg().alias("latest"))
        .select(
            "product_id",
            "latest.spin_type",
            "launch",
            col("latest.dt").alias("end_date"),
            (col("latest.dt") >= settings.active_since).alias("active"),
            *(col(f"latest.{name}").cast("long").alias(name) for name in MEASURES),
        )
    )
    # The table is small, so each batch leaves a full copy that any Parquet reader can use as it is.
    return upsert_stream(summary, live_folder, ["product_id"], max_pending=0)


def stream_spin_summary(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """The live spin summary, brought up to date with all KPI rows."""
    live_folder = live_folder or new_output_path(spark, "spin-summary")
    spin_kpi = read_batched_stream(
        spark, f"{folder}/spin_kpi.parquet", "spin_kpi", live_folder
    )
    return start_spin_summary_stream(spin_kpi, live_folder, settings).catch_up()


def start_box_payer_curve_stream(
    box_kpi: DataFrame, live_folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Each box's curve under the launch date that leads the vote so far.

    Any recorded launch may yet take the lead, so the days of all of them are kept in a table of candidates. Each
    batch redraws and writes only the boxes that it touches. One that is left without a curve gets a blank row,
    which hides its earlier ones.
    """
    spark = box_kpi.sparkSession
    tallies = (
        select_kpi_rows(settings.market, box_kpi=box_kpi)
        .groupBy(
            *SALE_KEY,
            "recorded_launch",
            when(is_within_horizon(settings), col("dt")).alias("curve_day"),
        )
        .agg(count("*").alias("votes"), latest_row_agg().alias("latest"))
        .withColumn("candidate", struct("recorded_launch", "curve_day"))
    )
    candidates = KeyedTable(
        spark, f"{live_folder}/candidates", tallies.schema, ["product_id", "candidate"]
    )
    curves = KeyedTable(spark, f"{live_folder}/table", _CURVE_SCHEMA, ["product_id"])

    def redraw(changes: DataFrame, batch_id: int) -> None:
        changes = checkpoint(changes)
        candidates.upsert(changes, f"batch-{batch_id}")
        boxes = changes.select("product_id").distinct()
        touched = candidates.read().join(
            broadcast_if_small(boxes), "product_id", "left_semi"
        )
        leaders = (
            touched.groupBy(*SALE_KEY, "recorded_launch")
            .agg(F.sum("votes").alias("votes"))
            .groupBy(*SALE_KEY)
            .agg(
                min_by(
                    "recorded_launch", struct(-col("votes"), "recorded_launch")
                ).alias("launch")
            )
        )
        points = build_payer_curves(
            touched.select(*SALE_KEY, "recorded_launch", "latest.*"), leaders, settings
        )
        curves.upsert(
            boxes.join(points.drop("family", "country"), "product_id", "left"),
            f"batch-{batch_id}",
        )

    writer = tallies.writeStream.outputMode("update").option(
        "checkpointLocation", f"{live_folder}/progress"
    )
    return LiveTable(
        spark,
        writer.foreachBatch(redraw),
        lambda: curves.read().filter(col("d_preset").isNotNull()),
    )


def stream_box_payer_curve(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """The live box payer curves, brought up to date with all KPI rows."""
    live_folder = live_folder or new_output_path(spark, "box-curves")
    box_kpi = read_batched_stream(
        spark, f"{folder}/box_kpi.parquet", "box_kpi", live_folder
    )
    return start_box_payer_curve_stream(box_kpi, live_folder, settings).catch_up()


def _compute_cube_deltas(days: DataFrame) -> DataFrame:
    """What a batch's buyer-days add to the cube. A buyer who now ``starts`` earlier leaves their old first day."""

    def change(day: str, arrivals: Column, spend: Column) -> Column:
        return struct(
            col(day).alias("day_n"),
            arrivals.cast("long").alias("arrivals"),
            spend.alias("spend"),
        )

    added = change("day_n", col("starts"), col("spend"))
    withdrawn = when(col("starts"), change("first_day", lit(-1), lit(0.0)))
    changes = days.select("product_id", *TIER_COLUMNS, inline(array(added, withdrawn)))
    return by_method(changes.filter(col("day_n").isNotNull()))


def get_first_day_table(spark: SparkSession, live_folder: str) -> KeyedTable:
    """Each buyer's first day in each sale. With the launch in the key, a filter on it reaches the scans of changes."""
    key = ["launch", "product_id", "user_id"]
    return KeyedTable(
        spark, f"{live_folder}/first-days", _FIRST_DAY_SCHEMA, key, sort_by=["launch"]
    )


def start_box_tier_cube_stream(
    usage: DataFrame,
    box_kpi: DataFrame,
    snapshots: DataFrame,
    live_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """The cube of boxes from a stream of usage records, given the KPI rows and snapshots in full.

    The cube is a sum, so a batch only has to add the cube of its own corrections. All that is remembered of a buyer
    is their first day. A batch reads the snapshots of its own sales' anchors, and keeps those of its own users.
    """
    spark = usage.sparkSession
    buyer = ["product_id", "user_id"]
    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, box_kpi=box_kpi), settings.cutoff
        ),
        settings.market,
    )
    first_days = get_first_day_table(spark, live_folder)
    cube = KeyedTable(spark, f"{live_folder}/table", _CUBE_SCHEMA, ["product_id"])

    def add(purchases: DataFrame, batch_id: int) -> None:
        bought = checkpoint(buyer_days(purchases))
        launches, *month_ends = bought.agg(
            *map(collect_set, anchor_dates().values())
        ).first()
        users = broadcast_if_small(bought.select("user_id").distinct())
        on_anchors = snapshots.filter(
            build_date_filter(col("dt"), set(launches).union(*month_ends))
        )
        cards = build_tier_lookup(
            on_anchors.join(users, "user_id", "left_semi"), calendar
        )
        known = (
            first_days.read()
            .filter(build_date_filter(col("launch"), launches))
            .join(users, "user_id", "left_semi")
        )

        is_earlier = col("first_day").isNull() | (col("day_n") < col("first_day"))
        days = checkpoint(
            classify(bought, cards)
            .withColumn("first_in_batch", is_first_purchase_day())
            .join(calendar.names, "sale_id")
            .join(known.drop("launch"), buyer, "left")
            .withColumn("starts", col("first_in_batch") & is_earlier)
        )
        cells = (
            accumulate_cube(
                _compute_cube_deltas(days), settings.horizon, sale="product_id"
            )
            .unionByName(
                cube.read().join(
                    days.select("product_id").distinct(), "product_id", "left_semi"
                )
            )
            .groupBy("product_id", *CELL_KEY)
            .agg(F.sum("users").alias("users"), F.sum("total_uc").alias("total_uc"))
        )
        starters = days.filter(col("starts")).select(
            *buyer, "launch", col("day_n").alias("first_day")
        )
        # The cube goes first: its corrections hold only against the first days from before this batch.
        cube.upsert(cells, f"batch-{batch_id}")
        first_days.upsert(starters, f"batch-{batch_id}")

    purchases = find_purchases(calendar, usage=usage).drop("product_id", "loaded_at")
    writer = purchases.writeStream.option(
        "checkpointLocation", f"{live_folder}/progress"
    )
    return LiveTable(spark, writer.foreachBatch(add), cube.read)


def stream_box_tier_cube(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """The live box tier cube, brought up to date with all usage records."""
    live_folder = live_folder or new_output_path(spark, "box-cube")
    usage = read_batched_stream(
        spark, f"{folder}/box_usage.parquet", "box_usage", live_folder
    )
    box_kpi = spark.read.parquet(f"{folder}/box_kpi.parquet")
    snapshots = spark.read.parquet(f"{folder}/tier_snapshot.parquet")
    return start_box_tier_cube_stream(
        usage, box_kpi, snapshots, live_folder, settings
    ).catch_up()


def start_daily_box_spend_stream(
    usage: DataFrame, live_folder: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveTable:
    """Daily totals per market and product, with late rows counted apart and copied to ``<live_folder>/late-rows``.

    A row is late by its own load time, so a day's on-time figures are final once the data lag has passed, and do not
    depend on when the stream happens to run. The query holds no state. Each batch is summed per buyer and day, and
    looks its buyers up in a written table, of which it reads only the days that are still getting on-time rows.
    """
    spark = usage.sparkSession
    buyer = [*_DAY_KEY, "user_id"]
    figures = ", ".join(f"{name} bigint" for name in _DAY_METRICS)
    totals = KeyedTable(
        spark,
        f"{live_folder}/table",
        f"{_DAY_SCHEMA}, {figures}",
        _DAY_KEY,
        sort_by=["dt"],
    )
    counted = KeyedTable(
        spark,
        f"{live_folder}/buyers",
        f"{_DAY_SCHEMA}, user_id bigint",
        buyer,
        sort_by=["dt"],
    )
    late_rows = VersionedFolder(spark, f"{live_folder}/late-rows")

    def add(rows: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        late = datediff(col("loaded_at").cast("date"), "dt") >= settings.lag_days
        if not late_rows.latest(CHANGES_PREFIX + label):
            with late_rows.publish(CHANGES_PREFIX + label) as path:
                rows.filter(late).write.parquet(path)

        spend = zeroifnull(col("amount").cast("long"))
        on_time = col("purchases") > 0
        buyers = checkpoint(
            rows.groupBy(*buyer).agg(
                count_if(~late).alias("purchases"),
                F.sum(when(late, 0).otherwise(spend)).alias("spend"),
                count_if(late).alias("late_purchases"),
                F.sum(when(late, spend).otherwise(0)).alias("late_spend"),
            )
        )
        all_days, open_days = buyers.agg(
            collect_set("dt"), collect_set(when(on_time, col("dt")))
        ).first()
        seen_before = counted.read().filter(build_date_filter(col("dt"), open_days))
        newcomers = checkpoint(
            buyers.filter(on_time).select(*buyer).join(seen_before, buyer, "left_anti")
        )
        days = (
            buyers.unionByName(
                newcomers.withColumn("buyers", lit(1)), allowMissingColumns=True
            )
            .unionByName(
                totals.read().filter(build_date_filter(col("dt"), all_days)),
                allowMissingColumns=True,
            )
            .groupBy(*_DAY_KEY)
            .agg(
                *(zeroifnull(F.sum(name)).alias(name) for name in _DAY_METRICS),
                count("user_id").alias("touches"),
            )
            .filter(col("touches") > 0)
            .drop("touches")
        )
        # The totals go first: who is new holds only against the buyers from before this batch.
        totals.upsert(days, label)
        counted.upsert(newcomers, label)

    writer = usage.dropna(subset=buyer).writeStream.option(
        "checkpointLocation", f"{live_folder}/progress"
    )
    return LiveTable(spark, writer.foreachBatch(add), totals.read)


def stream_daily_box_spend(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    live_folder: str | None = None,
) -> DataFrame:
    """The live daily totals, brought up to date with all usage records."""
    live_folder = live_folder or new_output_path(spark, "daily-spend")
    usage = read_batched_stream(
        spark, f"{folder}/box_usage.parquet", "box_usage", live_folder
    )
    return start_daily_box_spend_stream(usage, live_folder, settings).catch_up()
