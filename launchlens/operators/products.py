"""Product launch dates, metrics and labels, derived from daily KPI rows and manually maintained lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    last_day,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    unix_date,
    when,
    zeroifnull,
)

from launchlens.config import BOX, PRODUCT_KEY, SALE_KEY, SPIN, Settings
from launchlens.operators.scaling import broadcast_if_small, with_position
from launchlens.sources.schemas import MEASURES, conform_to_schema

# Report column names for the six measures, and the subset used in payer curves.
REPORT_MEASURES = dict(
    zip(("total_u", "total_uc", "npu_u", "npu_uc", "ret_u", "ret_uc"), MEASURES)
)
CURVE_METRICS = ("npu_u", "npu_uc", "ret_u", "ret_uc")

CATEGORIES = ("streamer", "cartoon", "outfit", "gilded", "vehicle", "relic")
CATEGORY_FLAGS = [f"cat_{category}" for category in CATEGORIES]
SHEET_HEADER_ROWS = 2
_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)

# Product ids to filter on, or None for all products.
ProductIds = Sequence[str | int] | None


def select_kpi_rows(
    market: str | None,
    spin_kpi: DataFrame | None = None,
    box_kpi: DataFrame | None = None,
    products: ProductIds = None,
) -> DataFrame:
    """Validate, union and filter one or both KPI tables in a common schema. A market of None selects all markets."""
    family_dfs = []
    for family, kpi_df in ((SPIN, spin_kpi), (BOX, box_kpi)):
        if kpi_df is not None:
            spin_type = (
                col("spin_type")
                if family == SPIN
                else lit(None).cast("string").alias("spin_type")
            )
            family_dfs.append(
                conform_to_schema(kpi_df, f"{family}_kpi").select(
                    lit(family).alias("family"),
                    col("product_id").cast("string"),
                    "country",
                    "dt",
                    "recorded_launch",
                    *MEASURES,
                    spin_type,
                )
            )
    country = col("country")
    product_id = col("product_id")
    in_market = country.isNotNull() if market is None else country == market
    is_selected = (
        product_id.isNotNull()
        if products is None
        else product_id.isin([str(pid) for pid in products])
    )
    return reduce(DataFrame.unionByName, family_dfs).filter(in_market & is_selected)


def latest_row_agg() -> Column:
    """Aggregate to the latest KPI row as a struct. Same-day restatements resolve to the highest values."""
    return F.max(struct("dt", *MEASURES, "spin_type"))


def resolve_launches(kpi: DataFrame) -> DataFrame:
    """Return one row per sale with its ``launch``, ``end_date`` and the ``latest`` row recording that launch.

    The recorded launch date drifts once a sale is more than 60 days old, so it cannot be used directly.
    A spin's launch is the first date it appears. A box's launch is its most frequently recorded launch date;
    ties resolve to null first, then to the earliest date.
    """
    is_box = col("family") == BOX
    candidates = (
        kpi.groupBy(*SALE_KEY, when(is_box, col("recorded_launch")).alias("candidate"))
        .agg(
            count("*").alias("votes"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            latest_row_agg().alias("latest"),
        )
        .withColumn("launch", when(is_box, col("candidate")).otherwise(col("first_dt")))
    )
    sort_key = struct(-col("votes"), "launch")
    return candidates.groupBy(*SALE_KEY).agg(
        min_by("launch", sort_key).alias("launch"),
        F.max("last_dt").alias("end_date"),
        min_by("latest", sort_key).alias("latest"),
    )


def anchor_dates() -> dict[str, Column]:
    """Return the snapshot date for each tier method: ``launch``, and the month ends three and one months earlier."""
    return {
        "period": col("launch"),
        "3m": last_day(add_months("launch", -3)),
        "1m": last_day(add_months("launch", -1)),
    }


def build_sale_windows(kpi: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per sale of any age, with its window (``launch`` through ``eff_end``) and month-end anchors."""
    anchors = anchor_dates()
    return resolve_launches(kpi).select(
        *SALE_KEY,
        "launch",
        "end_date",
        least("end_date", lit(cutoff)).alias("eff_end"),
        anchors["3m"].alias("anchor_3m"),
        anchors["1m"].alias("anchor_1m"),
    )


def is_recent(settings: Settings) -> Column:
    """Check whether a KPI row's recorded launch is within the lookback period."""
    return col("recorded_launch") >= add_months(
        lit(settings.run_date), -settings.lookback_months
    )


def is_domestic(settings: Settings) -> Column:
    """Return a predicate that excludes boxes with another market's shop suffix, unless they are allowlisted."""
    if not settings.excluded_suffix:
        return lit(True)
    name = col("product_id")
    return (
        (col("family") != BOX)
        | ~name.endswith(settings.excluded_suffix)
        | name.isin(list(settings.allowed_boxes))
    )


def summarize_sales(kpi: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per recent sale with its dates and latest cumulative measures, truncated to integers.

    A box's measures and ``last_dt`` come from the rows that record its resolved launch, so they stop updating once
    the recorded date starts to drift, while ``end_date`` keeps advancing.
    """
    return resolve_launches(
        kpi.filter(is_recent(settings) & is_domestic(settings))
    ).select(
        *SALE_KEY,
        "latest.spin_type",
        "launch",
        "end_date",
        col("latest.dt").alias("last_dt"),
        datediff("end_date", "launch").alias("duration"),
        *(col(f"latest.{name}").cast("long").alias(name) for name in MEASURES),
    )


def newest_first(summary: DataFrame) -> DataFrame:
    """Add each product's ``position`` in its family, ordered by launch descending, then id. Reads the input twice."""
    ranked = with_position(
        summary, ["family"], block=-unix_date("launch"), order=["product_id"]
    )
    return ranked.withColumn("position", col("position").cast("int")).drop("peers")


def build_headline_records(summary: DataFrame, settings: Settings) -> DataFrame:
    """Format the summary for the report: add ``position`` and the ``active`` flag, and fill null measures with 0."""
    return newest_first(summary).select(
        *PRODUCT_KEY,
        "position",
        "spin_type",
        "launch",
        "end_date",
        col("duration").alias("days"),
        coalesce(col("last_dt") >= settings.active_since, lit(False)).alias("active"),
        *(zeroifnull(measure).alias(name) for name, measure in REPORT_MEASURES.items()),
    )


def is_within_horizon(settings: Settings) -> Column:
    """Check whether a KPI row falls between its recorded launch and the horizon, and on or before the cutoff."""
    return datediff("dt", "recorded_launch").between(0, settings.horizon) & (
        col("dt") <= settings.cutoff
    )


def build_payer_curves(
    kpi: DataFrame, launches: DataFrame, settings: Settings
) -> DataFrame:
    """Return new and returning payers per sale and day since launch, from rows that record the resolved ``launch``.

    The measures are already cumulative, and missing days are not filled.
    """
    resolved_launches = launches.select(
        *SALE_KEY, col("launch").alias("recorded_launch")
    )
    return (
        kpi.filter(is_within_horizon(settings))
        .groupBy(*SALE_KEY, "recorded_launch", "dt")
        .agg(latest_row_agg().alias("latest"))
        .join(resolved_launches, [*SALE_KEY, "recorded_launch"], "left_semi")
        .select(
            *SALE_KEY,
            datediff("dt", "recorded_launch").alias("d_preset"),
            *(
                col(f"latest.{REPORT_MEASURES[name]}").cast("long").alias(name)
                for name in CURVE_METRICS
            ),
            col("recorded_launch").alias("launch"),
        )
    )


def aggregate_daily_kpis(kpi: DataFrame) -> DataFrame:
    """Return the maximum cumulative measures per sale and reported date, with ``day_n`` counted from the first date."""
    daily = kpi.groupBy(*SALE_KEY, "dt").agg(
        F.max("total_users").alias("users"), F.max("total_amount").alias("amount")
    )
    return daily.withColumn(
        "day_n", datediff("dt", F.min("dt").over(Window.partitionBy(*SALE_KEY)))
    )


def get_distinct_products(spin_kpi: DataFrame, box_kpi: DataFrame) -> DataFrame:
    """Return the distinct products in the KPI tables across all markets, including rows with a null market."""
    spins = spin_kpi.select(lit(SPIN).alias("family"), col("product_id").cast("string"))
    boxes = box_kpi.select(lit(BOX).alias("family"), "product_id")
    return spins.unionByName(boxes).filter(col("product_id").isNotNull()).distinct()


def parse_name_sheet(sheet: DataFrame) -> DataFrame:
    """Parse the sheet into one name per spin id. Ids may be formatted as ``12``, ``12.0`` or ``1.2E+1``.

    Rows without a valid id or name are skipped, and duplicate ids resolve to the last row.
    """
    parsed_id = regexp_extract("raw_id", _DECIMAL_PATTERN, 1).try_cast("double")
    return (
        conform_to_schema(sheet, "product_names")
        .withColumn(
            "product_id",
            when(parsed_id < 2.0**63, parsed_id.try_cast("long")).cast("string"),
        )
        .filter(
            (col("row_no") > SHEET_HEADER_ROWS)
            & (col("name") != "")
            & col("product_id").isNotNull()
        )
        .groupBy("product_id")
        .agg(max_by("name", "row_no").alias("name"), F.max("row_no").alias("row_no"))
    )


def with_display_names(
    products: DataFrame, overrides: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Add ``name`` and ``name_source``. Precedence is the override, then the sheet (spins only), then the id."""
    names_df = parse_name_sheet(sheet).select(
        lit(SPIN).alias("family"), "product_id", col("name").alias("sheet")
    )
    source = (
        when(col("override").isNotNull(), "override")
        .when(col("sheet").isNotNull(), "sheet")
        .otherwise("id")
    )
    return (
        products.join(
            conform_to_schema(overrides, "name_overrides").withColumnRenamed(
                "name", "override"
            ),
            PRODUCT_KEY,
            "left",
        )
        .join(names_df, PRODUCT_KEY, "left")
        .withColumns(
            {"name": coalesce("override", "sheet", "product_id"), "name_source": source}
        )
        .drop("override", "sheet")
    )


def with_matched_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matched``, the category rules that each product matches. Rules apply to the id, never the name.

    Each family's rules are joined as a single array, which avoids join fan-out and re-aggregating the products.
    """

    def matches_rule(rule: Column) -> Column:
        product_id = col("product_id")
        kind = rule["kind"]
        pattern = rule["pattern"]
        return (
            when(kind == "exact", product_id == pattern)
            .when(kind == "prefix", product_id.startswith(pattern))
            .when(kind == "suffix", product_id.endswith(pattern))
        )

    rules = conform_to_schema(rules, "category_rules")
    rule = struct("category", "kind", "pattern")
    size_bytes = (
        rules.coalesce(1).agg(F.sum(octet_length(to_json(rule)))).first()[0] or 0
    )
    rule_lists = broadcast_if_small(
        rules.groupBy("family").agg(collect_list(rule).alias("rules")), size_bytes
    )
    return (
        products.join(rule_lists, "family", "left")
        .withColumn("matched", F.filter("rules", matches_rule))
        .drop("rules")
    )


def with_category_flags(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a boolean flag per category. A product may belong to several categories."""
    flags = {
        flag: coalesce(array_contains("matched.category", category), lit(False))
        for flag, category in zip(CATEGORY_FLAGS, CATEGORIES)
    }
    return with_matched_rules(products, rules).withColumns(flags).drop("matched")
