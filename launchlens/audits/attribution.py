"""Audits of two inputs that the cubes use without validation: upstream tier tags and box name spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    left,
    length,
    levenshtein,
    lit,
    pandas_udf,
    rank,
    sequence,
    substr,
    transform,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from launchlens.config import DEFAULT_SETTINGS, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import get_ledger_debits, get_market_usage
from launchlens.operators.scaling import broadcast_if_small, salt_hot_keys
from launchlens.operators.tiers import get_daily_tiers, spend_to_tier
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import checkpoint

# Length of the name prefix used to generate fuzzy join keys. Affects performance only, not the result.
MATCHED_PREFIX = 24


def tier_tag_reconciliation(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Reconcile each month's upstream tier tags with tiers derived from users' debits over the trailing ``days`` days.

    ``share`` is the fraction of a tag's snapshots in a market and month that fall into each spend level. The tags
    come from another system, so some mismatches are expected.
    """
    snapshots = get_daily_tiers(read_table(spark, source, "tier_snapshot"), market=None)
    grouped_debits = get_ledger_debits(
        read_table(spark, source, "spin_ledger")
    ).groupBy("user_id", "dt")

    # Both sides are at daily grain here, so the number of days bounds the size of each user's window partition.
    trailing_window = (
        Window.partitionBy("user_id").orderBy(unix_date("dt")).rangeBetween(1 - days, 0)
    )
    tag_window = Window.partitionBy("country", "month_start", "tagged_level")
    return (
        snapshots.unionByName(
            grouped_debits.agg(F.sum("spend").alias("spend")), allowMissingColumns=True
        )
        .withColumn("outlay", zeroifnull(F.sum("spend").over(trailing_window)))
        .where(col("country").isNotNull())
        .groupBy(
            "country",
            trunc("dt", "month").alias("month_start"),
            col("pay_level").alias("tagged_level"),
            spend_to_tier(col("outlay")).alias("spend_level"),
        )
        .agg(
            count("*").alias("snapshots"),
            count_distinct("user_id").alias("users"),
            avg("outlay").alias("mean_outlay"),
        )
        .withColumn("share", col("snapshots") / F.sum("snapshots").over(tag_window))
    )


def find_nearest_names(
    names: DataFrame, known_names: DataFrame, most_edits: int
) -> DataFrame:
    """Match each ``name`` to the ``known`` names at the minimum edit ``distance``, up to ``most_edits``.

    Both inputs are a single column of distinct names, compared after NFKC normalization, lowercasing and removing
    spaces. Candidates are generated by symmetric deletion: if two names are within k edits, deleting up to k
    characters from each prefix yields a common variant. An equi-join on these variants finds the candidate pairs,
    and Levenshtein distance is computed only for those. Exact matches cannot be improved on, so they skip variant
    generation.
    """

    @pandas_udf("string")
    def normalize_name(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFKC", text).lower().replace(" ", "")
        )

    def generate_deletions(text: Column) -> Column:
        # The position past the last character deletes nothing, so the original string is included.
        positions = sequence(lit(0), length(text))
        return transform(
            positions, lambda pos: concat(left(text, pos), substr(text, pos + 2))
        )

    def with_variants(forms_df: DataFrame) -> DataFrame:
        variants = array(left("form", lit(MATCHED_PREFIX)))
        for _ in range(most_edits):
            variants = array_distinct(flatten(transform(variants, generate_deletions)))
        # Each name explodes into hundreds of variants, but the optimizer estimates one row. Repartition and hint a
        # sort-merge join so that Spark does not generate them all in a single task and broadcast them.
        num_partitions = int(
            forms_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            forms_df.repartition(num_partitions, "form")
            .distinct()
            .withColumn("variant", explode(variants))
            .hint("merge")
        )

    normalized_names, normalized_known_names = (
        checkpoint(df.toDF("name").withColumn("form", normalize_name("name")))
        for df in (names, known_names)
    )
    forms = normalized_names.select("form")
    known_forms = normalized_known_names.select("form")
    return (
        with_variants(forms.join(known_forms, "form", "left_anti"))
        .join(with_variants(known_forms).toDF("known_form", "variant"), "variant")
        .where(F.abs(length("form") - length("known_form")) <= most_edits)
        .select("form", "known_form")
        .unionByName(
            forms.join(known_forms, "form", "left_semi").withColumn(
                "known_form", col("form")
            )
        )
        .distinct()
        .withColumn("distance", levenshtein("form", "known_form", most_edits))
        .where(col("distance") >= 0)
        .withColumn(
            "nearness", rank().over(Window.partitionBy("form").orderBy("distance"))
        )
        .where(col("nearness") == 1)
        .join(normalized_names, "form")
        .join(normalized_known_names.toDF("known", "known_form"), "known_form")
        .select("name", "known", "distance")
    )


def box_name_matching(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    most_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match usage rows that have no exact box name match to the most likely box.

    The outcome is 'matched' if exactly one of the nearest known boxes was on sale that day, 'ambiguous' if several
    were, 'off_sale' if none was, and 'unknown' if no box is within ``most_edits``. Spend on 'matched' rows is what
    the report misses by joining on exact names.
    """
    box_kpi = read_table(spark, source, "box_kpi")
    usage = get_market_usage(
        read_table(spark, source, "box_usage"), settings.market
    ).dropna(subset="product_id")
    sale_windows = build_sale_windows(
        select_kpi_rows(settings.market, box_kpi=box_kpi), settings.cutoff
    )

    known_names = box_kpi.select("product_id").dropna().distinct()
    unmatched_usage = checkpoint(
        usage.join(broadcast_if_small(known_names), "product_id", "left_anti")
        .groupBy(col("product_id").alias("name"), "dt", "user_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(col("spend").cast("long")).alias("spend"),
        )
    )
    candidates = find_nearest_names(
        unmatched_usage.select("name").distinct(), known_names, most_edits
    ).join(
        sale_windows.select(col("product_id").alias("known"), "launch", "eff_end"),
        "known",
        "left",
    )

    on_sale_box = when(col("dt").between(col("launch"), col("eff_end")), col("known"))
    on_sale_count = col("selling")
    match_outcome = (
        when(on_sale_count == 0, "off_sale")
        .when(on_sale_count == 1, "matched")
        .otherwise("ambiguous")
    )
    outcomes = (
        unmatched_usage.select("name", "dt")
        .distinct()
        .join(candidates, "name", "left")
        .groupBy("name", "dt", "distance")
        .agg(count(on_sale_box).alias("selling"), F.min(on_sale_box).alias("box_id"))
        .withColumn(
            "outcome",
            when(col("distance").isNull(), "unknown").otherwise(match_outcome),
        )
        .withColumn("box_id", when(on_sale_count == 1, col("box_id")).otherwise(""))
    )
    unmatched_usage, outcomes = salt_hot_keys(unmatched_usage, outcomes, ["name", "dt"])
    return (
        unmatched_usage.join(outcomes, ["name", "dt", "salt"])
        .groupBy(col("name").alias("raw_name"), "outcome", "box_id", "distance")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.sum("spend").alias("spend"),
        )
    )
