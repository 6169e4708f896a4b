"""Convert between flat cube and curve rows and a product's nested detail columns.

``level`` is a nested map of method -> horizon -> tier -> buyers and spend. ``npu_dn`` and ``ret_dn`` map days since
launch to the buyers and spend of new and returning payers, respectively. The size of a product's details is bounded
by the number of methods, horizons and tiers, regardless of its buyer count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

CURVE_COLUMNS = ("npu_dn", "ret_dn")
DETAIL_COLUMNS = ("level", *CURVE_COLUMNS)
METRIC_ROW_FIELDS = ["section", "d_preset", "pay_level", "users", "spend"]


def _compare_by_key(left: Column, right: Column) -> Column:
    """Compare map entries by key. Spark needs an explicit comparator to sort entries whose values are maps."""
    left_key, right_key = left["key"], right["key"]
    return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)


def nest_cube(cube: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate cube rows into one ``level`` map per key, sorted in code point order at every depth."""
    cell = struct(col("users").alias("u"), col("total_uc").alias("uc"))
    tiers = collect_list(struct("pay_level", cell))
    horizons = collect_list(struct(col("d_preset").alias("key"), "tiers"))
    methods = collect_list(struct(col("method").alias("key"), "horizons"))
    return (
        cube.groupBy(*key_cols, "method", "d_preset")
        .agg(map_from_entries(sort_array(tiers)).alias("tiers"))
        .groupBy(*key_cols, "method")
        .agg(map_from_entries(array_sort(horizons, _compare_by_key)).alias("horizons"))
        .groupBy(*key_cols)
        .agg(map_from_entries(array_sort(methods, _compare_by_key)).alias("level"))
    )


def nest_curves(curves: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate curve rows into ``npu_dn`` and ``ret_dn`` maps per key, sorted by day, with null metrics set to 0."""
    maps = []
    for cohort in ("npu", "ret"):
        days = collect_list(
            struct(
                "d_preset", array(zeroifnull(f"{cohort}_u"), zeroifnull(f"{cohort}_uc"))
            )
        )
        maps.append(
            map_from_entries(sort_array(days))
            .cast("map<string, array<bigint>>")
            .alias(f"{cohort}_dn")
        )
    return curves.groupBy(*key_cols).agg(*maps)


def sort_level(level: Column) -> Column:
    """Sort the keys of a nested cube in code point order at every depth."""

    def sort_tiers(_: Column, tiers: Column) -> Column:
        return map_from_entries(sort_array(map_entries(tiers)))

    def sort_horizons(_: Column, horizons: Column) -> Column:
        return map_from_entries(
            array_sort(
                map_entries(transform_values(horizons, sort_tiers)), _compare_by_key
            )
        )

    return map_from_entries(
        array_sort(map_entries(transform_values(level, sort_horizons)), _compare_by_key)
    )


def sort_curve(curve: Column) -> Column:
    """Sort a payer curve numerically by day."""

    def add_sort_key(entry: Column) -> Column:
        return struct(entry["key"].try_cast("int").alias("day"), entry.alias("entry"))

    return map_from_entries(
        sort_array(transform(map_entries(curve), add_sort_key))["entry"]
    )


def compact_level(level: Column) -> Column:
    """Convert each ``{u, uc}`` leaf of a nested cube to a ``[u, uc]`` array to reduce its JSON size."""

    def compact_tiers(_: Column, tiers: Column) -> Column:
        return transform_values(tiers, lambda _, cell: array(cell["u"], cell["uc"]))

    return transform_values(
        level, lambda _, horizons: transform_values(horizons, compact_tiers)
    )


def build_metric_row(
    section: str, users: Column, spend: Column, day: Column | None = None
) -> Column:
    """Build a ``METRIC_ROW_FIELDS`` struct for user and spend metrics that are not broken down by tier."""
    values = (
        lit(section),
        lit("") if day is None else day,
        lit(""),
        users.cast("long"),
        spend.cast("long"),
    )
    return struct(
        *(value.alias(name) for name, value in zip(METRIC_ROW_FIELDS, values))
    )


def flatten_details(
    nested: DataFrame, key_cols: Sequence[str], extra_rows: Column
) -> DataFrame:
    """Flatten the details into one row per (users, spend) pair, plus one per element of the ``extra_rows`` array.

    The leaves of ``level`` may be ``{u, uc}`` structs or compact arrays. Their method is used as the ``section``.
    """
    leaves = (
        nested.select(*key_cols, explode("level").alias("section", "horizons"))
        .select(*key_cols, "section", explode("horizons").alias("d_preset", "tiers"))
        .select(
            *key_cols,
            "section",
            "d_preset",
            explode("tiers").alias("pay_level", "cell"),
        )
    )
    users_key, spend_key = (
        (0, 1) if leaves.schema["cell"].dataType.typeName() == "array" else ("u", "uc")
    )
    cells = leaves.withColumns(
        {"users": col("cell")[users_key], "spend": col("cell")[spend_key]}
    ).drop("cell")

    def curve_to_rows(curve: str) -> Column:
        return transform(
            map_entries(curve),
            lambda day: build_metric_row(
                curve, day["value"][0], day["value"][1], day["key"]
            ),
        )

    return cells.unionByName(
        nested.select(
            *key_cols, inline(concat(*map(curve_to_rows, CURVE_COLUMNS), extra_rows))
        )
    )
