"""Skew-resistant helpers for joins, aggregation, ranking and time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lead,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from launchlens.sources.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.launchlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_TASK_SETTING = "spark.launchlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

SLOTS_PER_PARTITION = 16
# Below this row count, a separate task is not worth the overhead.
MIN_ROWS_PER_SALT = 500
_EXACT_TYPES = ("bigint", "int", "date", "timestamp_ntz", "string", "binary")


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame's size is within the session's limit.

    If ``size_bytes`` is not given, the DataFrame is checkpointed and its size is estimated conservatively from its
    JSON encoding. Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    if size_bytes is None:
        df = checkpoint(df)
        size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return broadcast(df) if size_bytes <= limit else df


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a stage that holds its rows in memory, at least the session's shuffle partitions.

    Spark sizes tasks by compressed bytes, which greatly underestimates the memory used by repetitive data.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / rows_per_task),
    )


def sum_high_cardinality_groups(
    df: DataFrame, measures: Sequence[str], dealt_by: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` grouped by all other columns, for inputs with nearly as many groups as rows.

    A plain aggregation would hold an entire input split in memory and gain little from map-side combining. Instead,
    the rows are first repartitioned by the ``dealt_by`` columns into ``get_num_partitions`` partitions, so grouping
    the result by those columns needs no further shuffle. Only rows in hot hash slots are pre-aggregated. Detecting
    those slots takes an extra pass over the input.
    """

    def sum_measures(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*df.drop(*measures).columns).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    num_slots = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * SLOTS_PER_PARTITION
    )
    slot = pmod(xxhash64(*dealt_by), lit(num_slots))
    slot_counts = dict(df.groupBy(slot).count().collect())
    total_rows = sum(slot_counts.values())
    num_partitions = get_num_partitions(df.sparkSession, total_rows)
    skew_threshold = total_rows / num_slots + max(
        total_rows / num_partitions, MIN_ROWS_PER_SALT
    )
    if hot_slots := [
        slot_id for slot_id, count in slot_counts.items() if count > skew_threshold
    ]:
        df = df.filter(~slot.isin(hot_slots)).unionByName(
            sum_measures(df.filter(slot.isin(hot_slots)))
        )
    return sum_measures(df.repartition(num_partitions, *dealt_by))


def salt_hot_keys(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    told_apart_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of an inner or left join to mitigate key skew.

    Rows with a hot key in ``fact_df`` are spread across several salts, and only the matching ``dim_df`` rows are
    replicated. Keys are counted by hash slot, so the count combines map-side and the collected result is bounded by
    the number of shuffle partitions. Counting takes an extra pass over ``fact_df``, so it should be cheap to compute.
    The salt is derived from all of its columns, or only from ``told_apart_by`` if given. It also includes the input
    partition id, so exact duplicates do not all land in one task.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_keys = [col(key).cast(fact_df.schema[key].dataType) for key in join_keys]
    slot = pmod(xxhash64(*typed_keys), lit(num_partitions * SLOTS_PER_PARTITION)).cast(
        "int"
    )
    slot_counts = dict(fact_df.groupBy(slot).count().collect())
    target_rows = max(sum(slot_counts.values()) / num_partitions, MIN_ROWS_PER_SALT)
    hot_slots = {
        slot_id: math.ceil(count / target_rows)
        for slot_id, count in slot_counts.items()
        if count > target_rows
    }
    if not hot_slots:
        return fact_df.withColumn("salt", lit(0)), dim_df.withColumn("salt", lit(0))

    salts_by_slot = map_from_arrays(lit(list(hot_slots)), lit(list(hot_slots.values())))
    num_salts = coalesce(try_element_at(salts_by_slot, slot), lit(1))
    # The salt depends on neither floating-point rounding nor row order, so it is deterministic across task retries.
    hash_input_df = fact_df.select(*told_apart_by) if told_apart_by else fact_df
    hash_cols = [
        col(name) for name, dtype in hash_input_df.dtypes if dtype in _EXACT_TYPES
    ]
    # Hash only the integer fields of structs. They hold the ids, and the string fields can then still be pruned.
    for field in hash_input_df.schema:
        if isinstance(field.dataType, StructType):
            hash_cols += [
                col(field.name)[child.name]
                for child in field.dataType
                if isinstance(child.dataType, IntegralType)
            ]
    return (
        fact_df.withColumn(
            "salt",
            pmod(F.hash(*hash_cols) % num_salts + spark_partition_id(), num_salts),
        ),
        dim_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
    )


def log_bucket(amount: Column, steps: int = 64) -> Column:
    """Return a monotonically non-decreasing log-scale bucket for ``amount``, with ``steps`` buckets per doubling."""
    return floor(signum(amount) * log2(F.abs(amount) + 1.0) * steps)


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    numbering: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group size as ``peers``.

    Rows are ordered by ``block``, a coarse non-null sort key, and then by ``order`` within each block.
    Each block is ranked independently and offset by the sizes of the preceding blocks, so no task processes a whole
    group, only one count per block. The input is read twice, so checkpoint it if it is expensive to compute.

    Args:
        numbering: The window function that ranks rows within a block. Defaults to ``row_number()``.
        weight: The number of positions each row occupies. Defaults to 1.
    """
    blocked_df = df.withColumn("_block", block).filter(col("_block").isNotNull())
    block_sizes = blocked_df.groupBy(*group_cols, "_block").agg(
        F.sum(lit(1) if weight is None else weight).alias("_size")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = block_sizes.select(
        *group_cols,
        "_block",
        (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("peers"),
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order)
    position = col("_offset") + (row_number() if numbering is None else numbering).over(
        block_window
    )
    return blocked_df.join(offsets, [*group_cols, "_block"]).select(
        *df.columns, position.alias("position"), "peers"
    )


def forward_fill(
    df: DataFrame,
    series: Sequence[str],
    step: str,
    last: Column,
    reset: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill the missing ``step`` values in each series, extending its final row through ``last``.

    ``step`` must be a date or integer column that is unique within a series. ``reset`` columns are 0 in filled rows.
    """
    next_step = lead(step).over(Window.partitionBy(*series).orderBy(step))
    is_filled = col("_step") != col(step)
    overrides = {
        step: col("_step"),
        **{name: when(is_filled, 0).otherwise(col(name)) for name in reset},
    }
    return (
        df.withColumn("_until", coalesce(next_step - 1, last))
        .withColumn("_step", explode(sequence(step, "_until")))
        .select(
            *(
                overrides[name].alias(name) if name in overrides else name
                for name in df.columns
            )
        )
    )
