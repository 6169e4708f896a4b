"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the mix. The rates minimise per-token relative
entropy to the base rates, subject to each source's token target and a cap on copies per document. The solution is an
exponential tilt, ``min(max_copies, base * exp(tilt))``, with one Lagrange multiplier per source. The multipliers
minimise a convex dual, whose gradient is each source's expected token count minus its target.

Each row's rate is stochastically rounded using a deterministic draw (the ``lot`` column) derived from its content
hash. A bounded *reserve* of documents per source then offsets the rounding error of the rest. This correction uses
only ids and sizes, so only the few rows it overrides are shuffled with their text, regardless of corpus size.

There may be as many sources as documents, so per-source state stays in DataFrames. Only scalars are collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    rint,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from launchlens.llm.texts import WORD_PATTERN
from launchlens.operators.key_filters import BloomFilter
from launchlens.operators.scaling import (
    broadcast_if_small,
    salt_hot_keys,
    with_position,
)
from launchlens.sources.workspace import checkpoint

# Convergence tolerance for a source's multiplier, as the relative error in its expected token count.
TOLERANCE = 1e-9
# Approximate maximum number of reserve documents per source. If they cannot offset all the rounding error, the
# source is so large that the residual is about 0.1% of its target or less.
RESERVE_DOCUMENTS = 8192
BASE_RATE_RANGE = (1e-6, 1e6)
MAX_ROWS_PER_ITERATION_TASK = 200_000
# Base rates by exclusive upper bound on word count. Short documents give a model little context, so downsample them.
SHORT_DOCUMENT_RATES = {50: 0.5, 200: 0.75}


def _checkpoint_for_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for repeated reads, coalescing it to a partition count that suits its row count."""
    rows = checkpoint(rows)
    return rows.coalesce(1 + rows.count() // MAX_ROWS_PER_ITERATION_TASK)


def _allocate_token_budget(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess until no source exceeds its capacity."""
    size = col("source_size")
    weight = col("weight")
    capacity = (max_copies * size).cast("double")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > capacity
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, capacity)
            )
        tokens_per_weight = (
            budget * total_tokens - (capped_tokens or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    tilted_rate = least(col("base") * exp("tilt"), lit(float(max_copies)))
    return when(col("target") > 0, tilted_rate).otherwise(0.0)


def _solve_source_tilts(
    strata: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt``, solved by Newton's method with the gradient and Hessian aggregated over strata.

    Each document has one source, so the Hessian is diagonal. The step is damped to ``log(1 - gradient / hessian)``,
    which is exact until another rate reaches the cap. It never overshoots from below, so the iteration terminates.
    """
    rate = _sampling_rate(max_copies)
    target = col("target")
    expected = col("expected")
    tokens = col("tokens") * rate
    gradient = expected - target
    not_converged = F.abs(gradient) > TOLERANCE * target
    # The Hessian is near zero when most rates are capped, so clamp downward steps.
    step = log(
        greatest(1 - try_divide(gradient, col("hessian")), target / expected / 16)
    )

    # A source at full capacity needs no iterations: initialise it with every rate at the cap.
    is_capped = target >= max_copies * col("source_size")
    state = sources.withColumn(
        "tilt",
        when(is_capped, math.log(2 * max_copies / BASE_RATE_RANGE[0])).otherwise(0.0),
    )
    while True:
        salted_strata, salted_state = salt_hot_keys(strata, state, ["source_key"])
        derivatives = checkpoint(
            salted_strata.join(broadcast_if_small(salted_state), ["source_key", "salt"])
            .groupBy(*state.columns)
            .agg(
                F.sum(tokens).alias("expected"),
                F.sum(when(rate < max_copies, tokens)).alias("hessian"),
            )
        )
        if derivatives.filter(not_converged).isEmpty():
            return state
        state = derivatives.withColumn(
            "tilt", col("tilt") + when(not_converged, step).otherwise(0.0)
        )
        state = state.drop("expected", "hessian")


def round_rates(
    sizes: np.ndarray,
    rates: np.ndarray,
    draws: np.ndarray,
    target_tokens: int | None = None,
) -> np.ndarray:
    """Round each rate up or down to a copy count, keeping the token total as close as possible to ``target_tokens``.

    The target defaults to the expected total under ``rates``. Documents are processed in descending size, and each
    is rounded up with a probability scaled by the remaining token deficit. Small documents come last, so they offset
    the rounding error of the large ones.
    """
    copies = np.floor(rates + TOLERANCE).astype(np.int64)
    fractions = np.where(rates - copies > TOLERANCE, rates - copies, 0.0)
    order = np.lexsort((draws, -sizes))
    order = order[(fractions * sizes)[order] > 0]
    expected = float(fractions[order] @ sizes[order])
    deficit = (
        expected if target_tokens is None else float(target_tokens - copies @ sizes)
    )
    available = int(sizes[order].sum())
    for index, size, fraction, draw in zip(
        order, *(values[order].tolist() for values in (sizes, fractions, draws))
    ):
        available -= size
        excess_if_up = size - deficit
        shortfall_if_down = deficit - available
        if max(excess_if_up, shortfall_if_down) > 0:
            round_up = excess_if_up < shortfall_if_down
        else:
            round_up = draw * expected < fraction * deficit
        expected -= size * fraction
        if round_up:
            copies[index] += 1
            deficit -= size
    return copies


def _with_rates_and_draws(
    rows: DataFrame, source_tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add each row's source columns, its sampling ``rate``, and ``lot``, a hash-based uniform draw in [0, 1)."""
    # Salt hot keys to avoid skew: a shuffle join would otherwise send an entire source to one task.
    rows, source_tilts = salt_hot_keys(
        rows, source_tilts, ["source_key"], told_apart_by=["content"]
    )
    # Round rates to 12 decimal places so that Spark's floating-point summation order cannot change the sample.
    rate = rint(_sampling_rate(max_copies) * 1e12) / 1e12
    draw = shiftrightunsigned("content.hash", 24) / (1 << 40)
    return rows.join(
        broadcast_if_small(source_tilts), ["source_key", "salt"], "left"
    ).withColumns({"rate": rate, "lot": draw})


def _compute_copy_overrides(contents: DataFrame) -> DataFrame:
    """Return the ``total`` copies for the ``n`` rows of each ``content``, where it differs from per-row rounding."""
    # Round duplicate rows jointly: they share one draw, so per-row rounding could push a source far off its target.
    joint_rate = when(col("size") > 0, col("n") * col("rate")).otherwise(0.0)
    sampled = contents.withColumns(
        {"joint_rate": joint_rate, "total": ceil(joint_rate - col("lot"))}
    )
    in_reserve = pmod("content.hash", ceil(col("contents") / RESERVE_DOCUMENTS)) == 0
    non_reserve = sampled.filter(~in_reserve)
    sampled_tokens = non_reserve.groupBy("source_key").agg(
        F.sum(col("size") * col("total")).alias("taken")
    )

    def round_reserve(reserve: pa.Table) -> pa.Table:
        sizes, rates, draws = (
            reserve[name].to_numpy() for name in ("size", "joint_rate", "lot")
        )
        return reserve.append_column(
            "total",
            pa.array(round_rates(sizes, rates, draws, reserve["owed"][0].as_py())),
        )

    deficit = (rint("target").cast("long") - zeroifnull("taken")).alias("owed")
    common_cols = ["content", "n", "rate", "lot"]
    reserves = sampled.filter(in_reserve).join(sampled_tokens, "source_key", "left")
    reserves = reserves.select(
        "source_key", *common_cols, "size", "joint_rate", deficit
    )
    schema = reserves.withColumn("total", lit(None).cast("long")).schema
    rounded = reserves.groupBy("source_key").applyInArrow(round_reserve, schema)
    return (
        rounded.select(*common_cols, "total")
        .union(non_reserve.select(*common_cols, "total"))
        .filter(col("total") != col("n") * ceil(col("rate") - col("lot")))
        .select("content", "n", "total")
    )


def _with_copy_counts(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add each row's ``copies``: an even share of its override total if there is one, otherwise its rounded rate."""
    default_copies = ceil(col("rate") - col("lot"))
    override_filter = BloomFilter(overrides, ["content"])
    candidates = checkpoint(
        override_filter.passing(rows).withColumn("task", spark_partition_id())
    )
    override_copies = call_function("div", col("total") + col("position") - 1, col("n"))
    resolved = (
        with_position(candidates, ["content"], col("task"), ["task"])
        .join(overrides, "content", "left")
        .select(
            *rows.columns, coalesce(override_copies, default_copies).alias("copies")
        )
    )
    return (
        override_filter.rejected(rows)
        .withColumn("copies", default_copies)
        .union(resolved)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    base_rate: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that every ``source`` gets its share of the tokens.

    Null sources are treated as a single source. Sources without a positive weight and documents without tokens are
    never sampled. Duplicate rows, and rows with a null or duplicate ``doc_id``, are treated as ordinary documents.
    Draws are hashes of the whole row and the seed, so results are deterministic regardless of partitioning.

    Args:
        weights: A ``weight`` per ``source``. Multiple weights for the same source are summed.
        size: Token count of a document. Null is treated as 0.
        base_rate: Relative sampling weight of a document within its source. Defaults to 1 if omitted or null.
        budget: Total tokens in the mix, as a multiple of the input token count.
        max_copies: Maximum copies per document, which also caps each source at this multiple of its size.

    Adds:
        size, source_size: Token counts of the document and of its source.
        target: Target token count for the source in the mix.
        rate, copies: The document's expected and actual number of copies.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and most_copies must be positive"
        )
    base = coalesce(
        lit(1.0) if base_rate is None else base_rate.cast("double"), lit(1.0)
    )
    # Use a non-null join key so that documents with a null source are treated as one source.
    source_key = coalesce(
        concat(lit("="), col("source").cast("string")), lit("")
    ).alias("source_key")
    added_cols = ["size", "source_size", "target", "rate", "copies"]
    row_hash = xxhash64(struct("*").cast("string"), source_key, lit(seed))
    rows = docs.select(
        struct("*").dropFields(*added_cols).alias("row"),
        struct(
            row_hash.alias("hash"), col("doc_id").cast("long").alias("doc_id")
        ).alias("content"),
        source_key,
        greatest(size.cast("long"), lit(0)).alias("size"),
        least(greatest(base, lit(BASE_RATE_RANGE[0])), lit(BASE_RATE_RANGE[1])).alias(
            "base"
        ),
    )

    contents = checkpoint(
        rows.groupBy("content", "source_key", "size", "base").agg(count("*").alias("n"))
    )
    tokens = F.sum(col("size") * col("n")).alias("tokens")
    strata = _checkpoint_for_iteration(
        contents.groupBy("source_key", "base").agg(tokens, count("*").alias("contents"))
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = _checkpoint_for_iteration(
        strata.groupBy("source_key")
        .agg(F.sum("tokens").alias("source_size"), F.sum("contents").alias("contents"))
        .join(source_weights, "source_key", "left")
        .fillna({"weight": 0.0})
    )
    source_tilts = _solve_source_tilts(
        strata.drop("contents"),
        _allocate_token_budget(sources, budget, max_copies),
        max_copies,
    )

    overrides = checkpoint(
        _compute_copy_overrides(
            _with_rates_and_draws(contents, source_tilts, max_copies)
        )
    )
    mixed = _with_copy_counts(
        _with_rates_and_draws(rows, source_tilts, max_copies), overrides
    )
    return mixed.withColumn(
        "rate", when(col("size") > 0, col("rate")).otherwise(0.0)
    ).select("row.*", *added_cols)


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3, 1, ... to sources in code point order, with the null source last."""
    sort_order = asc_nulls_last("source")
    # Range partition boundaries are sampled, so checkpoint to keep them stable across both row-numbering passes.
    sources = checkpoint(
        docs.select(col("source").cast("string"))
        .distinct()
        .repartitionByRange(sort_order)
        .withColumn("range", spark_partition_id())
    )
    numbered = with_position(sources, [], col("range"), [sort_order])
    return numbered.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample a folder's documents with cyclic source weights, targeting the same total word count.

    ``taken`` is the number of words each document contributes to the mix. Within a source, short documents are
    downsampled according to ``SHORT_DOCUMENT_RATES``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    word_count = regexp_count("text", lit(WORD_PATTERN)).alias("size")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count, xxhash64("text").alias("text_hash"))
    )
    base_rate = coalesce(
        *(
            when(col("size") < limit, rate)
            for limit, rate in SHORT_DOCUMENT_RATES.items()
        )
    )
    mixed = mix_sources(
        doc_sizes, build_cyclic_weights(doc_sizes), col("size"), base_rate
    )
    sampled_words = col("size") * col("copies")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "rate",
        "copies",
    )
