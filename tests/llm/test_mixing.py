"""Tests for source mixing: token targets, scaled sampling rates and rate rounding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, regexp_count, spark_partition_id, when

from launchlens.llm import mixing
from launchlens.llm.mixing import (
    build_cyclic_weights,
    mix_sources,
    round_rates,
    source_mix,
)
from launchlens.llm.texts import WORD_PATTERN
from launchlens.operators.scaling import BROADCAST_LIMIT_SETTING, with_position
from launchlens.session import override_session_options
from tests.llm.corpora import (
    generate_incompressible_text,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import measure_shuffles, get_physical_plan, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"
# Disable broadcasts and partition coalescing so small tables are planned like large ones.
LARGE_INPUT_OPTIONS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def allocate_by_weight(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        tokens_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if tokens_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: tokens_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def solve_rates_by_bisection(sizes, base_rates, target):
    low, high = 0.0, 1e7
    for _ in range(100):
        rates = np.minimum((low + high) / 2 * np.array(base_rates), 3)
        low, high = (
            ((low + high) / 2, high)
            if rates @ sizes < target
            else (low, (low + high) / 2)
        )
    return rates.tolist()


def test_rounding_meets_token_target_without_length_bias():
    rng = np.random.default_rng(0)
    sizes = np.ceil(rng.lognormal(5, 1.2, 300)).astype(int)
    rates = rng.uniform(0, 3, 300)
    draws = np.array([round_rates(sizes, rates, rng.random(300)) for _ in range(400)])
    assert (np.abs(draws - rates) < 1).all()
    assert np.abs(draws @ sizes - rates @ sizes).max() <= np.sort(sizes)[3]
    assert (
        np.abs(
            (draws.mean(axis=0) - rates)[np.argsort(sizes)].reshape(3, -1).mean(axis=1)
        ).max()
        < 0.02
    )


def test_base_rates_are_scaled_to_meet_capped_targets(spark):
    rng = random.Random(10)
    counts = {"hot": 4000, "mid": 500, "small": 150, None: 10}
    weights = {"hot": 4, "mid": 2, "small": 0.9, None: 3}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(1, 400), rng.lognormvariate(0, 1))
        for doc_id, source in enumerate(sources)
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, source string, tokens int, liking double"
    )

    def run_mix(df):
        return mix_sources(
            df,
            create_df(spark, list(weights.items()), WEIGHTS_SCHEMA),
            col("tokens"),
            col("liking"),
        )

    result = run_mix(docs_df).collect()
    groups = group_by_source(result)
    targets = allocate_by_weight(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in groups.items()
        },
        weights,
    )
    assert (
        targets["small"] == 3 * groups["small"][0].source_size
        and max(row.rate for row in groups["mid"]) == 3
    )
    for source, source_rows in groups.items():
        assert source_rows[0].target == pytest.approx(targets[source], rel=1e-12)
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            targets[source], rel=1e-8
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], rel=1e-3
        )
        expected_rates = solve_rates_by_bisection(
            [row.size for row in source_rows],
            [row.liking for row in source_rows],
            targets[source],
        )
        assert [row.rate for row in source_rows] == pytest.approx(expected_rates)
    assert collect_sorted_rows(
        run_mix(docs_df.repartition(3)), "doc_id", "copies"
    ) == sorted((row.doc_id, row.copies) for row in result)


def test_skewed_source_is_spread_across_partitions_without_broadcast(spark):
    source = when(col("doc_id") % 10 > 0, "hot").otherwise("rest")
    docs_df = spark.range(40_000).toDF("doc_id").withColumn("source", source)
    with override_session_options(spark, LARGE_INPUT_OPTIONS):
        mixed_df = mix_sources(
            docs_df, create_df(spark, [("hot", 3), ("rest", 1)], WEIGHTS_SCHEMA), lit(1)
        )
        result = (
            mixed_df.select("source", "copies", spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
    assert result["task"].value_counts().max() < 20_000
    assert result.groupby("source")["copies"].sum().tolist() == pytest.approx(
        [30_000, 10_000], rel=1e-3
    )


def test_null_ids_and_duplicate_rows_avoid_skew_and_sample_independently_of_partitioning(
    spark,
):
    source = (
        when(col("id") < 40_000, "unnamed")
        .when(col("id") < 60_000, "repeated")
        .otherwise("rest")
    )
    text = when(source == "repeated", "always the same").otherwise(
        col("id").cast("string")
    )
    docs_df = (
        spark.range(70_000)
        .select(lit(None).cast("long"), text, source)
        .toDF("doc_id", "text", "source")
    )
    weights_df = create_df(
        spark, [("unnamed", 2), ("repeated", 3), ("rest", 2)], WEIGHTS_SCHEMA
    )

    def run_mix(df):
        mixed_df = mix_sources(df, weights_df, lit(1)).select(
            "source", "text", "copies", spark_partition_id()
        )
        return (
            mixed_df.toDF("source", "text", "copies", "task")
            .toArrow()
            .to_pandas()
            .sort_values(["text", "copies"])
        )

    with override_session_options(spark, LARGE_INPUT_OPTIONS):
        baseline = run_mix(docs_df)
    assert baseline.groupby("source")["copies"].sum().tolist() == [
        30_000,
        20_000,
        20_000,
    ]
    assert (
        baseline[baseline["source"] == "unnamed"]["task"].value_counts().max() < 20_000
    )
    assert (
        baseline["copies"].tolist()
        == run_mix(docs_df.repartition(3))["copies"].tolist()
    )


def test_text_is_not_shuffled_and_word_counts_are_not_recomputed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixing, "RESERVE_DOCUMENTS", 200)
    rng = random.Random(11)
    rows = [
        (
            doc_id,
            generate_incompressible_text(rng, rng.randint(10, 20)),
            "ab"[doc_id % 2],
        )
        for doc_id in range(2000)
    ]
    create_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    weights_df = create_df(spark, [("a", 1), ("b", 2)], WEIGHTS_SCHEMA)

    with measure_shuffles(spark) as shuffle_metrics:
        mixed_df = mix_sources(
            docs_df, weights_df, regexp_count("text", lit(WORD_PATTERN))
        ).select("text", "copies")
        sampled_words = sum(
            len(text.split()) * copies for text, copies in mixed_df.collect()
        )
    assert sampled_words == pytest.approx(
        sum(len(text.split()) for _, text, _ in rows), abs=20
    )
    assert shuffle_metrics.size_bytes < 0.1 * sum(len(text) for _, text, _ in rows)
    assert not any(
        keyword in get_physical_plan(mixed_df) for keyword in ("regexp", "Arrow")
    )


def test_handles_edge_case_rows(spark):
    long_text = "w " * 600_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (None, "x", ""),
        (2, None, "a"),
        (3, "", "void"),
        (4, "y", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string"),
        "size",
        "copies",
        "weight",
    )
    weights_df = create_df(
        spark,
        [("a", 1), ("", 1), ("", 1), ("void", 1), ("absent", 9), (None, None)],
        WEIGHTS_SCHEMA,
    )
    word_count = regexp_count("text", lit(WORD_PATTERN))
    mixed_df = mix_sources(docs_df, weights_df, word_count, budget=5.0)
    assert collect_sorted_rows(mixed_df, "doc_id", "size", "target", "copies") == [
        (None, 1, 3, 3),
        (1, 600_000, 3_600_000, 3),
        (1, 600_000, 3_600_000, 3),
        (2, 0, 3_600_000, 0),
        (3, 0, 0, 0),
        (4, 1, 0, 0),
    ]
    assert set(collect_sorted_rows(mixed_df, "row", "weight")) == {("mine", "mine")}
    assert mix_sources(docs_df.limit(0), weights_df, word_count).collect() == []


def test_weights_cycle_in_code_point_order(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    weights_df = build_cyclic_weights(
        create_df(spark, [(source,) for source in sources * 2], "source string")
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_sources_with_common_prefix_are_ranked_across_multiple_tasks(
    spark, monkeypatch
):
    block_sizes = []

    def spy_with_position(df, group, block, order):
        block_sizes.extend(count for _, count in df.groupBy(block).count().collect())
        return with_position(df, group, block, order)

    monkeypatch.setattr(mixing, "with_position", spy_with_position)
    # These URLs are synthetic test data.
    sources = [*sorted(f"https://site{i}.example" for i in range(2000)), None]
    with override_session_options(spark, LARGE_INPUT_OPTIONS):
        weights = dict(
            build_cyclic_weights(
                create_df(spark, [(source,) for source in sources], "source string")
            ).collect()
        )
    assert weights == {source: i % 3 + 1 for i, source in enumerate(sources)}
    assert max(block_sizes) < len(sources) / 2


def test_each_source_is_within_tolerance_of_target_on_sample(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    groups = group_by_source(
        source_mix(spark, sample).join(docs_df, "doc_id").collect()
    )
    sizes = {
        source: sum(len(split_words(row.text)) for row in source_rows)
        for source, source_rows in groups.items()
    }
    targets = allocate_by_weight(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(groups))}
    )
    for source, source_rows in groups.items():
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], rel=0.01
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        base_rates = [
            0.5 if row.size < 50 else 0.75 if row.size < 200 else 1
            for row in source_rows
        ]
        expected_rates = solve_rates_by_bisection(
            [row.size for row in source_rows], base_rates, targets[source]
        )
        assert [row.rate for row in source_rows] == pytest.approx(expected_rates)
