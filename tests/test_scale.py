"""Tests for large-data code paths, forced on small inputs, and their query plan optimizations."""

import random
import shutil
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    rank,
    struct,
    to_json,
    when,
)

from launchlens import analysis, audits, plans
from launchlens.analysis import audiences
from launchlens.analysis.audiences import count_shared, find_overlapping_sales
from launchlens.config import DEFAULT_SETTINGS
from launchlens.operators.graphs import (
    EDGES_PER_PARTITION,
    connected_components,
    page_rank,
)
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import SaleCalendar, find_purchases
from launchlens.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    salt_hot_keys,
    with_position,
)
from launchlens.plans import products
from launchlens.session import override_session_options
from launchlens.sources.warehouse import read_tables
from launchlens.sources.workspace import ScratchFolder, checkpoint
from tests.stated_results import REFERENCE_QUERIES
from tests.support import (
    NO_BROADCAST_OPTIONS,
    assert_matches_sql,
    measure_shuffles,
    get_physical_plan,
    collect_sorted_rows,
    temporary_session_setting,
)
from tests.warehouses import day, make_kpi_rows, make_snapshot_row, make_usage_row


@pytest.mark.parametrize(
    "job", [plans.box_tier_cube, plans.boxes_only_report, audits.unattributed_spend]
)
def test_result_is_unchanged_when_calendar_exceeds_broadcast_limit(spark, messy, job):
    with (
        temporary_session_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        temporary_session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        result_df = job(spark, messy)
        assert "Broadcast" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, REFERENCE_QUERIES[job], messy)


def test_transactions_are_not_shuffled_when_family_calendar_fits_broadcast_limit(
    spark, messy
):
    *kpi_dfs, ledger_df, usage_df = read_tables(
        spark, messy, ["spin_kpi", "box_kpi", "spin_ledger", "box_usage"]
    ).values()
    windows_df = build_sale_windows(
        select_kpi_rows(DEFAULT_SETTINGS.market, *kpi_dfs), DEFAULT_SETTINGS.cutoff
    )
    baseline_calendar = SaleCalendar(windows_df, DEFAULT_SETTINGS.market)
    expected = collect_sorted_rows(
        find_purchases(baseline_calendar, ledger_df, usage_df),
        "product_id",
        "user_id",
        "dt",
        "spend",
    )
    family_sizes_df = baseline_calendar.rows.groupBy("family").agg(
        F.sum(octet_length(to_json(struct("*"))))
    )
    broadcast_limit = max(size for _, size in family_sizes_df.collect())
    with override_session_options(
        spark, NO_BROADCAST_OPTIONS | {BROADCAST_LIMIT_SETTING: str(broadcast_limit)}
    ):
        calendar = SaleCalendar(windows_df, DEFAULT_SETTINGS.market)
        with measure_shuffles(spark) as shuffle_metrics:
            actual = collect_sorted_rows(
                find_purchases(calendar, ledger_df, usage_df),
                "product_id",
                "user_id",
                "dt",
                "spend",
            )
    assert expected and actual == expected
    assert not calendar.is_small and shuffle_metrics.rows == 0


@pytest.mark.parametrize(
    ("job", "hot_box"),
    [
        (plans.cube_from_daily_rows, "Box 0"),
        (audits.unattributed_spend, "Box 0"),
        (audits.unattributed_spend, None),
    ],
)
def test_skewed_box_transactions_are_distributed_across_tasks(
    spark, warehouse_of, job, hot_box
):
    folder = warehouse_of(
        box_kpi=[
            row
            for box in range(30)
            for row in make_kpi_rows(f"Box {box}", [0, 5], launch=0)
        ],
        box_usage=[
            make_usage_row(n % 101, hot_box if n % 2 else f"Box {n % 29}", 1, 5)
            for n in range(40_000)
        ],
        tier_snapshot=[make_snapshot_row(user, 0, "Lv_1") for user in range(90)],
    )
    static_plan_options = {
        **NO_BROADCAST_OPTIONS,
        "spark.sql.adaptive.enabled": "false",
    }
    with override_session_options(spark, static_plan_options), measure_shuffles(
        spark
    ) as shuffle_metrics:
        assert_matches_sql(job(spark, folder), REFERENCE_QUERIES[job], folder)
    assert 0 < shuffle_metrics.most_rows_read < 15_000


@pytest.mark.parametrize(
    "launches", [[0, 20], [0, *range(20, 60, 4)]], ids=["few ranges", "many ranges"]
)
def test_cube_prunes_partitions_outside_sale_windows(
    spark, warehouse_of, tmp_path, launches
):
    folder = warehouse_of(
        box_kpi=[
            row
            for offset in launches
            for row in make_kpi_rows(
                f"Box {offset}", [offset, offset + 2], launch=offset
            )
        ],
        box_usage=[
            make_usage_row(1, "Box 0", 10, 50),
            *(make_usage_row(1, f"Box {offset}", offset + 1, 5) for offset in launches),
        ],
        tier_snapshot=[
            make_snapshot_row(1, offset, "Lv_1") for offset in (10, *launches)
        ],
    )
    for table in ("box_usage", "tier_snapshot"):
        pq.write_to_dataset(
            pq.read_table(f"{folder}/{table}.parquet"),
            tmp_path / f"{table}.parquet",
            ["dt"],
        )
        # Add a corrupt file to a partition between two sales, so the job fails unless it is pruned.
        (tmp_path / f"{table}.parquet" / f"dt={day(10)}" / "broken.parquet").write_text(
            "not Parquet"
        )
    shutil.copy(f"{folder}/box_kpi.parquet", tmp_path)
    is_sale_total = (col("method") == "period") & (col("d_preset") == "total")
    cube_df = plans.box_tier_cube(spark, str(tmp_path)).filter(is_sale_total)
    assert collect_sorted_rows(cube_df, "product_id", "total_uc") == [
        (f"Box {offset}", 5) for offset in launches
    ]


def test_cube_scans_ledger_once_with_predicate_pushdown_and_column_pruning(
    spark, messy
):
    scans = [
        node
        for node in get_physical_plan(plans.spin_tier_cube(spark, messy)).split("\n\n")
        if "ReadSchema" in node
    ]
    (ledger_scan,) = [scan for scan in scans if "reason_id" in scan]
    assert len(scans) == 2
    assert (
        "EqualTo(direction,0)" in ledger_scan
        and "GreaterThanOrEqual(dt," in ledger_scan
        and "loaded_at" not in ledger_scan
    )


def test_summary_scans_source_table_once(spark, messy, monkeypatch):
    step_dfs = []
    monkeypatch.setattr(
        products, "checkpoint", lambda df: step_dfs.append(df) or checkpoint(df)
    )
    step_dfs.append(plans.spin_summary(spark, messy))
    assert sum(get_physical_plan(df).count("ReadSchema") for df in step_dfs) == 1


def test_top_spenders_applies_partial_limit_before_shuffle(spark, messy):
    assert "row_number(), 10, Partial" in get_physical_plan(
        analysis.top_spenders(spark, messy)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(strategies.booleans(), strategies.integers(-20, 20)),
        max_size=40,
    )
)
def test_blockwise_ranking_matches_full_group_ranking(spark, rows):
    df = spark.createDataFrame(rows, "side boolean, value int")
    ranked_df = with_position(df, ["side"], floor(col("value") / 7), ["value"], rank())
    groups = {
        side: [value for row_side, value in rows if row_side == side]
        for side, _ in rows
    }
    expected = [
        (side, value, 1 + sum(v < value for v in groups[side]), len(groups[side]))
        for side, value in rows
    ]
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def create_memberships_df(spark, baskets):
    rows = [(user, sale) for user, sales in baskets.items() for sale in sales]
    return spark.createDataFrame(rows, "user_id long, sale_id long")


def count_cooccurrences(baskets):
    return Counter(
        pair for sales in baskets.values() for pair in combinations(sorted(sales), 2)
    )


@pytest.fixture
def counted_pairs(monkeypatch):
    """Capture the pair-count DataFrames that ``count_shared`` returns to ``find_overlapping_sales``."""
    captured_dfs = []

    def spy_count_shared(*args, **kwargs):
        captured_dfs.append(count_shared(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(audiences, "count_shared", spy_count_shared)
    return captured_dfs


@pytest.mark.parametrize("most_tiles", [2, 256])
def test_overlap_counts_across_tiles_and_batches_match_brute_force(
    spark, monkeypatch, most_tiles
):
    monkeypatch.setattr(audiences, "MOST_TILES", most_tiles)
    rng = random.Random(3)
    baskets = {
        user: rng.sample(range(40), rng.randint(1, 6)) for user in range(300)
    } | {-1: range(40)}
    memberships_df = create_memberships_df(spark, baskets).withColumn("buyers", lit(1))
    with temporary_session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        actual = collect_sorted_rows(
            count_shared(memberships_df.union(memberships_df.limit(50)), tile_size=16)
        )
    assert actual == sorted(
        (*pair, count) for pair, count in count_cooccurrences(baskets).items()
    )


@pytest.mark.parametrize(
    ("heavy_members", "min_shared", "min_similarity"),
    [(3, 1, 0.1), (120, 1, 0.5), (6, 7, 0.0)],
)
def test_handling_heavy_buyers_separately_preserves_overlaps(
    spark, heavy_members, min_shared, min_similarity
):
    rng = random.Random(7)
    baskets = {
        user: rng.sample(range(rng.choice([10, 30])), rng.randint(2, 4))
        for user in range(200)
    }
    baskets |= {
        2**60 + user: rng.sample(range(40), rng.randint(24, 40))
        for user in range(heavy_members)
    }
    buyer_counts = Counter(sale for sales in baskets.values() for sale in sales)
    expected = [
        (a, b, shared, buyer_counts[a], buyer_counts[b], similarity)
        for (a, b), shared in count_cooccurrences(baskets).items()
        if (similarity := shared / (buyer_counts[a] + buyer_counts[b] - shared))
        >= min_similarity
        and shared >= min_shared
    ]
    overlaps_df = find_overlapping_sales(
        create_memberships_df(spark, baskets), min_shared, min_similarity
    )
    assert collect_sorted_rows(overlaps_df) == sorted(expected) and 0 < len(
        expected
    ) < len(count_cooccurrences(baskets))


def test_one_buyer_in_every_sale_does_not_cause_pair_explosion(spark, counted_pairs):
    overlaps_df = find_overlapping_sales(
        create_memberships_df(spark, {0: range(2000), 1: [5, 1999]}), min_shared=2
    )
    assert collect_sorted_rows(overlaps_df) == [(5, 1999, 2, 2, 2, 1.0)]
    assert counted_pairs[0].count() == 1


def test_many_buyers_in_every_sale_do_not_cause_pair_explosion(spark, counted_pairs):
    baskets = {-bot: range(60) for bot in range(1, 101)} | {
        user: [user % 60] for user in range(30_000)
    }
    baskets |= {user: [5, 59] for user in range(30_000, 30_200)}
    overlaps_df = find_overlapping_sales(
        create_memberships_df(spark, baskets), min_similarity=0.2
    )
    assert collect_sorted_rows(overlaps_df) == [(5, 59, 300, 800, 800, 300 / 1300)]
    assert counted_pairs[0].count() == 1


def test_heavy_buyer_lookup_does_not_reshuffle_other_buyers(spark):
    baskets = {
        user: range(user % 12 * 20, user % 12 * 20 + 20) for user in range(3000)
    } | {-1: range(240)}
    memberships_df = checkpoint(create_memberships_df(spark, baskets))
    with temporary_session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), measure_shuffles(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            find_overlapping_sales(memberships_df, min_similarity=0.2),
            "sale_a",
            "sale_b",
            "shared",
        )
    assert actual == sorted(
        (*pair, count)
        for pair, count in count_cooccurrences(baskets).items()
        if count > 1
    )
    assert shuffle_metrics.rows < 1.5 * memberships_df.count()


def test_pairs_below_min_shared_are_filtered_within_tasks(spark, counted_pairs):
    rng = random.Random(5)
    baskets = {user: rng.sample(range(600), 8) for user in range(3000)} | {
        -shared_buyer: [5, 599] for shared_buyer in range(1, 11)
    }
    overlaps_df = find_overlapping_sales(
        create_memberships_df(spark, baskets), min_shared=10
    )
    assert collect_sorted_rows(overlaps_df, "sale_a", "sale_b", "shared") == [
        (5, 599, count_cooccurrences(baskets)[5, 599])
    ]
    assert counted_pairs[0].count() == 1


def test_audience_groups_prunes_low_overlap_pairs_early(
    spark, warehouse_of, counted_pairs
):
    rng = random.Random(8)
    baskets = [rng.sample(range(100), 3) for _ in range(3000)] + [[5, 99]] * 100
    folder = warehouse_of(
        box_kpi=[
            row for box in range(100) for row in make_kpi_rows(f"Box {box}", [0, 1])
        ],
        box_usage=[
            make_usage_row(user, f"Box {box}", 1, 5)
            for user, boxes in enumerate(baskets)
            for box in boxes
        ],
    )
    linked_df = analysis.audience_groups(spark, folder).filter(col("links") > 0)
    assert collect_sorted_rows(linked_df, "product_id", "group_product") == [
        ("Box 5", "Box 5"),
        ("Box 99", "Box 5"),
    ]
    assert counted_pairs[0].count() == 1


@pytest.mark.parametrize(
    ("limit", "value"), [("MEMBERSHIPS_PER_SHARE", 100), ("MOST_TILES", 2)]
)
def test_partial_pair_counts_are_combined_to_meet_threshold(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(audiences, limit, value)
    rng = random.Random(6)
    baskets = {user: rng.sample(range(40), rng.randint(1, 8)) for user in range(400)}
    pair_counts_df = count_shared(
        create_memberships_df(spark, baskets), least_shared=8, tile_size=16
    ).filter(col("shared") >= 8)
    expected = sorted(
        (*pair, count)
        for pair, count in count_cooccurrences(baskets).items()
        if count >= 8
    )
    assert expected and collect_sorted_rows(pair_counts_df) == expected


def test_salting_replicates_lookup_rows_only_for_hot_keys(spark):
    facts_df = spark.range(9000).select(
        "id", when(col("id") % 3 > 0, col("id")).otherwise(1).alias("key")
    )
    lookup_df = spark.range(0, 9000, 2).select(
        (col("id") + 1).cast("int").alias("key"), col("id").alias("value")
    )
    salted_df, replicated_df = salt_hot_keys(facts_df, lookup_df, ["key"])
    assert (
        salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 1200
    )
    assert replicated_df.count() < 1.05 * lookup_df.count()
    joined_df = salted_df.join(replicated_df, ["key", "salt"], "left").drop("salt")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )


def test_salting_distributes_rows_that_differ_only_in_nested_field(spark):
    facts_df = spark.range(9000).select(
        struct(col("id").alias("a.b")).alias("row"), lit("same").alias("key")
    )
    salted_df, replicated_df = salt_hot_keys(
        facts_df, facts_df.select("key").distinct(), ["key"]
    )
    counts_by_salt = dict(
        salted_df.join(replicated_df, ["key", "salt"]).groupBy("salt").count().collect()
    )
    assert sum(counts_by_salt.values()) == 9000 and max(counts_by_salt.values()) < 1500


def test_salting_distributes_duplicate_rows_across_tasks(spark):
    key = when(col("id") % 2 > 0, col("id")).otherwise(1).alias("key")
    facts_df = spark.range(40_000, numPartitions=16).select(key)
    lookup_df = spark.range(1, 2000).toDF("key")
    salted_df, replicated_df = salt_hot_keys(facts_df, lookup_df, ["key"])
    with override_session_options(
        spark, NO_BROADCAST_OPTIONS | {"spark.sql.adaptive.enabled": "false"}
    ):
        with measure_shuffles(spark) as shuffle_metrics:
            actual = collect_sorted_rows(
                salted_df.join(replicated_df, ["key", "salt"]), "key"
            )
    assert actual == collect_sorted_rows(facts_df.join(lookup_df, "key"))
    assert shuffle_metrics.most_rows_read < 15_000


def test_connected_components_handles_long_chain_and_hub(spark):
    chain_edges = [(node, node + 1) for node in range(60)]
    hub_edges = [(3000, node) for node in range(100, 3000)]
    edges_df = spark.createDataFrame(
        chain_edges + hub_edges + [(70, 71), (71, 70), (80, 80)], "a long, b long"
    )
    with ScratchFolder(spark, "test") as scratch:
        components = (
            connected_components(edges_df, scratch)
            .groupBy("component")
            .agg(collect_list("node"))
            .collect()
        )
    assert sorted(sorted(nodes) for _, nodes in components) == [
        list(range(61)),
        [70, 71],
        list(range(100, 3001)),
    ]
    assert all(component in nodes for component, nodes in components)


def test_page_rank_matches_exact_solution_on_chain_with_cycles_and_hub(spark):
    rng, num_nodes = random.Random(4), 1500
    transitions = np.zeros((num_nodes, num_nodes))
    for source in range(1, 200):
        transitions[
            source, rng.sample([source - 1, *range(source + 1, source + 5)], 3)
        ] = (1 / 3)
    transitions[0, 1:] = 1 / (num_nodes - 1)
    edges = [
        (int(source), int(target), float(transitions[source, target]))
        for source, target in zip(*transitions.nonzero())
    ]
    transitions[transitions.sum(axis=1) == 0] = 1 / num_nodes
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges_df = spark.createDataFrame(edges, "source long, target long, share double")
    assert num_nodes > EDGES_PER_PARTITION
    scores = dict(page_rank(spark.range(num_nodes).toDF("node"), edges_df).collect())
    assert np.abs(expected - [scores[node] for node in range(num_nodes)]).sum() < 1e-9


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        path = Path(scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()
