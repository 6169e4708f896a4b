"""Tests for hard-negative mining against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from launchlens.llm import sql
from launchlens.llm.negatives import AnchorTree, MiningSettings, mine_hard_negatives
from tests.llm.corpora import create_df, run_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def compute_expected_triplets(rows, anchor_ids, settings):
    vectors = {
        vec_id: [math.floor(settings.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in anchor_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[anchor], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negative_ids = [
            vec_id for vec_id in ranked_ids if labels[vec_id] != labels[anchor]
        ]
        for positive in [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ][: settings.positives]:
            lower_bound, upper_bound = (
                settings.least_percent * scores[positive],
                settings.most_percent * scores[positive],
            )
            hard_negative_ids = [
                vec_id
                for vec_id in negative_ids
                if lower_bound <= 100 * scores[vec_id] <= upper_bound
            ]
            for rank, negative in enumerate(hard_negative_ids[: settings.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def find_pairs_in_score_ranges(tree, candidates, min_scores, max_scores):
    allowed_mask = np.ones((len(min_scores), len(candidates)), bool)
    return sorted(
        pair
        for level in tree.scores_between(
            candidates, allowed_mask, min_scores, max_scores
        )
        for pair in zip(*level)
    )


def test_anchor_parent_is_nearest_neighbour_in_tree():
    tree = AnchorTree(np.array([[10, 0], [3, 4], [10, 9], [7, 4], [10, 0]]))
    assert tree.parents.tolist() == [3, 5, 3, 1, 0]
    assert tree.edges == pytest.approx([5, 5, 34**0.5, 4, 0], abs=1e-6)


def test_bounds_prune_most_dot_products_for_clustered_anchors_without_missing_pairs():
    rng = np.random.default_rng(0)
    centres = 100 * rng.standard_normal((10, 32))
    anchors, candidates = (
        rng.normal(centres.repeat(cluster_size, axis=0), 4).astype(int)
        for cluster_size in (50, 200)
    )
    scores = anchors @ candidates.T
    max_scores = scores.max(axis=1) * 99 // 100
    min_scores = max_scores * 97 // 100
    expected = [
        (a, c, scores[a, c])
        for a, c in np.argwhere(
            (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
        )
    ]

    tree, actual = AnchorTree(anchors), []
    for start in range(0, 2000, 200):
        tile_pairs = find_pairs_in_score_ranges(
            tree, candidates[start : start + 200], min_scores, max_scores
        )
        actual += [
            (anchor, start + candidate, score)
            for anchor, candidate, score in tile_pairs
        ]
    assert sorted(actual) == expected != []
    assert tree.rescored < 0.25 * scores.size


@pytest.mark.parametrize("unit", [1, 10**7 + 1], ids=["small", "beyond exact floats"])
def test_score_bounds_are_inclusive(unit):
    collinear = unit * np.arange(1, 41)[:, None] * np.array([1, 2, 2])
    bounds = collinear @ collinear[6]
    assert find_pairs_in_score_ranges(
        AnchorTree(collinear), collinear, bounds, bounds
    ) == [(anchor, 6, bounds[anchor]) for anchor in range(40)]


def test_matches_reference_across_blocks_and_waves_with_ties_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-6, 7, (900, 4)) / 2
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot", "warm", "cold"], 900, p=[0.6, 0.39, 0.01]).tolist()
    rows = list(zip(range(-450, 450), vectors.tolist(), labels))
    settings = MiningSettings(
        positives=4, negatives=2, scale=1, block_bytes=8000, first_wave_rows=120
    )
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    triplets_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter(col("vec_id") % 10 == 0), settings
    )
    assert (
        collect_sorted_rows(triplets_df)
        == compute_expected_triplets(rows, range(-450, 450, 10), settings)
        != []
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 1.0], "a"),
        (2, [20.0], "a"),
        (3, [19.0], "b"),
        (4, [10.0], "b"),
        (5, [9.999], "b"),
    ]
    valid_rows += [
        (6, [], "c"),
        (7, [0.0, 0.0], "c"),
        (8, [-1.0], "a"),
        (9, [19.004], "alone"),
        (10, [6.0] * 200_000, "b"),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [1e30]]
    invalid_rows = [
        *((vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors, 20)),
        (30, [15.0], None),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        (None, [15.0], "b"),
        valid_rows[2],
        (4, [1.0], "a"),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA),
        "vector",
        "rank",
        "score",
        "wave",
        "block",
    )

    triplets_df = mine_hard_negatives(embeddings_df, embeddings_df)
    assert collect_sorted_rows(triplets_df) == compute_expected_triplets(
        valid_rows, range(1, 11), MiningSettings()
    )
    assert collect_sorted_rows(
        triplets_df.filter(col("anchor_id") == 1), "positive_id", "negative_id"
    ) == [(2, 3), (2, 4), (2, 10)]


def test_empty_input_returns_no_triplets(spark):
    non_empty_df = create_df(spark, [(1, [1.0], "a")], EMBEDDINGS_SCHEMA)
    empty_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert (
        mine_hard_negatives(empty_df, non_empty_df).collect()
        == mine_hard_negatives(non_empty_df, empty_df).collect()
        == []
    )


def test_matches_reference_sql_on_sample(spark, sample):
    embeddings_df = spark.read.parquet(f"{sample}/embeddings.parquet")
    triplets_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter(col("vec_id") % 50 == 0)
    )
    assert_tables_equal(triplets_df.toArrow(), run_sql(sql.HARD_NEGATIVES, sample))
