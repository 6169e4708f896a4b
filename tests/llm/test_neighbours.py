"""Tests for approximate nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from launchlens.llm.neighbours import (
    Cell,
    CellSearch,
    Projection,
    SearchSettings,
    chi_square_quantile,
    find_nearest_neighbours,
    projected_neighbours,
)
from launchlens.llm.rankings import WAVE_GROWTH_FACTOR, TopKBuffer
from launchlens.llm.vectors import iter_matrices
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import measure_shuffles, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(retrieved_pairs, vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    true_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:k]
    }
    return len(true_pairs & set(retrieved_pairs)) / len(true_pairs)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_early_termination_skips_most_rows_of_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((60, 48)).repeat(
        100, axis=0
    ) + 0.3 * rng.standard_normal((6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = np.arange(0, 6000, 50)
    projection = Projection(1.0, SearchSettings())
    top_k = TopKBuffer(np.full(120, -np.inf), 10)
    search = CellSearch(
        projection, query_ids, vectors[query_ids], np.arange(120), top_k
    )
    search.run(Cell(projection, np.arange(6000), vectors), np.arange(120))
    assert (
        recall_at_k(
            zip(query_ids.repeat(10), top_k.ids.ravel()), vectors, query_ids, 10
        )
        >= 0.97
    )
    assert search.products < 0.1 * 6000 * 120


def test_shuffle_scales_with_row_count_and_recall_holds_across_many_cells(spark):
    vectors = np.random.default_rng(3).standard_normal((8192, 32)).astype(np.float32)
    query_ids = np.arange(0, 8192, 20)
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    with measure_shuffles(spark) as shuffle_metrics:
        neighbours_df = find_nearest_neighbours(
            vectors_df,
            vectors_df.filter(col("vec_id") % 20 == 0),
            5,
            SearchSettings(cell_rows=128),
        )
    assert (
        recall_at_k(
            collect_sorted_rows(neighbours_df, "query_id", "vec_id"),
            vectors,
            query_ids,
            5,
        )
        >= 0.95
    )
    # Building the index shuffles the rows twice. Its 64 cells are searched in two waves.
    assert shuffle_metrics.rows < 2 * len(vectors) + 2 * WAVE_GROWTH_FACTOR * 5 * len(
        query_ids
    )
    assert shuffle_metrics.size_bytes < 4 * vectors.nbytes


def test_long_vector_does_not_pad_other_vectors(spark):
    vectors = [[1.0, float(i)] for i in range(3000)] + [[5000.0] + [1.0] * 1_000_000]
    assert sum(
        matrix.size for _, matrix in iter_matrices(pa.array(vectors), 8192)
    ) == sum(map(len, vectors))
    vectors_df = create_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id").isin(1, 3000)), 2
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3000, 5001),
        (1, 2, 2999, 3000),
        (3000, 1, 2999, 7999),
        (3000, 2, 2998, 7998),
    ]


def test_searches_many_cells_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(
        rng.standard_normal((1500, 8)) * rng.lognormal(3, 0.5, (1500, 1))
    )
    vectors[::3] = 4 * vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    settings = SearchSettings(
        sample_rows=300, cell_rows=100, query_rows=20, leaf_rows=16, block_bytes=6000
    )
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter(col("vec_id") % 20 == 0), 5, settings
        )
    )
    assert (
        recall_at_k(
            [(query_id, vec_id) for query_id, _, vec_id, _ in neighbours],
            vectors,
            np.arange(0, 1500, 20),
            5,
        )
        >= 0.95
    )
    assert all(
        score == vectors[query_id] @ vectors[vec_id]
        for query_id, _, vec_id, score in neighbours
    )
    assert [rank for _, rank, _, _ in neighbours] == [1, 2, 3, 4, 5] * 75
    assert [vec_id for query_id, _, vec_id, _ in neighbours if query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (4, [1.0, 1.0]),
        (3, [3.0]),
        (3, [3.0]),
        (3, [2.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*rows, (None, [9.0]), *enumerate(invalid_vectors, 10)],
            VECTORS_SCHEMA,
        ),
        "score",
        "cell",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter((col("vec_id") == 1) | (col("vec_id") >= 10))
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 3, 3.0),
        (1, 2, 4, 3.0),
        (1, 3, 2, -1.0),
    ]
    empty_df = find_nearest_neighbours(create_df(spark, [], VECTORS_SCHEMA), vectors_df)
    assert empty_df.collect() == [] and empty_df.dtypes == neighbours_df.dtypes


def test_recall_on_sample(spark, sample):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    retrieved_pairs = collect_sorted_rows(
        projected_neighbours(spark, sample), "query_id", "vec_id"
    )
    assert (
        recall_at_k(retrieved_pairs, vectors, np.arange(0, len(vectors), 20), 20)
        >= 0.95
    )
