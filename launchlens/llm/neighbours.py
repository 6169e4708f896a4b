"""Approximate maximum inner product search using random projections and a kd-tree (after Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller distance. A Gaussian
(2-stable) random projection then reduces them to a few dimensions, where a point's squared distance from a query
is its true squared distance times a chi-square variable. Candidates are therefore verified in order of projected
distance, until the probability of a true neighbour lying further out falls below a configured threshold.

The top levels of the kd-tree are fitted on a sample and partition the rows into cells. The index is stored sorted by
cell and is not shuffled again: queries are broadcast in blocks, and tasks build the subtree of each cell. A query
searches its own cell first, then only the cells that the stopping condition does not prune.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    xxhash64,
)

from launchlens.llm.arrays import list_array, run_offsets
from launchlens.llm.rankings import (
    WAVE_GROWTH_FACTOR,
    TopKBuffer,
    iter_query_blocks,
    search_top_k,
    store_in_waves,
)
from launchlens.llm.vectors import (
    iter_matrices,
    paired_inner_products,
    masked_inner_products,
)
from launchlens.sources.workspace import ScratchFolder

log = logging.getLogger(__name__)

NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Floating-point tolerance, relative to the unit sphere.
_EPSILON = 1e-9
# The random projection matrix is generated for this many vector components at a time.
_RANDOM_COMPONENTS = 4096


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building the index and terminating the search.

    Attributes:
        confidence: Minimum probability of finding a true neighbour, and hence the expected recall.
        projections: Number of dimensions of the kd-tree.
        sample_rows: Maximum sample size for fitting the top levels of the tree. All rows are still indexed.
        cell_rows, query_rows: Maximum number of rows and queries that a task searches at a time.
        leaf_rows: Maximum number of rows per leaf.
        block_bytes: Size of each broadcast block of queries, including their neighbour lists.
    """

    confidence: float = 0.99
    projections: int = 12
    sample_rows: int = 100_000
    cell_rows: int = 8192
    query_rows: int = 4096
    leaf_rows: int = 128
    block_bytes: int = 32 << 20
    seed: int = 0


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the quantile (inverse CDF) of the chi-square distribution at the given probability."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > _EPSILON:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A balanced kd-tree, split at the median of each node's highest-variance dimension.

    Attributes:
        leaves: Indices of the points in each leaf.
    """

    def __init__(self, points: np.ndarray, leaves: float):
        """Split until there are at least ``leaves`` leaves, stopping early if a leaf would be empty."""
        self.leaves = [np.arange(len(points))]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(self.leaves) < leaves and 2 * len(self.leaves) <= len(points):
            self._split(points)

    def _split(self, points: np.ndarray) -> None:
        axes = np.array(
            [points[indices].var(axis=0).argmax() for indices in self.leaves]
        )
        sorted_leaves = [
            indices[np.argsort(points[indices, axis])]
            for indices, axis in zip(self.leaves, axes)
        ]
        medians = np.array(
            [
                points[indices[len(indices) // 2], axis]
                for indices, axis in zip(sorted_leaves, axes)
            ]
        )
        self.leaves = [
            half
            for indices in sorted_leaves
            for half in np.split(indices, [len(indices) // 2])
        ]
        self._levels.append((axes, medians))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, medians in self._levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= medians[nodes]
            )
        return nodes


@dataclass(frozen=True)
class Projection:
    """A random projection into the kd-tree's space, for indexed vectors with a norm of at most ``longest``."""

    longest: float
    settings: SearchSettings

    @cached_property
    def _quantile(self) -> float:
        return chi_square_quantile(self.settings.confidence, self.settings.projections)

    def _project(self, extra_coordinate: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors. Directions are drawn in a fixed order, so vectors of any dimension share them."""
        rng = np.random.default_rng(self.settings.seed)
        dimensions = self.settings.projections
        points = extra_coordinate[:, None] * rng.standard_normal(dimensions)
        for start in range(0, vectors.shape[1], _RANDOM_COMPONENTS):
            components = vectors[:, start : start + _RANDOM_COMPONENTS]
            points += components @ rng.standard_normal(
                (components.shape[1], dimensions)
            )
        return points

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors after scaling them into the unit ball and augmenting them to unit norm."""
        scaled = vectors / self.longest
        return self._project(
            np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)), scaled
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Project query vectors after normalising them, with the extra coordinate set to zero."""
        return self._project(
            np.zeros(len(vectors)),
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        )

    def of_column(self, column: pa.Array, are_queries: bool = False) -> np.ndarray:
        """Project an Arrow column of vectors."""
        points = np.empty((len(column), self.settings.projections))
        for indices, vectors in iter_matrices(column, self.settings.cell_rows):
            points[indices] = (
                self.of_queries(vectors) if are_queries else self.of_rows(vectors)
            )
        return points

    def stopping_distance(
        self, scores: np.ndarray, query_norms: np.ndarray
    ) -> np.ndarray:
        """Return the squared projected distance that bounds rows reaching each score, at the configured confidence."""
        return self._quantile * (
            np.maximum(2 - 2 * scores / (query_norms * self.longest), 0) + _EPSILON
        )


class Cell:
    """The rows of one cell, indexed by its subtree of the kd-tree.

    Attributes:
        leaves: The ids, vectors and projected points in each leaf.
        low, high: Lower and upper corners of each leaf's bounding box.
    """

    def __init__(self, projection: Projection, ids: np.ndarray, vectors: np.ndarray):
        points = projection.of_rows(vectors)
        tree = KdTree(points, len(points) / projection.settings.leaf_rows)
        self.leaves = [
            (ids[indices], vectors[indices], points[indices]) for indices in tree.leaves
        ]
        self.low = np.array([points[indices].min(axis=0) for indices in tree.leaves])
        self.high = np.array([points[indices].max(axis=0) for indices in tree.leaves])


def _squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    total = np.zeros((len(points), len(low)))
    for values, lows, highs in zip(points.T[:, :, None], low.T, high.T):
        total += (np.clip(values, lows, highs) - values) ** 2
    return total


class CellSearch:
    """An incremental search over cells for a batch of queries, each with its own ranking in a top-k buffer.

    Attributes:
        products: Number of inner products computed, including those for pairs that the stopping condition rejects.
    """

    def __init__(
        self,
        projection: Projection,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rankings: np.ndarray,
        top_k: TopKBuffer,
    ):
        self._projection = projection
        self._query_ids = query_ids
        self._queries = queries.astype(np.float64)
        self._lengths = np.linalg.norm(queries, axis=1)
        self._points = projection.of_queries(queries)
        self._leaders, self.rankings = top_k, rankings
        self.products = 0

    def run(self, cell: Cell, active_idx: np.ndarray) -> None:
        """Search the cell for the queries at ``active_idx``, nearest leaves first, in rounds that double in size."""
        cell_distances = _squared_box_distances(
            self._points[active_idx],
            cell.low.min(axis=0)[None],
            cell.high.max(axis=0)[None],
        )
        active_idx = active_idx[cell_distances[:, 0] <= self._limits(active_idx)[1]]
        leaf_distances = _squared_box_distances(
            self._points[active_idx], cell.low, cell.high
        )
        leaf_rounds = np.log2(
            leaf_distances.argsort(axis=1).argsort(axis=1) + 1
        ).astype(int)
        for round_idx in range(len(cell.leaves).bit_length()):
            visit_mask = (leaf_rounds == round_idx) & (
                leaf_distances <= self._limits(active_idx)[1][:, None]
            )
            if not visit_mask.any():
                return
            for leaf in np.flatnonzero(visit_mask.any(axis=0)):
                self._visit(active_idx[visit_mask[:, leaf]], *cell.leaves[leaf])

    def _limits(self, active_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's score threshold and the squared projected distance at which its search stops."""
        thresholds = self._leaders.bars[self.rankings[active_idx]]
        return thresholds, self._projection.stopping_distance(
            thresholds, self._lengths[active_idx]
        )

    def _visit(
        self,
        active_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
    ) -> None:
        thresholds, max_distances = self._limits(active_idx)
        query_points = self._points[active_idx]
        in_range = (points**2).sum(axis=1) - 2 * query_points @ points.T <= (
            max_distances - (query_points**2).sum(axis=1)
        )[:, None]
        active_idx, thresholds, in_range = (
            values[in_range.any(axis=1)]
            for values in (active_idx, thresholds, in_range)
        )
        products, num_computed = masked_inner_products(
            self._queries[active_idx], vectors, in_range
        )
        tolerance = _EPSILON * self._lengths[active_idx] * self._projection.longest
        query_idx, row_idx = np.nonzero(
            in_range & (products >= (thresholds - tolerance)[:, None])
        )
        not_self = self._query_ids[active_idx[query_idx]] != ids[row_idx]
        query_idx = active_idx[query_idx[not_self]]
        row_idx = row_idx[not_self]
        # Matrix multiplication has no fixed summation order, so rescore the candidates for deterministic results.
        self._leaders.admit(
            self.rankings[query_idx],
            paired_inner_products(self._queries, vectors, query_idx, row_idx),
            ids[row_idx],
        )
        self.products += num_computed + len(row_idx)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``vec_id``, ``vector`` and ``length`` (L2 norm) of the valid rows, deduplicated by id."""
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return (
        df.select(
            col("vec_id").cast("long"),
            col("embedding").alias("vector"),
            sqrt(squared_norm).alias("length"),
        )
        .filter(
            col("vec_id").isNotNull() & (col("length") > 0) & (col("length") < math.inf)
        )
        .groupBy("vec_id")
        .agg(F.max(struct("vector", "length")).alias("greatest"))
        .select("vec_id", "greatest.*")
    )


def _fit_cells(df: DataFrame, row_count: int, projection: Projection) -> KdTree:
    """Fit the top levels of the kd-tree on a bounded sample of projected vectors."""
    settings = projection.settings

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        points = projection.of_column(column)
        return list_array(
            points.ravel(), np.arange(len(points) + 1) * settings.projections
        )

    hash_bucket = pmod(xxhash64("vec_id", lit(settings.seed)), lit(row_count))
    sample_df = df.filter(hash_bucket < settings.sample_rows).select(
        project("vector").alias("point")
    )
    points = (
        sample_df.orderBy(xxhash64("point"))
        .limit(settings.sample_rows)
        .toArrow()["point"]
        .combine_chunks()
    )
    return KdTree(
        points.flatten().to_numpy().reshape(-1, settings.projections),
        row_count / settings.cell_rows,
    )


def _search_block(
    block: pa.Table,
    waves: list[DataFrame],
    projection: Projection,
    k: int,
    product_counter: Accumulator,
    scratch: ScratchFolder,
) -> DataFrame:
    """Search each query's own ``cell``, then the other cells wave by wave. Returns ``NEIGHBOUR_SCHEMA`` rows."""
    settings = projection.settings

    def search_partition(
        queries: pa.Table, batches: Iterator[pa.RecordBatch], top_k: TopKBuffer
    ) -> None:
        query_ids = queries["query_id"].to_numpy()
        query_cells = queries["cell"].to_numpy()
        searches = [
            CellSearch(projection, query_ids[indices], vectors, indices, top_k)
            for indices, vectors in iter_matrices(
                queries["vector"], settings.query_rows
            )
        ]
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch["cell"].to_numpy())):
                rows = batch[start:stop]
                is_active = (query_cells == rows["cell"][0].as_py()) == rows["at_home"][
                    0
                ].as_py()
                for indices, vectors in (
                    iter_matrices(rows["vector"], settings.cell_rows)
                    if is_active.any()
                    else ()
                ):
                    cell = Cell(projection, rows["vec_id"].to_numpy()[indices], vectors)
                    for search in searches:
                        search.run(cell, np.flatnonzero(is_active[search.rankings]))
        product_counter.add(sum(int(search.products) for search in searches))

    in_query_cell_range = col("cell").between(
        block["cell"][0].as_py(), block["cell"][-1].as_py()
    )
    query_cells_df = (
        reduce(DataFrame.union, waves)
        .filter(in_query_cell_range)
        .withColumn("at_home", lit(True))
    )
    passes = [
        query_cells_df,
        *(wave.withColumn("at_home", lit(False)) for wave in waves),
    ]
    top_k_df = search_top_k(
        passes,
        search_partition,
        block,
        block.select(["query_id"]),
        np.full(len(block), -np.inf),
        k,
        scratch,
    )
    return top_k_df.withColumnRenamed("found_id", "vec_id")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, with schema ``NEIGHBOUR_SCHEMA``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Scores are exact, ties go to the smaller id, and
    self-matches are excluded. If there are fewer than ``k`` candidates, all are returned. A row is ignored if its id
    is null, or its vector is null, zero, or contains a null or non-finite value. Shorter vectors are treated as
    zero-padded, and a very long vector does not increase the cost of the others. Rows with the same id are
    deduplicated, keeping the lexicographically greatest vector.

    Logs the number of inner products computed, which approaches queries times rows if the vectors have no structure.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    with ScratchFolder(spark, "neighbours") as scratch:
        valid_df = scratch.save(_select_valid_vectors(vectors))
        row_count, max_norm = valid_df.agg(count("*"), F.max("length")).first()
        if not row_count:
            return spark.createDataFrame([], NEIGHBOUR_SCHEMA)
        projection = Projection(max_norm, settings)
        cell_tree = _fit_cells(valid_df, row_count, projection)

        @arrow_udf("long")
        def assign_row_cell(column: pa.Array) -> pa.Array:
            return pa.array(cell_tree.locate(projection.of_column(column)))

        @arrow_udf("long")
        def assign_query_cell(column: pa.Array) -> pa.Array:
            return pa.array(
                cell_tree.locate(projection.of_column(column, are_queries=True))
            )

        index_df = valid_df.select(
            "vec_id", "vector", assign_row_cell("vector").alias("cell")
        )
        first_wave_rows = WAVE_GROWTH_FACTOR * settings.cell_rows
        waves = store_in_waves(
            index_df,
            row_count,
            first_wave_rows,
            col("cell"),
            ["cell", "vec_id"],
            scratch,
        )

        query_df = _select_valid_vectors(queries).select(
            col("vec_id").alias("query_id"), "vector"
        )
        query_df = query_df.withColumn("cell", assign_query_cell("vector"))
        blocks = iter_query_blocks(
            query_df,
            ["cell", "query_id"],
            8 * size("vector") + 16 * k,
            settings.block_bytes,
            scratch,
        )
        product_counter = spark.sparkContext.accumulator(0)
        block_results = (
            _search_block(block, waves, projection, k, product_counter, scratch)
            for block in blocks
        )
        neighbours_df = scratch.keep(scratch.save_all(block_results, NEIGHBOUR_SCHEMA))
    log.info(
        "Computed %d inner products in an index of %d rows",
        product_counter.value,
        row_count,
    )
    return neighbours_df


def projected_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ``vec_id`` is a multiple of 20."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return find_nearest_neighbours(embeddings, queries, k=20).orderBy(
        "query_id", "rank"
    )
