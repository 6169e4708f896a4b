"""Mine hard negatives for contrastive training, pruning with score bounds along a spanning tree of the anchors.

A hard negative has a different label from its anchor and scores within a *window* below one of the anchor's
positives: high enough to be informative, but not so high that it is likely mislabelled. By the Cauchy-Schwarz
inequality, a candidate's scores for two anchors differ by at most the distance between them times the candidate's
norm. Anchors are therefore arranged in a minimum spanning tree. Each derives score bounds from its parent and rescores
only the candidates whose bounds overlap its windows. The closer the anchors are, the more candidates are pruned.

Vectors are quantised to integers, so scores, ties and results are exact. Anchors are broadcast in blocks, so the
search does not shuffle the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, size, struct, transform

from launchlens.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
)
from launchlens.llm.rankings import (
    MOST_LONG,
    TopKBuffer,
    iter_query_blocks,
    search_top_k,
    store_in_waves,
)
from launchlens.llm.vectors import iter_matrices, masked_inner_products
from launchlens.sources.workspace import ScratchFolder

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Below this squared norm, scores cannot overflow a long.
MAX_SQUARED_NORM = 2.0**62
# A task holds the score bounds for one tree and one tile of candidates in memory at a time.
ANCHORS_PER_TREE = 512
CANDIDATES_PER_TILE = 2048

# Below this limit, integer sums are exact in floating point, where matrix multiplication is much faster.
_EXACT_FLOAT_LIMIT = 2.0**52
# Edge lengths are padded by this fraction of the largest anchor norm to absorb rounding error in the bounds.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MiningSettings:
    """Selection and batching settings for hard negative mining.

    Attributes:
        positives, negatives: Maximum positives per anchor and maximum negatives per positive.
        least_percent, most_percent: Inclusive bounds on a negative's score, as percentages of its positive's score.
        scale: Quantisation factor. Each component is multiplied by this and rounded down.
        block_bytes, first_wave_rows: Size of each broadcast block of anchors, and number of candidates used to set
            the initial score thresholds. These affect performance only, not the result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_bytes: int = 16 << 20
    first_wave_rows: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.block_bytes,
                self.first_wave_rows,
            )
            < 1
        ):
            raise ValueError("Counts, sizes and the scale must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("The window must lie within 0 and 100 percent")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative, both inclusive."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


class AnchorTree:
    """A minimum spanning tree of integer vectors, built with Prim's algorithm.

    Attributes:
        parents: Index of each anchor's parent. The root's parent is the origin, which is indexed after all anchors
            and scores 0 against every candidate.
        edges: Distance from each anchor to its parent.
        rescored: Number of inner products computed so far.
    """

    def __init__(self, anchors: np.ndarray):
        self._anchors = anchors
        points = anchors.astype(np.float64)
        sq_norms = (points**2).sum(axis=1)
        sq_dists = sq_norms[:, None] + sq_norms - 2 * points @ points.T
        self.parents = np.full(len(points), len(points))
        depths = np.zeros(len(points) + 1, np.int64)
        min_sq_dists = np.full(len(points), np.inf)
        unvisited = np.ones(len(points), bool)
        node = sq_norms.argmin()
        for _ in range(len(points)):
            depths[node] = depths[self.parents[node]] + 1
            unvisited[node], min_sq_dists[node] = False, np.inf
            is_closer = unvisited & (sq_dists[node] < min_sq_dists)
            min_sq_dists[is_closer], self.parents[is_closer] = (
                sq_dists[node, is_closer],
                node,
            )
            node = min_sq_dists.argmin()

        self._levels = [
            np.flatnonzero(depths == depth) for depth in range(1, depths.max() + 1)
        ]
        self._longest = np.sqrt(sq_norms.max())
        parent_points = np.vstack([points, np.zeros(points.shape[1])])[self.parents]
        self.edges = (
            np.linalg.norm(points - parent_points, axis=1) + _EPSILON * self._longest
        )
        self.rescored = 0

    def scores_between(
        self,
        candidates: np.ndarray,
        allowed: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield anchor indices, candidate indices and scores for ``allowed`` pairs in the anchor's inclusive range."""
        norms = np.linalg.norm(candidates, axis=1)
        dtype = (
            np.float64 if self._longest * norms.max() < _EXACT_FLOAT_LIMIT else np.int64
        )
        anchors = self._anchors.astype(dtype)
        candidates = candidates.astype(dtype)
        lower_bounds, upper_bounds = np.zeros((2, len(anchors) + 1, len(candidates)))
        for level in self._levels:
            min_score = min_scores[level, None]
            max_score = max_scores[level, None]
            margin = self.edges[level, None] * norms
            lower = lower_bounds[self.parents[level]] - margin
            upper = upper_bounds[self.parents[level]] + margin
            overlaps = allowed[level] & (upper >= min_score) & (lower <= max_score)
            scores, num_computed = masked_inner_products(
                anchors[level], candidates, overlaps
            )
            self.rescored += num_computed
            is_exact = overlaps | (num_computed == overlaps.size)
            lower_bounds[level], upper_bounds[level] = np.where(
                is_exact, scores, lower
            ), np.where(is_exact, scores, upper)
            anchor_indices, candidate_indices = np.nonzero(
                overlaps & (scores >= min_score) & (scores <= max_score)
            )
            yield level[anchor_indices], candidate_indices, scores[
                anchor_indices, candidate_indices
            ].astype(np.int64)


def _search_candidates(
    block: pa.Table, batches: Iterator[pa.RecordBatch], leaders: TopKBuffer
) -> None:
    """Score candidates against a block of anchors and update the top-k buffer for each score window.

    Each window has its own top-k list. It spans from that list's threshold, which rises as the list fills, to one of
    the anchor's ``ceilings``. ``same_label`` selects whether an anchor matches only its own label or only other labels.
    """
    anchor_ids = block["vec_id"].to_numpy()
    same_label = block["same_label"].to_numpy()
    counts = pc.list_value_length(block["ceilings"]).to_numpy()
    ceilings = pc.list_flatten(block["ceilings"]).to_numpy()
    window_offsets = counts_to_offsets(counts)
    labels = block["label"].unique()
    anchor_labels = pc.index_in(block["label"], labels).to_numpy()
    trees = [
        (members, AnchorTree(vectors))
        for members, vectors in iter_matrices(block["vector"], ANCHORS_PER_TREE)
    ]

    def explode_windows(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parent_indices = counts_to_parent_indices(counts[anchors])
        return parent_indices, window_offsets[anchors][
            parent_indices
        ] + counts_to_positions(counts[anchors])

    for batch in batches:
        row_labels = pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()
        for rows, candidates in iter_matrices(batch["vector"], CANDIDATES_PER_TILE):
            ids = batch["vec_id"].to_numpy()[rows]
            for members, tree in trees:
                allowed = (
                    anchor_labels[members, None] == row_labels[rows]
                ) == same_label[members, None]
                allowed &= anchor_ids[members, None] != ids
                if not allowed.any():
                    continue
                windows = explode_windows(members)[1]
                starts = counts_to_offsets(counts[members])[:-1]
                min_scores = np.minimum.reduceat(leaders.bars[windows], starts)
                max_scores = np.maximum.reduceat(ceilings[windows], starts)
                for anchors, matches, scores in tree.scores_between(
                    candidates, allowed, min_scores, max_scores
                ):
                    pairs, windows = explode_windows(members[anchors])
                    within_max = scores[pairs] <= ceilings[windows]
                    leaders.admit(
                        windows[within_max],
                        scores[pairs[within_max]],
                        ids[matches[pairs[within_max]]],
                    )


def _mine_block(
    anchors: pa.Table,
    waves: list[DataFrame],
    settings: MiningSettings,
    scratch: ScratchFolder,
) -> DataFrame:
    """Mine ``TRIPLET_SCHEMA`` rows for a block of anchors. Positives use the same search, with an unbounded window."""

    def build_query_block(
        rows: pa.Table, same_label: bool, ceilings: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        rows = rows.append_column(
            "same_label", pa.array(np.full(len(rows), same_label))
        )
        return rows.append_column(
            "ceilings", list_array(ceilings, counts_to_offsets(counts))
        )

    unbounded = np.full(len(anchors), MOST_LONG)
    block = build_query_block(anchors, True, unbounded, np.ones(len(anchors), np.int64))
    keys = pa.table({"anchor": np.arange(len(anchors)), "anchor_id": anchors["vec_id"]})
    positives = search_top_k(
        waves, _search_candidates, block, keys, -unbounded, settings.positives, scratch
    ).toArrow()
    positives = positives.sort_by("anchor")

    min_scores, max_scores = (
        np.array(list(map(settings.window, positives["score"].to_pylist())), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    anchors_with_positives, counts = np.unique(
        positives["anchor"].to_numpy(), return_counts=True
    )
    block = build_query_block(
        anchors.take(anchors_with_positives), False, max_scores, counts
    )
    keys = positives.select(["anchor_id", "found_id", "score"])
    keys = keys.rename_columns(["anchor_id", "positive_id", "positive_score"])
    return search_top_k(
        waves,
        _search_candidates,
        block,
        keys,
        min_scores - 1,
        settings.negatives,
        scratch,
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("found_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Return the ``vec_id``, quantised ``vector`` and ``label`` of valid rows, deduplicated by id."""
    components = col("embedding").cast("array<double>")
    squared_norm = (
        aggregate(components, lit(0.0), lambda acc, x: acc + x * x) * float(scale) ** 2
    )
    return (
        df.select(col("vec_id").cast("long"), "embedding", "label")
        .filter(
            col("vec_id").isNotNull()
            & col("label").isNotNull()
            & (squared_norm < MAX_SQUARED_NORM)
        )
        .groupBy("vec_id")
        .agg(F.max(struct("embedding", "label")).alias("greatest"))
        .select("vec_id", "greatest.*")
        .select(
            "vec_id",
            transform(components, lambda x: floor(x * scale)).alias("vector"),
            "label",
        )
    )


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return the top negatives in the score window of each (anchor, positive) pair, as ``TRIPLET_SCHEMA`` rows.

    Both inputs have ``vec_id``, ``embedding`` and ``label``. An anchor's positives are the highest-scoring candidates
    with the same label, excluding itself. Results are ranked by descending score, with ties broken by ascending id.
    If fewer positives or negatives exist than requested, all are returned; if none exist, no row is produced. A
    positive that scores below zero has an empty window, so it produces no rows.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if the vector is
    large enough that a score could overflow a long. Shorter vectors are zero-padded, and an empty one is treated as
    the zero vector. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    with ScratchFolder(candidates.sparkSession, "negatives") as scratch:
        quantised = _quantise_embeddings(candidates, settings.scale)
        sort_cols = ["label", "vec_id"]
        waves = store_in_waves(
            quantised,
            candidates.count(),
            settings.first_wave_rows,
            col("vec_id"),
            sort_cols,
            scratch,
        )
        # Anchors with the same label tend to be close together, so sort by label to put them in the same tree.
        size_bytes = 8 * size("vector") + 16 * settings.positives * settings.negatives
        blocks = iter_query_blocks(
            _quantise_embeddings(anchors, settings.scale),
            sort_cols,
            size_bytes,
            settings.block_bytes,
            scratch,
        )
        triplets = scratch.save_all(
            (_mine_block(block, waves, settings, scratch) for block in blocks),
            TRIPLET_SCHEMA,
        )
        return scratch.keep(triplets)
