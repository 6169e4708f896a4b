"""Top-k search over a large table for many queries, without shuffling the table during the search.

Queries are split into blocks of bounded size, and each block is broadcast to the tasks that scan the table. Each task
keeps only its top rows per query, and Spark merges the results. The table can be searched in *waves*: subsets that
grow eightfold, each pruned by the score thresholds from earlier waves. A wave then emits a small multiple of k rows
per query regardless of its task count, so shuffle size scales with the number of queries, not queries times rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.llm.arrays import counts_to_positions
from launchlens.operators.scaling import with_position
from launchlens.sources.workspace import ScratchFolder

WAVE_GROWTH_FACTOR = 8
LEAST_LONG, MOST_LONG = -(1 << 63), (1 << 63) - 1


class TopKBuffer:
    """The running top ``k`` rows for each of many rankings, ordered by descending score, then ascending id.

    A ranking's threshold (see ``bars``) is the score in its last slot. Empty slots hold the initial threshold.
    """

    def __init__(self, bars: np.ndarray, k: int, bar_ids: np.ndarray | None = None):
        """A row must exceed its ranking's threshold in ``bars``, or equal it with an id below that in ``bar_ids``."""
        self._first_bars = bars[:, None]
        self._first_ids = (
            np.full(len(bars), LEAST_LONG) if bar_ids is None else bar_ids
        )[:, None]
        self.scores, self.ids = self._first_bars.repeat(
            k, axis=1
        ), self._first_ids.repeat(k, axis=1)

    @property
    def bars(self) -> np.ndarray:
        """The current score threshold of each ranking: the score in its last slot."""
        return self.scores[:, -1]

    def would_admit(
        self, rankings: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that outrank the last slot of their ranking."""
        thresholds = self.bars[rankings]
        return (scores > thresholds) | (scores == thresholds) & (
            ids < self.ids[rankings, -1]
        )

    def admit(self, rankings: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate rows into their rankings, keeping the top ``k`` of each."""
        qualifies = self.would_admit(rankings, scores, ids)
        k = self.ids.shape[1]
        if not qualifies.any():
            return
        updated_idx, new_counts = np.unique(rankings[qualifies], return_counts=True)
        rankings = np.concatenate([updated_idx.repeat(k), rankings[qualifies]])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores[qualifies]])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids[qualifies]])
        top_idx = np.lexsort((ids, -scores, rankings))[
            counts_to_positions(new_counts + k) < k
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx].reshape(
            -1, k
        ), ids[top_idx].reshape(-1, k)

    def admitted(self, keys: pa.Table) -> pa.Table:
        """Return one row per filled slot: its ranking's ``keys``, then ``ranking``, ``found_id`` and ``score``."""
        is_filled = (self.scores != self._first_bars) | (self.ids != self._first_ids)
        rankings = np.nonzero(is_filled)[0]
        columns = {
            "ranking": rankings,
            "found_id": self.ids[is_filled],
            "score": self.scores[is_filled],
        }
        return pa.table(
            dict(zip(keys.column_names, keys.take(rankings).columns)) | columns
        )


# Searches one partition's rows for a block of queries and adds the candidates to the top-k buffer.
SearchFn = Callable[[pa.Table, Iterator[pa.RecordBatch], TopKBuffer], None]


def iter_query_blocks(
    queries: DataFrame,
    sort_cols: Sequence[str],
    size_bytes: Column,
    block_bytes: int,
    scratch: ScratchFolder,
) -> Iterator[pa.Table]:
    """Yield query blocks that exceed ``block_bytes`` by at most their last query. ``sort_cols`` must be a unique key."""
    size = size_bytes.cast("long")
    partitioned_df = scratch.save(
        queries.repartitionByRange(*sort_cols).withColumn("range", spark_partition_id())
    )
    positioned_df = with_position(
        partitioned_df, [], col("range"), sort_cols, numbering=F.sum(size), weight=size
    )
    block = call_function("div", col("position") - size, lit(block_bytes)).alias(
        "block"
    )
    stored_df = scratch.save(
        positioned_df.select(*queries.columns, block), partition_by=["block"]
    )
    for block_id in sorted(stored_df.agg(collect_set("block")).first()[0]):
        table = stored_df.where(col("block") == block_id).drop("block").toArrow()
        yield table.sort_by(
            [(name, "ascending") for name in sort_cols]
        ).combine_chunks()


def wave_index(relative_position: Column) -> Column:
    """Return the index of the wave containing a table position, given as a multiple of the first wave's size."""
    return ceil(log(float(WAVE_GROWTH_FACTOR), greatest(relative_position, lit(1.0))))


def store_in_waves(
    df: DataFrame,
    row_count: int,
    first_wave_rows: int,
    group_key: Column,
    sort_cols: Sequence[str],
    scratch: ScratchFolder,
) -> list[DataFrame]:
    """Hash ``row_count`` rows into waves and store them. The first wave has about ``first_wave_rows`` rows.

    Rows with the same ``group_key`` share a wave. Each wave's files are range-partitioned and sorted by ``sort_cols``.
    """
    last_wave = math.ceil(
        math.log(max(row_count / first_wave_rows, 1), WAVE_GROWTH_FACTOR)
    )
    hash_fraction = pmod(xxhash64(group_key), lit(1 << 40)) / (1 << 40)
    wave = least(
        wave_index(hash_fraction * row_count / first_wave_rows), lit(last_wave)
    )
    partitioned_df = (
        df.withColumn("wave", wave)
        .repartitionByRange("wave", *sort_cols)
        .sortWithinPartitions("wave", *sort_cols)
    )
    stored_df = scratch.save(partitioned_df, partition_by=["wave"])
    return [
        stored_df.where(col("wave") == wave_id).drop("wave")
        for wave_id in range(last_wave + 1)
    ]


def search_top_k(
    waves: Sequence[DataFrame],
    search_fn: SearchFn,
    block: pa.Table,
    keys: pa.Table,
    bars: np.ndarray,
    k: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the top ``k`` rows across all waves for each ranking in a block: keys, ``rank``, ``found_id`` and ``score``.

    Args:
        keys: One row per ranking, identifying it in the result.
        bars: Initial score threshold for each ranking, which a row must exceed.
    """
    bars, bar_ids, top_k_df = bars.copy(), np.full(len(bars), LEAST_LONG), None
    schema = from_arrow_schema(TopKBuffer(bars[:0], k).admitted(keys).schema)
    rank = row_number().over(
        Window.partitionBy("ranking").orderBy(desc("score"), "found_id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        top_k = TopKBuffer(state["bars"], k, state["bar_ids"])
        search_fn(state["block"], batches, top_k)
        yield from top_k.admitted(state["keys"]).to_batches()

    for wave in waves:
        if top_k_df is not None:
            kth_rows = (
                top_k_df.where(col("rank") == k)
                .select("ranking", "score", "found_id")
                .toArrow()
            )
            full_rankings = kth_rows["ranking"].to_numpy()
            bars[full_rankings], bar_ids[full_rankings] = (
                kth_rows["score"].to_numpy(),
                kth_rows["found_id"].to_numpy(),
            )
        search_state = {"block": block, "keys": keys, "bars": bars, "bar_ids": bar_ids}
        broadcast_state = wave.sparkSession.sparkContext.broadcast(search_state)
        try:
            candidates_df = wave.mapInArrow(search_partition, schema)
            candidates_df = (
                candidates_df
                if top_k_df is None
                else candidates_df.unionByName(top_k_df.drop("rank"))
            )
            top_k_df = scratch.save(
                candidates_df.withColumn("rank", rank).where(col("rank") <= k)
            )
        finally:
            broadcast_state.destroy()
    return top_k_df.select(*keys.column_names, "rank", "found_id", "score")
