"""Bloom filter pre-filtering, to select a few rows of a wide table without shuffling the rest.

A shuffle join moves every row, and a broadcast join requires a small key set. A Bloom filter is a middle ground:
it uses two bytes per key, is capped at a configured size, and is evaluated in the scan stage. It has no false
negatives and a false positive rate of about 0.1%, so it must be followed by an exact join. Beyond its capacity the
false positive rate rises, until the join degrades to a regular one. The filter never affects results.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from launchlens.sources.workspace import checkpoint

FILTER_BYTES_CONFIG_KEY = "spark.launchlens.filterBytes"
DEFAULT_FILTER_BYTES = 64 * 1024 * 1024

# Each key sets one bit in each 64-bit word of one block, so a membership test is a single lookup (Putze et al., 2007).
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
KEYS_PER_TASK = 500_000


class BloomFilter:
    """A blocked Bloom filter over the ``key`` columns of a DataFrame.

    The filter is a table of blocks, built by an aggregation and probed by a broadcast join, all in generated code.
    It is checkpointed, so it remains valid after its source table is gone.

    Attributes:
        size_bytes: The size of the bit array, capped at the session's limit.
    """

    def __init__(self, keys: DataFrame, key: Sequence[str]):
        """Build the filter. ``keys`` is read twice, so it should be materialized."""
        max_bytes = int(
            keys.sparkSession.conf.get(
                FILTER_BYTES_CONFIG_KEY, str(DEFAULT_FILTER_BYTES)
            )
        )
        key_count = keys.count()
        num_blocks = max(
            min(
                math.ceil(key_count / KEYS_PER_BLOCK),
                max_bytes // (8 * WORDS_PER_BLOCK),
            ),
            1,
        )
        self.size_bytes = num_blocks * 8 * WORDS_PER_BLOCK

        # Cast to the build side's types, because equal numbers of different types hash differently.
        dtypes = dict(keys.dtypes)
        key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in key))
        block_id = pmod(key_hash, lit(num_blocks))
        bits = [
            shiftright(xxhash64(key_hash), 6 * word).bitwiseAND(63)
            for word in range(WORDS_PER_BLOCK)
        ]

        one = lit(1).cast("long")
        words = array(
            *(bit_or(call_function("shiftleft", one, bit.cast("int"))) for bit in bits)
        )
        blocks_df = keys.groupBy(block_id.alias("_filter_block")).agg(
            words.alias("_filter_words")
        )
        self._blocks = checkpoint(blocks_df.coalesce(1 + key_count // KEYS_PER_TASK))
        bit_checks = (
            getbit(col("_filter_words")[word], bit.cast("int")) == 1
            for word, bit in enumerate(bits)
        )
        self._passes: Column = reduce(
            operator.and_, bit_checks, block_id == col("_filter_block")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return df.join(broadcast(self._blocks), self._passes, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: rows guaranteed to have no matching key."""
        return df.join(broadcast(self._blocks), self._passes, "left_anti")


def bloom_left_join(
    df: DataFrame, small_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join, shuffling only the rows that may have a match. Both inputs are read more than once."""
    bloom_filter = BloomFilter(small_df, key)
    joined_df = bloom_filter.passing(df).join(small_df, list(key), "left")
    return joined_df.unionByName(bloom_filter.rejected(df), allowMissingColumns=True)
