"""Tests for join key Bloom filters and the left join that uses them to reduce shuffling."""

import pytest
from pyspark.sql.functions import col

from launchlens.operators.key_filters import (
    FILTER_BYTES_CONFIG_KEY,
    BloomFilter,
    bloom_left_join,
)
from launchlens.session import override_session_options
from tests.support import NO_BROADCAST_OPTIONS, measure_shuffles, collect_sorted_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    is_member = col("id") % 10 == 0
    bloom_filter = BloomFilter(df.filter(is_member), ["id"])
    passed_counts = dict(bloom_filter.passing(df).groupBy(is_member).count().collect())
    assert passed_counts[True] == 20_000 and passed_counts[False] < 0.003 * 180_000
    assert bloom_filter.rejected(df).count() == 180_000 - passed_counts[False]
    assert bloom_filter.size_bytes == 2 * 20_000


def test_filter_supports_null_nested_and_narrower_type_keys(spark):
    keys = [(1, (None, "a")), (None, (2, "b")), (3, None)]
    bloom_filter = BloomFilter(
        spark.createDataFrame(keys, "a int, b struct<x: long, y: string>"), ["a", "b"]
    )
    df = spark.createDataFrame(
        [*keys, (1, (1, "z")), (2**40, None)], "a long, b struct<x: int, y: string>"
    )
    assert collect_sorted_rows(bloom_filter.rejected(df), "a") == [(1,), (2**40,)]


def test_empty_filter_rejects_all_rows(spark):
    empty_filter = BloomFilter(spark.range(0), ["id"])
    assert (
        empty_filter.passing(spark.range(9)).count(),
        empty_filter.rejected(spark.range(9)).count(),
    ) == (0, 9)


@pytest.mark.parametrize(
    ("most_bytes", "most_rows"),
    [(1 << 20, 1000), (64, 51_000)],
    ids=["roomy", "overfull"],
)
def test_left_join_is_exact_regardless_of_filter_size(spark, most_bytes, most_rows):
    left_df = spark.range(50_000)
    right_df = spark.range(0, 60_000, 200).withColumn("twice", 2 * col("id"))
    with override_session_options(
        spark, NO_BROADCAST_OPTIONS | {FILTER_BYTES_CONFIG_KEY: str(most_bytes)}
    ):
        assert BloomFilter(right_df, ["id"]).size_bytes <= most_bytes
        with measure_shuffles(spark) as metrics:
            joined_rows = collect_sorted_rows(
                bloom_left_join(left_df, right_df, ["id"])
            )
    assert joined_rows == [
        (key, None if key % 200 else 2 * key) for key in range(50_000)
    ]
    assert 550 <= metrics.rows < most_rows
