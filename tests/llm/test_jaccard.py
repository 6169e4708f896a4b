"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from launchlens.llm import jaccard, sql
from launchlens.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from launchlens.session import override_session_options
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_incompressible_text,
    create_df,
    generate_text,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    NO_BROADCAST_OPTIONS,
    assert_tables_equal,
    measure_shuffles,
    collect_sorted_rows,
)


def build_shingles(text, length):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + length]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and y
    }
    return {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def compute_expected_components(rows, settings):
    shingle_sets = [
        (doc_id, build_shingles(text, settings.shingle_words)) for doc_id, text in rows
    ]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in find_similar_pairs(shingle_sets, settings.threshold):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            "uvw", k=rng.randint(0, 1)
        )
    return " ".join(words)


def generate_near_duplicates(seed, num_groups, group_size):
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(12, 70)) for _ in range(num_groups)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 3))
        for text in originals
        for _ in range(group_size)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_components_match_brute_force(spark):
    long_text = generate_text(random.Random(6), 40_000)
    chain_words = [f"s{i}" for i in range(40)]
    chain = [" ".join(chain_words[start : start + 13]) for start in range(6)]
    boundary_cases = [
        "a b c d e f g h",
        "A b  c d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
        "É x",
        "é x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_cases,
        long_text,
        long_text[20_000:],
    ]
    rows = generate_near_duplicates(6, 8, 12) + [
        (-i, text) for i, text in enumerate(texts, 1)
    ]
    assert collect_sorted_rows(
        jaccard_components(create_df(spark, rows))
    ) == compute_expected_components(rows, SimilaritySettings())


def test_multi_pass_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PIVOT_GROWTH", 4)
    rng = random.Random(7)
    settings = SimilaritySettings(shingle_words=1, threshold=0.75, orders=1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(5, 9))))
        for doc_id in range(110)
    ]
    assert collect_sorted_rows(
        jaccard_components(create_df(spark, rows), settings)
    ) == compute_expected_components(rows, settings)


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_compare = jaccard._compare

    def compare_spy(*args):
        result = original_compare(*args)
        pair_counts.append(spark.read.parquet(*result.inputFiles()).count())
        return result

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    text = generate_text(random.Random(8), 80)
    rows = [(doc_id, f"{text} v{doc_id % 1500}") for doc_id in range(3000)]
    assert collect_sorted_rows(
        jaccard_components(create_df(spark, rows)).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert sum(pair_counts) < 2 * 1500


def test_links_are_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(generate_near_duplicates(9, 6, 8))
    settings = SimilaritySettings(shingle_words=3, threshold=0.7, orders=4)
    min_id_by_shingles = {
        build_shingles(text, 3): doc_id for doc_id, text in reversed(rows)
    }
    expected = find_similar_pairs(
        sorted((doc_id, shingles) for shingles, doc_id in min_id_by_shingles.items()),
        0.7,
    )
    members, links = jaccard_links(create_df(spark, rows), settings)
    assert collect_sorted_rows(members) == [
        (doc_id, min_id_by_shingles[build_shingles(text, 3)]) for doc_id, text in rows
    ]
    assert collect_sorted_rows(links) == [
        (*pair, pytest.approx(float(value))) for pair, value in sorted(expected.items())
    ]


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "A b"),
        (6, "a\nb"),
        (5, "c"),
        (None, "d"),
        (None, "D"),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "copy", "size")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (doc_id, text and text.lower())
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ] == [
        (None, "d"),
        (5, "a b"),
        (5, "c"),
        (7, None),
        (8, ""),
    ]


def test_only_candidate_texts_are_shuffled(spark, tmp_path):
    rng = random.Random(13)
    texts = [generate_incompressible_text(rng) for _ in range(600)]
    duplicates = [f"{text} more" for text in texts[:10]] + texts[:1] * 300
    create_df(spark, list(enumerate(texts + duplicates))).write.parquet(
        str(tmp_path / "docs")
    )

    with override_session_options(spark, NO_BROADCAST_OPTIONS), measure_shuffles(
        spark
    ) as shuffle_metrics:
        deduplicated_rows = collect_sorted_rows(
            drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
        )
    assert deduplicated_rows == list(enumerate(texts))
    assert 0 < shuffle_metrics.size_bytes < 0.1 * sum(map(len, texts))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    groups = jaccard.near_duplicate_groups(spark, sample)
    assert_tables_equal(groups.toArrow(), run_sql(sql.NEAR_DUPLICATE_GROUPS, sample))
