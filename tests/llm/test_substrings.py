"""Tests for substring deduplication against a brute-force n-gram lookup."""

import random

import pytest

from launchlens.llm import sql, substrings
from launchlens.llm.substrings import compact, remove_repeated_spans, substring_dedup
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
    get_physical_plan,
    collect_sorted_rows,
)


def compute_expected_kept_words(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    kept_words = {}
    for doc_id, text in rows:
        dup_starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in dup_starts for offset in range(window)
        }
        kept_words[doc_id, text] = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
    return kept_words


def assert_matches_reference(spark, rows, window, **options):
    expected = compute_expected_kept_words(rows, window)
    deduplicated_rows = remove_repeated_spans(
        with_conflicting_columns(create_df(spark, rows), "n_words"), window, **options
    ).collect()
    assert len(deduplicated_rows) == len(rows)
    for row in deduplicated_rows:
        words = expected[row.doc_id, row.text]
        assert (split_words(row.kept_text), row.n_words - row.n_removed, row.row) == (
            words,
            len(words),
            "mine",
        )
        assert row.n_removed == sum(span.n_words for span in row.removed_spans)
        assert row.n_removed or row.kept_text == row.text


@pytest.mark.parametrize("hash_bits", [64, 15, 4])
def test_highly_branched_graph_matches_reference_despite_hash_collisions(
    spark, hash_bits
):
    rng = random.Random(hash_bits)
    fragments = ["a ", "b ", "c\n", "A ", "é\t", "a  "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(120)),
    ]
    assert_matches_reference(
        spark,
        list(zip(rng.sample(range(-50, 500), len(texts)), texts)),
        5,
        hash_bits=hash_bits,
    )


def test_handles_common_passages_cycles_and_long_texts(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 170_000)
    rows = [
        (10 + i, f"{generate_text(rng, 5)}\n{passage} {generate_text(rng, 20)}")
        for i in range(700)
    ]
    rows += [
        (2**62, long_text),
        (-(2**62), long_text[-400:]),
        (2**62 + 1, long_text[-900:]),
    ]
    rows += [(1, "la " * 40), (2, "la " * 3000), (3, " ".join(passage.split()[:12]))]
    assert_matches_reference(spark, rows, 13)


def test_repeated_cycle_yields_one_segment_per_duplicate_document(spark, monkeypatch):
    segment_counts = []
    monkeypatch.setattr(
        substrings,
        "compact",
        lambda df: segment_counts.append(df.count()) or compact(df),
    )
    assert_matches_reference(
        spark,
        [(doc_id, f"w{doc_id} {'of the ' * 500}z{doc_id}") for doc_id in range(20)],
        13,
    )
    assert segment_counts == [19]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "p q r s t u"),
        (2, "x a b c"),
        (2, "x a b c"),
    ]
    assert_matches_reference(
        spark,
        [
            *rows,
            (2, "r s t u"),
            (2, "k"),
            (0, None),
            (None, "k l m"),
            (3, "k l m x a b"),
        ],
        3,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_df(
        spark, [(1, "a b c"), (2, " x\ty\n\na b\nc  z \n a b c\n"), (3, " a b c ")]
    )
    assert collect_sorted_rows(
        remove_repeated_spans(docs_df, 3), "doc_id", "kept_text", "removed_spans"
    ) == [
        (1, "a b c", []),
        (2, " x\ty\n\nz", [(2, 3), (6, 3)]),
        (3, "", [(0, 3)]),
    ]


def test_unitigs_end_at_branch_points(spark):
    spans_by_doc = {7: [(0, 3), (3, 7)], 8: [(4, 1), (5, 1)], 9: [(20, 5)]}
    segments = [
        (doc_id, 100 + pos, 1, pos, length)
        for doc_id, spans in spans_by_doc.items()
        for pos, length in spans
    ]
    schema = (
        "doc_id long, position int, source_id long, source_position int, length int"
    )
    unitigs_df = compact(create_df(spark, segments, schema))
    assert collect_sorted_rows(unitigs_df) == [
        (1, 0, 4),
        (1, 4, 2),
        (1, 6, 4),
        (1, 20, 5),
    ]


def test_windows_and_edges_are_each_shuffled_once(spark):
    segments_df = substrings._find_duplicate_segments(
        create_df(spark, [(1, "a b c")]), text_bytes=5, window=2, hash_bits=64
    )
    assert get_physical_plan(segments_df).count(") Exchange") == 2


@pytest.mark.parametrize("hash_bits", [64, 20], ids=["no collision", "collisions"])
def test_only_candidate_duplicate_texts_are_shuffled(
    spark, tmp_path, monkeypatch, hash_bits
):
    fallback_calls = []
    original_fallback = substrings._settle_by_words
    monkeypatch.setattr(
        substrings,
        "_settle_by_words",
        lambda *args: fallback_calls.append(True) or original_fallback(*args),
    )
    rng = random.Random(12)
    texts = [generate_incompressible_text(rng, 14) for _ in range(2000)]
    create_df(spark, list(enumerate(texts + texts[:20]))).write.parquet(
        str(tmp_path / "docs")
    )

    with override_session_options(spark, NO_BROADCAST_OPTIONS), measure_shuffles(
        spark
    ) as shuffle_metrics:
        deduplicated_df = remove_repeated_spans(
            spark.read.parquet(str(tmp_path / "docs")), 13, hash_bits
        )
        removed_counts = collect_sorted_rows(deduplicated_df, "doc_id", "n_removed")
    assert removed_counts == [(doc_id, 14 * (doc_id >= 2000)) for doc_id in range(2020)]
    assert bool(fallback_calls) == (hash_bits < 64)
    assert 0 < shuffle_metrics.size_bytes < 0.1 * sum(map(len, texts))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample(spark, sample):
    assert_tables_equal(
        substring_dedup(spark, sample).toArrow(),
        run_sql(sql.WORDS_LEFT_AFTER_REPEATS, sample),
    )
