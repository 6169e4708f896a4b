"""Tests for repetition metrics and rules against a pure-Python reference."""

import random
from collections import Counter

import pytest

from launchlens.llm.repetition import apply_repetition_rules, repetition_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def compute_expected_stats(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in Counter(lines).items()
    )

    def get_ngrams(n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def compute_dup_ngram_share(n):
        first_starts = {}
        dup_starts = [
            start
            for start, ngram in enumerate(get_ngrams(n))
            if first_starts.setdefault(ngram, start) != start
        ]
        return sum(
            len(words[pos])
            for pos in {start + offset for start in dup_starts for offset in range(n)}
        ) / max(word_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(get_ngrams(3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
        "dup_line_share": dup_line_chars / max(word_chars, 1),
        **{f"dup_{n}gram_share": compute_dup_ngram_share(n) for n in (5, 7, 10)},
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "é#\n",
        "a\t",
        "\n",
        "longer-than-eight ",
        "longer-than-eighty\r\n",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 7)], k=rng.randint(1, 150)))
        for _ in range(200)
    ]
    long_text = generate_text(rng, 170_000)
    texts += [*EDGE_CASE_TEXTS, texts[0], f"{long_text}\n{long_text[:3000]}"]
    for row in (
        apply_repetition_rules(create_df(spark, list(enumerate(texts))))
        .drop("text")
        .collect()
    ):
        expected = compute_expected_stats(texts[row.doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-12
        )


def test_each_rule_rejects_violating_text(spark):
    def make_distinct_words(start, stop):
        return " ".join(f"w{i:03}" for i in range(start, stop))

    half_repeated = " ".join(
        f"w{n} x{n} y{n} a{n} b{n} c{n} w{n} x{n} y{n} d{n} e{n} f{n}" for n in range(5)
    )
    repeated_line = "\n".join([make_distinct_words(0, 60), *["z" * 100] * 3])
    texts = [
        make_distinct_words(0, 50),
        make_distinct_words(0, 49),
        half_repeated,
        half_repeated.removesuffix(" f4"),
        repeated_line,
    ]
    result_df = apply_repetition_rules(create_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, False),
    ]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "a b")] * 2), "N_WORDS", "kept"
    )
    assert (
        collect_sorted_rows(
            apply_repetition_rules(docs_df), "doc_id", "n_words", "kept", "row"
        )
        == [(None, 2, False, "mine")] * 2
    )
    assert apply_repetition_rules(create_df(spark, [])).collect() == []


def test_keeps_high_quality_documents_in_single_scan(spark, sample):
    result_df = repetition_rules(spark, sample)
    labelled_rows = result_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).collect()
    kept_flags = [
        row.kept for row in labelled_rows if row.quality == 1 and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.98 * len(kept_flags) > 0
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("measure(") == 1
