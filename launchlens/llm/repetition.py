"""Repetition-based quality rules: the fraction of a text covered by duplicate n-grams and lines.

Each text is measured independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from launchlens.llm.arrays import (
    span_coverage_mask,
    segment_sums,
    mix64,
    counts_to_offsets,
    find_duplicate_keys,
    struct_array,
)
from launchlens.llm.texts import TextBatch, iter_text_slices

# Characters that indicate leftover markup or decoration.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy.

    Attributes:
        least_words: Minimum word count.
        most_repeat_percent: Maximum percentage of words in three-word windows that occur more than once.
        most_line_share: Maximum fraction of characters in lines that duplicate an earlier line.
        most_ngram_shares: Maximum fraction of characters in n-grams that duplicate an earlier one, keyed by n.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    most_line_share: float = 0.3
    most_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.35, 7: 0.3, 10: 0.25}
    )


def find_repeated_windows(
    texts: TextBatch, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the starts of windows repeated within a text, with and without first occurrences.

    A window can repeat only if its prefix does, so each length hashes only the repeats from the previous length.
    """
    starts = np.arange(len(texts.starts))
    for length in sorted(lengths):
        starts = starts[texts.words_left[starts] >= length]
        repeated_idx, first_idx = find_duplicate_keys(
            texts.window_hashes(starts, length)
            + texts.text_of_word[starts].view(np.uint64)
        )
        yield length, starts[repeated_idx], starts[
            repeated_idx[repeated_idx != first_idx]
        ]
        starts = np.sort(starts[repeated_idx])


def count_duplicate_lines(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines, duplicates of earlier lines, and word characters in those duplicates."""
    ends = np.flatnonzero(texts.data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    char_counts = np.diff(
        counts_to_offsets(texts.word_chars)[np.searchsorted(texts.starts, ends)],
        prepend=0,
    )
    starts = starts[char_counts > 0]
    ends = ends[char_counts > 0]
    char_counts = char_counts[char_counts > 0]
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    repeated_idx, first_idx = find_duplicate_keys(
        texts.byte_hashes(starts, ends) + mix64(text_idx)
    )
    duplicate_idx = repeated_idx[repeated_idx != first_idx]
    return (
        np.bincount(text_idx, minlength=len(texts)),
        np.bincount(text_idx[duplicate_idx], minlength=len(texts)),
        np.bincount(
            text_idx[duplicate_idx], char_counts[duplicate_idx], minlength=len(texts)
        ),
    )


def _compute_repetition_metrics(texts: TextBatch, lengths: list[int]) -> pa.StructArray:
    word_chars = segment_sums(texts.word_chars, texts.word_offsets)
    _, duplicate_lines, duplicate_line_chars = count_duplicate_lines(texts)
    ratios = {"dup_line_share": duplicate_line_chars / np.maximum(word_chars, 1)}
    windows = {
        length: starts
        for length, *starts in find_repeated_windows(texts, {REPEAT_WINDOW, *lengths})
    }
    for length in lengths:
        _, duplicate_starts = windows[length]
        duplicate_chars = segment_sums(
            span_coverage_mask(
                duplicate_starts, duplicate_starts + length, len(texts.starts)
            )
            * texts.word_chars,
            texts.word_offsets,
        )
        ratios[f"dup_{length}gram_share"] = duplicate_chars / np.maximum(word_chars, 1)
    repeated_starts, _ = windows[REPEAT_WINDOW]
    return struct_array(
        n_words=texts.word_counts,
        word_chars=word_chars,
        n_symbols=texts.count_bytes(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=duplicate_lines,
        n_repeat_words=segment_sums(
            span_coverage_mask(
                repeated_starts, repeated_starts + REPEAT_WINDOW, len(texts.starts)
            ),
            texts.word_offsets,
        ),
        **ratios,
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over the full ``text`` of each row and flag whether it passes the rules.

    Rows are evaluated independently, so duplicate rows get identical results. A null or empty text has no words: its
    metrics are 0 and it fails the minimum word count. A metric exactly at its threshold passes.

    Adds:
        n_words, word_chars, n_symbols: Counts of words, code points in those words, and ``SYMBOLS`` characters.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words in repeated three-word windows, including the first occurrence.
        dup_line_share, dup_<n>gram_share: Fraction of ``word_chars`` in lines or n-grams seen earlier in the text.
        base_failed: Whether the text is too short or has too many ``n_repeat_words``.
        kept: Whether the text passes those two rules and all line and n-gram thresholds.
    """
    lengths = sorted(rules.most_ngram_shares)
    thresholds = {"dup_line_share": rules.most_line_share}
    thresholds |= {
        f"dup_{length}gram_share": rules.most_ngram_shares[length] for length in lengths
    }
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} long" for name in count_cols),
                *(f"{name} double" for name in thresholds),
            ]
        )
    )
    def compute_metrics(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_repetition_metrics(TextBatch(text[rows]), lengths)
                for rows in iter_text_slices(text)
            ]
        )

    metrics = compute_metrics(col("text").cast("string"))
    metrics_df = docs.withColumns(
        {name: metrics[name] for name in [*count_cols, *thresholds]}
    )

    word_count = col("n_words")
    base_failed = (word_count < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * word_count
    )
    passes_rules = ~base_failed
    for name, threshold in thresholds.items():
        passes_rules &= col(name) <= threshold
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repetition metrics and ``kept`` flag for every document in a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return apply_repetition_rules(docs).drop("text")
