"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or language, with ties broken by code point order. An n-gram is
one to three consecutive characters of a lowercased run of letters, padded with a space at each end. A text is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, desc, row_number

from launchlens.llm.arrays import (
    counts_to_parent_indices,
    counts_to_positions,
    run_offsets,
    struct_array,
)
from launchlens.llm.texts import iter_text_slices, to_python_strings
from launchlens.session import override_session_options

UNDETERMINED = "und"
# Profiles are sent to every task. More distinct labels than this is treated as an input error.
MAX_LANGUAGES = 2000
# A text has four n-grams per letter, and sorting them is fastest when they fit in the CPU cache.
PROFILE_SLICE_BYTES = 1 << 18

# Every letter's code point fits in 18 bits, which leaves ten bits of a 64-bit key for the text or language index.
_CHAR_BITS = 18
_GRAM_BITS = 3 * _CHAR_BITS
_MAX_GROUPS = 1 << (64 - _GRAM_BITS)
_SHIFTS = (2 * _CHAR_BITS, _CHAR_BITS, 0)
_SPACE_CODE_POINT = ord(" ")


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _SHIFTS))


def _decode_ngram(ngram_id: int) -> str:
    return "".join(
        chr((ngram_id >> shift) % (1 << _CHAR_BITS)) for shift in _SHIFTS
    ).rstrip("\0")


def _count_ngrams(
    texts: list[str], groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Returns (group, n-gram id, count) arrays, sorted by group and n-gram id."""
    code_points = np.frombuffer(
        f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    lowercase_lookup[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
        for char in map(chr, alphabet)
    ]
    chars = lowercase_lookup[code_points]

    letter_indices = np.flatnonzero(chars != _SPACE_CODE_POINT)
    letter_counts = np.diff(
        np.searchsorted(
            letter_indices, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
    )
    group_bits = np.repeat(groups.astype(np.uint64) << _GRAM_BITS, letter_counts)
    prev_chars = chars[letter_indices - 1]
    letters = chars[letter_indices]
    next_chars = chars[letter_indices + 1]
    unigrams = group_bits | letters << _SHIFTS[0]
    bigrams = group_bits | prev_chars << _SHIFTS[0] | letters << _SHIFTS[1]
    keys = np.concatenate(
        [
            unigrams,
            unigrams[next_chars == _SPACE_CODE_POINT] | _SPACE_CODE_POINT << _SHIFTS[1],
            bigrams,
            bigrams | next_chars,
        ]
    )
    keys.sort()
    offsets = run_offsets(keys)
    distinct_keys = keys[offsets[:-1]]
    return (
        (distinct_keys >> _GRAM_BITS).view(np.int64),
        (distinct_keys & (1 << _GRAM_BITS) - 1).view(np.int64),
        np.diff(offsets),
    )


def _build_text_profiles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, n-gram id, rank) arrays for the ``size`` most frequent n-grams of each text."""
    text_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    max_count = counts.max(initial=0)
    n_entries = max(len(ngrams), 1)
    sort_keys = np.sort(
        (text_indices * (max_count + 1) + max_count - counts) * n_entries
        + np.arange(len(ngrams))
    )
    ranks = counts_to_positions(np.bincount(text_indices))
    return (
        text_indices[ranks < size],
        ngrams[sort_keys[ranks < size] % n_entries],
        ranks[ranks < size],
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's top n-grams in rank order. ``size`` is the profile length limit and the missing n-gram penalty."""

    grams: dict[str, list[str]]
    size: int


def fit_language_profiles(docs: DataFrame, size: int = 2000) -> LanguageProfiles:
    """Fit profiles on the full ``text`` of every row with a non-null ``lang``. Duplicate rows are counted each time."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], most_rows=_MAX_GROUPS):
                labels = batch["lang"][row_slice].dictionary_encode()
                groups, ngrams, counts = _count_ngrams(
                    to_python_strings(batch["text"][row_slice]),
                    labels.indices.to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "lang": labels.dictionary.take(groups),
                        "gram": ngrams,
                        "times": counts,
                    }
                )

    labelled_df = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna(subset="lang")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Spark keeps only each task's top n-grams before shuffling by language, so a large language is not a hot key.
    top_ngrams_df = (
        labelled_df.mapInArrow(
            count_partition_ngrams, "lang string, gram long, times long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang").orderBy(desc("times"), "gram")
            ),
        )
        .filter(col("rank") <= size)
    )
    with override_session_options(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(size)}
    ):
        ranked_rows = sorted(top_ngrams_df.select("lang", "rank", "gram").collect())
    ngrams_by_language: dict[str, list[str]] = {}
    for language, _, ngram_id in ranked_rows:
        ngrams_by_language.setdefault(language, []).append(_decode_ngram(ngram_id))
    return LanguageProfiles(ngrams_by_language, size)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add the predicted language of each full ``text`` as ``lang_pred``, with a ``score`` from 0 to 1.

    The score is one minus the out-of-place distance divided by its maximum. Ties between languages are broken by
    code point order. A text that is null or has no letters gets ``und`` with a score of 0, as does every text
    if ``profiles`` is empty. Rows are classified independently, in a single scan.
    """
    languages = sorted(profiles.grams)
    penalty = profiles.size
    labels = pa.array([*languages, UNDETERMINED])
    entries = sorted(
        (_encode_ngram(ngram), index, rank)
        for index, language in enumerate(languages)
        for rank, ngram in enumerate(profiles.grams[language])
    )
    profile_ngrams, profile_languages, profile_ranks = (
        np.array(entries, np.int64).reshape(-1, 3).T.copy()
    )

    def classify_texts(column: pa.Array) -> pa.StructArray:
        text_indices, ngrams, ranks = _build_text_profiles(
            to_python_strings(column), min(text_profile_size, penalty)
        )
        match_starts = np.searchsorted(profile_ngrams, ngrams)
        match_counts = np.searchsorted(profile_ngrams, ngrams, "right") - match_starts
        ngram_indices = counts_to_parent_indices(match_counts)
        profile_indices = match_starts[ngram_indices] + counts_to_positions(
            match_counts
        )
        # Only n-grams in a language's profile are scored: each contributes the penalty minus its rank difference.
        match_scores = penalty - np.abs(
            ranks[ngram_indices] - profile_ranks[profile_indices]
        )
        scores = np.bincount(
            text_indices[ngram_indices] * len(labels)
            + profile_languages[profile_indices],
            match_scores,
            len(column) * len(labels),
        )
        scores = scores.reshape(len(column), len(labels))
        profile_sizes = np.bincount(text_indices, minlength=len(column))
        return struct_array(
            lang_pred=labels.take(
                np.where(profile_sizes > 0, scores.argmax(axis=1), len(languages))
            ),
            score=scores.max(axis=1) / (penalty * np.maximum(profile_sizes, 1)),
        )

    @arrow_udf("lang_pred string, score double")
    def predict_udf(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classify_texts(text[row_slice])
                for row_slice in iter_text_slices(
                    text, PROFILE_SLICE_BYTES, _MAX_GROUPS
                )
            ]
        )

    prediction = predict_udf(col("text").cast("string"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document in a folder. A fixed 25% is ``held_out`` from training for evaluation."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    profiles = fit_language_profiles(docs.filter(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
