"""Document quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit is linear. Each
partition accumulates its own normal equations, and only their fixed-size sum is collected. Isotonic regression
on leave-one-out scores then calibrates the ridge score to a probability. All labelled rows are used for training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    stddev_pop,
)

from launchlens.llm.arrays import (
    span_coverage_mask,
    list_array,
    segment_sums,
    run_offsets,
)
from launchlens.llm.repetition import (
    REPEAT_WINDOW,
    count_duplicate_lines,
    find_repeated_windows,
)
from launchlens.llm.texts import MAX_SLICE_ROWS, TextBatch, iter_text_slices
from launchlens.operators.key_filters import BloomFilter
from launchlens.sources.workspace import ScratchFolder

# Minimum score for a document to be classified as good.
MIN_QUALITY = 0.7
# Each class contributes one statistic: the fraction of a text's characters that belong to it.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>{}[]^~=_\\",
}
STATISTICS = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "top_word",
    "repeated_words",
    "repeated_lines",
)
# Floor on the standard deviation used for scaling, so a statistic that barely varies in training cannot dominate the kernel.
MIN_STDDEV = 0.05
# Bin width for calibration. Ridge scores are first clipped to a range much wider than that of the labels.
CALIBRATION_STEP = 0.005
CALIBRATION_RANGE = (-1.0, 2.0)


def document_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. All values are 0 for a text with no words."""
    texts = TextBatch(column)
    word_counts = np.maximum(texts.word_counts, 1)
    char_counts = segment_sums(texts.word_chars, texts.word_offsets)
    class_lookup = bytearray(256)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1):
        for byte in chars.encode():
            class_lookup[byte] = class_id
    byte_classes = np.frombuffer(texts.data.tobytes().translate(class_lookup), np.uint8)
    class_ratios = [
        texts.count_bytes(byte_classes == i + 1) / np.maximum(char_counts, 1)
        for i in range(len(CHARACTER_CLASSES))
    ]

    # Put the text index in the high bits so that a single sort groups equal words within each text.
    text_bits = (MAX_SLICE_ROWS - 1).bit_length()
    keys = (
        texts.text_of_word.view(np.uint64) << (64 - text_bits)
        | texts.word_hashes >> text_bits
    )
    group_offsets = run_offsets(np.sort(keys))
    text_idx = texts.text_of_word[group_offsets[:-1]]
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_idx, np.diff(group_offsets) - 1)

    _, _, duplicate_starts = next(find_repeated_windows(texts, [REPEAT_WINDOW]))
    line_counts, duplicate_lines, _ = count_duplicate_lines(texts)
    return np.column_stack(
        [
            *class_ratios,
            np.log1p(texts.word_counts),
            np.log1p(char_counts / word_counts),
            np.log1p(texts.word_counts / np.maximum(line_counts, 1)),
            np.bincount(text_idx, minlength=len(texts)) / word_counts,
            top_word_repeats / word_counts,
            segment_sums(
                span_coverage_mask(
                    duplicate_starts,
                    duplicate_starts + REPEAT_WINDOW,
                    len(texts.starts),
                ),
                texts.word_offsets,
            )
            / word_counts,
            duplicate_lines / np.maximum(line_counts, 1),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        center: np.ndarray,
        stddev: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample ``num_features`` features, as one cosine and sine pair per random frequency."""
        frequencies = np.random.default_rng(seed).standard_normal(
            (len(center), num_features // 2)
        )
        return cls(
            center, frequencies / (bandwidth * np.maximum(stddev, MIN_STDDEV)[:, None])
        )

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of features."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is good. Null text is scored as an empty string."""

        @arrow_udf("double")
        def predict_probability(column: pa.Array) -> pa.Array:
            statistics = np.vstack(
                [document_statistics(column[rows]) for rows in iter_text_slices(column)]
            )
            ridge_scores = self.base_rate + self.features(statistics) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(text.cast("string"))


def fit_isotonic_curve(
    scores: np.ndarray, label_sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ascending scores by pooling adjacent violators. Returns the knots and their values."""
    blocks: list[tuple[float, float, float, float]] = []
    for score, label_sum, count in zip(scores, label_sums, counts):
        min_score = score
        while blocks and blocks[-1][2] * count >= label_sum * blocks[-1][3]:
            min_score, _, prev_label_sum, prev_count = blocks.pop()
            label_sum, count = label_sum + prev_label_sum, count + prev_count
        blocks.append((min_score, score, label_sum, count))
    curve = {
        knot: label_sum / count
        for min_score, max_score, label_sum, count in blocks
        for knot in (min_score, max_score)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["good"].to_numpy()


def _compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` for the features ``X`` and centred labels ``y``."""
    num_features = len(features)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            total += design.T @ np.column_stack([design, labels - base_rate])
        terms = list_array(
            total.ravel(), np.arange(num_features + 1) * (num_features + 1)
        )
        yield pa.record_batch({"equation": np.arange(num_features), "terms": terms})

    partial_sums_df = train_df.mapInArrow(
        sum_partition, "equation long, terms array<double>"
    )
    totals = dict(
        partial_sums_df.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector(col("terms"))))
        .collect()
    )
    return np.array([totals[equation].toArray() for equation in range(num_features)])


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert a Gram matrix with the ridge penalty added to its diagonal, using eigendecomposition.

    ``np.linalg.inv`` is avoided because, with multithreaded OpenBLAS, it can hang indefinitely in a process that
    has forked, as the PySpark driver does to start the JVM.
    """
    return np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)


def leave_one_out_scores(
    design: np.ndarray,
    good: np.ndarray,
    base_rate: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute each example's leave-one-out prediction from its leverage, without refitting."""
    leverage = ((design @ gram_inverse) * design).sum(axis=1)
    return good - (good - base_rate - design @ weights) / (1 - leverage)


def _fit_calibration(
    train_df: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the ``leave_one_out_scores`` of the training examples."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            scores = leave_one_out_scores(
                design, labels, base_rate, weights, gram_inverse
            )
            bins = np.rint(
                np.clip(scores, *CALIBRATION_RANGE) / CALIBRATION_STEP
            ).astype(np.int64)
            yield pa.record_batch({"step": bins, "good": labels})

    binned_df = train_df.mapInArrow(bin_scores, "step long, good double")
    bins, label_sums, counts = np.array(
        sorted(binned_df.groupBy("step").agg(F.sum("good"), F.count("*")).collect())
    ).T
    return fit_isotonic_curve(bins * CALIBRATION_STEP, label_sums, counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 in ``labels``.

    Other labels and null ids are ignored. Documents are not deduplicated, and multiple labels for one id are
    averaged. If all labels are equal, every text gets that label as its score; with no labels, every text scores 1.

    Args:
        features: Number of random Fourier features.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.
        ridge: L2 penalty on the weights.
    """

    @arrow_udf("array<double>")
    def compute_statistics(text: pa.Array) -> pa.Array:
        statistics = np.vstack(
            [document_statistics(text[rows]) for rows in iter_text_slices(text)]
        )
        return list_array(
            statistics.ravel(), np.arange(len(text) + 1) * len(STATISTICS)
        )

    valid_labels_df = labels.filter(col("quality").isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("quality").alias("good"))
    # Filter out unlabelled documents at the scan, and reduce the rest to statistics so the join does not shuffle text.
    labelled_df = BloomFilter(valid_labels_df, ["doc_id"]).passing(
        docs.select("doc_id", "text")
    )
    statistics_df = labelled_df.select(
        "doc_id", compute_statistics(col("text").cast("string")).alias("statistics")
    )
    with ScratchFolder(docs.sparkSession, "quality") as scratch:
        train_df = scratch.save(
            statistics_df.join(mean_labels_df, "doc_id").select("statistics", "good")
        )
        columns = [col("statistics")[index] for index in range(len(STATISTICS))]
        moments = [
            array(*(coalesce(agg_fn(c), lit(0.0)) for c in columns))
            for agg_fn in (avg, stddev_pop)
        ]
        base_rate, mean, stddev = train_df.agg(avg("good"), *moments).first()
        feature_map = FourierFeatures.draw(
            np.array(mean), np.array(stddev), features, bandwidth, seed
        )
        if base_rate is None:
            return QualityModel(
                feature_map, np.zeros(len(feature_map)), 1.0, np.ones(1), np.ones(1)
            )
        equations = _compute_normal_equations(train_df, feature_map, base_rate)
        gram_inverse = ridge_inverse(equations[:, :-1], ridge)
        weights = gram_inverse @ equations[:, -1]
        return QualityModel(
            feature_map,
            weights,
            base_rate,
            *_fit_calibration(train_df, feature_map, base_rate, weights, gram_inverse),
        )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document in a folder is good. A fixed 25% is ``held_out`` from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")

    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_quality_model(docs, labels.filter(~is_held_out))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
