"""Tests for the quality classifier, including evaluation on held-out rows."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from launchlens.llm import quality
from launchlens.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    quality_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def collect_scores(model, docs_df):
    return [score for (score,) in docs_df.select(model.score(col("text"))).collect()]


def fit_ridge(design, targets, ridge=0.1):
    augmented_design = np.vstack([design, np.sqrt(ridge) * np.eye(design.shape[1])])
    return np.linalg.lstsq(
        augmented_design, np.append(targets, np.zeros(design.shape[1]))
    )[0]


def test_model_matches_dense_ridge_fit_with_leave_one_out_calibration(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(5, 120)) for _ in range(80)]
    labels = np.array([rng.random() < len(text) / 900 for text in texts], float)
    labels_df = create_df(
        spark, list(enumerate(labels.astype(int).tolist())), LABELS_SCHEMA
    )
    model = fit_quality_model(
        create_df(spark, list(enumerate(texts))).repartition(5), labels_df, features=32
    )

    statistics = quality.document_statistics(pa.array(texts))
    features = FourierFeatures.draw(
        statistics.mean(axis=0), statistics.std(axis=0), 32, bandwidth=6.0, seed=0
    )
    design = features(statistics)
    centred_labels = labels - labels.mean()
    assert model.weights == pytest.approx(fit_ridge(design, centred_labels), abs=1e-8)

    loo_weights = [
        fit_ridge(np.delete(design, row, axis=0), np.delete(centred_labels, row))
        for row in range(80)
    ]
    loo_scores = labels.mean() + (design * loo_weights).sum(axis=1)
    inverse = quality.ridge_inverse(design.T @ design, 0.1)
    assert quality.leave_one_out_scores(
        design, labels, labels.mean(), model.weights, inverse
    ) == pytest.approx(loo_scores)
    bins, bin_indices, counts = np.unique(
        np.rint(loo_scores / quality.CALIBRATION_STEP), False, True, True
    )
    knots, values = fit_isotonic_curve(
        bins * quality.CALIBRATION_STEP, np.bincount(bin_indices, labels), counts
    )
    assert (model.knots.tolist(), model.probabilities.tolist()) == (
        pytest.approx(knots),
        pytest.approx(values),
    )


def test_fit_computes_statistics_only_for_labelled_documents(spark, monkeypatch):
    processed_count = spark.sparkContext.accumulator(0)
    original_statistics = quality.document_statistics
    monkeypatch.setattr(
        quality,
        "document_statistics",
        lambda texts: processed_count.add(len(texts)) or original_statistics(texts),
    )
    docs_df = create_df(spark, [(doc_id, f"text {doc_id}") for doc_id in range(5000)])
    fit_quality_model(
        docs_df,
        create_df(spark, [(doc_id, doc_id % 2) for doc_id in range(50)], LABELS_SCHEMA),
    )
    assert 50 <= processed_count.value < 70


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    before, after = (
        dict(collect_sorted_rows(quality_scores(spark, folder), "doc_id", "score"))
        for folder in (sample, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 5))
    features = FourierFeatures.draw(
        np.zeros(5), np.ones(5), 8000, bandwidth=2.0, seed=1
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_calibration_pools_adjacent_violators():
    knots, values = fit_isotonic_curve(
        np.arange(5.0), np.array([0, 3, 1, 2, 4]), np.full(5, 4)
    )
    assert (knots.tolist(), values.tolist()) == ([0, 1, 3, 4], [0, 0.5, 0.5, 1])


def test_ridge_inverse_works_after_fork(pytestconfig):
    script = """
import subprocess, sys
import numpy as np
from launchlens.llm.quality import ridge_inverse
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
assert np.allclose(ridge_inverse(np.ones((256, 256)), 1.0), np.eye(256) - 1 / 257)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=60,
    )


def test_learns_nonlinear_boundary_with_calibrated_scores(spark):
    rng = random.Random(2)
    lengths = [rng.choice([8, 40, 200]) for _ in range(1500)]
    docs_df = create_df(
        spark,
        [(doc_id, generate_text(rng, length)) for doc_id, length in enumerate(lengths)]
        + [(None, None)],
    )
    labels = [
        (doc_id, int(rng.random() < (0.8 if length == 40 else 0.1)))
        for doc_id, length in enumerate(lengths)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), labels[3]]
    model = fit_quality_model(
        with_conflicting_columns(docs_df, "quality", "good"),
        create_df(spark, labels[:1200] + edge_case_labels, LABELS_SCHEMA),
    )

    scores, lengths = np.array(collect_scores(model, docs_df)[1200:1500]), np.array(
        lengths[1200:]
    )
    assert [
        scores[lengths == length].mean() for length in (8, 40, 200)
    ] == pytest.approx([0.1, 0.8, 0.1], abs=0.06)
    edge_case_scores = collect_scores(
        model,
        create_df(spark, [(0, text) for text in [*EDGE_CASE_TEXTS, "long " * 300_000]]),
    )
    assert all(0 <= score <= 1 for score in edge_case_scores) and edge_case_scores[
        0
    ] == pytest.approx(edge_case_scores[1])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 0)], 0.0)], ids=["no labels", "one label"]
)
def test_too_few_labels_give_constant_score(spark, labels, score):
    docs_df = create_df(spark, [(1, "a b"), (1, "a b"), (2, None)])
    model = fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert collect_scores(model, docs_df) == [score] * 3
    assert collect_scores(model, create_df(spark, [])) == []


def test_held_out_accuracy_on_sample(spark, sample):
    held_out_df = quality_scores(spark, sample).filter(col("held_out"))
    rows = held_out_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows) > 0
