"""Tests for the models: holdout accuracy, absence of data leakage, and recovery of synthetic effects."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from launchlens import models
from launchlens.analysis.sql import MONTH_END_TIERS
from launchlens.plans.sql import (
    BUYER_DAILY_SPEND,
    BUYER_TOTALS,
    CLASSIFIED_BUYERS,
    KPI_ROWS,
)
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from tests.warehouses import (
    day,
    make_debit_row,
    make_kpi_rows,
    read_table,
    make_snapshot_row,
    make_usage_row,
)

DAILY_AMOUNTS = f"""
SELECT *, min(dt) OVER sale AS launch, dt - min(dt) OVER sale AS n
FROM (SELECT family, product_id, country, dt, max(total_amount) AS amount
      FROM ({KPI_ROWS}) WHERE country IS NOT NULL GROUP BY ALL)
WINDOW sale AS (PARTITION BY family, product_id, country)"""


def read_tables_until(end_date, data_dir, *tables):
    return {
        table: [row for row in read_table(data_dir, table) if row["dt"] <= end_date]
        for table in tables
    }


def test_propensity_meets_auc_threshold_without_leakage(spark, sample, warehouse_of):
    scored_df = models.repeat_purchase_propensity(spark, sample)
    expected_sql = """
        SELECT user_id, max(dt) FILTER (dt BETWEEN DATE '2024-03-01' AND DATE '2024-05-29') AS last_spend_dt,
               bool_or(dt BETWEEN DATE '2024-05-30' AND DATE '2024-06-28') AS spent_again
        FROM spin_ledger WHERE direction = 0 AND user_id IS NOT NULL GROUP BY ALL HAVING last_spend_dt IS NOT NULL"""
    assert_matches_sql(scored_df.drop("score"), expected_sql, sample)
    users = scored_df.toPandas().set_index("user_id")
    margins = np.subtract.outer(
        users.score[users.spent_again].to_numpy(),
        users.score[~users.spent_again].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7

    truncated_dir = warehouse_of(
        **read_tables_until(date(2024, 5, 29), sample, "spin_ledger", "tier_snapshot")
    )
    scores = dict(
        models.repeat_purchase_propensity(spark, truncated_dir)
        .select("user_id", "score")
        .collect()
    )
    assert scores == pytest.approx(users.score.to_dict(), abs=2e-6)


def test_propensity_trains_on_old_history(spark, warehouse_of):
    # Two years ago, high spenders purchased again and low spenders churned. There is no more recent training data.
    as_of, history_start = 75, 75 - 24 * 30
    history = [
        make_debit_row(user_id, "gift", history_start, 5000.0 if user_id % 2 else 5.0)
        for user_id in range(100)
    ]
    history += [
        make_debit_row(user_id, "gift", history_start + 30 * period, 5000.0)
        for user_id in range(1, 100, 2)
        for period in range(1, 9)
    ]
    data_dir = warehouse_of(
        spin_ledger=[
            *history,
            make_debit_row(200, "gift", as_of, 5.0),
            make_debit_row(201, "gift", as_of, 5000.0),
        ]
    )
    (_, low_spender_score), (_, high_spender_score) = collect_sorted_rows(
        models.repeat_purchase_propensity(spark, data_dir), "user_id", "score"
    )
    assert low_spender_score < 0.3 and high_spender_score > 0.7


def test_payer_value_forecast_beats_prior_spend_baseline_without_leakage(
    spark, sample, warehouse_of
):
    forecast_df = models.payer_value_forecast(spark, sample)
    expected_sql = """
        SELECT user_id,
               coalesce(sum(abs(delta)) FILTER (dt BETWEEN DATE '2023-07-05' AND DATE '2023-12-31'), 0) AS prior_spend,
               coalesce(sum(abs(delta)) FILTER (dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-28'), 0) AS actual_spend
        FROM spin_ledger WHERE direction = 0 AND user_id IS NOT NULL
        GROUP BY user_id HAVING min(dt) <= DATE '2023-12-31'"""
    assert_matches_sql(forecast_df.drop("predicted_spend"), expected_sql, sample)
    payers = forecast_df.toPandas().set_index("user_id")

    def kl_divergence(predicted):
        actual = (payers.actual_spend / payers.actual_spend.sum())[
            payers.actual_spend > 0
        ]
        return (
            actual * np.log(actual / (predicted / predicted.sum())[actual.index])
        ).sum()

    assert (
        payers.predicted_spend.min() > 0
        and 0.25 < payers.predicted_spend.sum() / payers.prior_spend.sum() < 4
    )
    assert kl_divergence(payers.predicted_spend) < 0.9 * kl_divergence(
        payers.prior_spend + payers.prior_spend.mean() / 4
    )

    truncated_dir = warehouse_of(
        **read_tables_until(date(2023, 12, 31), sample, "spin_ledger", "tier_snapshot")
    )
    predictions = dict(
        models.payer_value_forecast(spark, truncated_dir)
        .select("user_id", "predicted_spend")
        .collect()
    )
    assert predictions == pytest.approx(payers.predicted_spend.to_dict(), abs=0.011)


def test_tier_predictions_beat_current_tier_baseline_without_leakage(
    spark, sample, warehouse_of
):
    predicted_df = models.next_month_tier(spark, sample)
    expected_sql = f"""
        SELECT user_id, max(tier) FILTER (dt = DATE '2024-04-30') AS current_tier,
               max(tier) FILTER (dt = DATE '2024-05-31') AS actual_tier
        FROM ({MONTH_END_TIERS}) WHERE country = 'JP' GROUP BY ALL HAVING current_tier IS NOT NULL"""
    assert_matches_sql(predicted_df.drop("predicted_tier"), expected_sql, sample)
    users = predicted_df.toPandas().set_index("user_id")
    mse = {
        column: ((users[column] - users.actual_tier) ** 2).mean()
        for column in ("predicted_tier", "current_tier")
    }
    assert (
        mse["predicted_tier"] < mse["current_tier"]
        and users.predicted_tier.between(0, 7).all()
    )

    truncated_dir = warehouse_of(
        **read_tables_until(date(2024, 4, 30), sample, "spin_ledger", "tier_snapshot")
    )
    predictions = dict(
        models.next_month_tier(spark, truncated_dir)
        .select("user_id", "predicted_tier")
        .collect()
    )
    assert predictions == pytest.approx(users.predicted_tier.to_dict(), abs=2e-6)


def test_models_predict_with_single_training_example_and_label(spark, warehouse_of):
    march_end, april_end = 16, 46
    data_dir = warehouse_of(
        spin_ledger=[make_debit_row(1, "gift", 30, None)],
        tier_snapshot=[
            make_snapshot_row(1, march_end, "Lv_1"),
            make_snapshot_row(1, april_end, "Lv_7"),
        ],
    )
    assert collect_sorted_rows(models.repeat_purchase_propensity(spark, data_dir)) == [
        (1, day(30), False, 0.0)
    ]
    assert collect_sorted_rows(models.next_month_tier(spark, data_dir)) == [
        (1, 7, None, 7.0)
    ]


def test_segments_have_low_variance_and_are_ordered_by_spend(spark, sample):
    segments_df = models.buyer_segments(spark, sample)
    expected_sql = f"""
        SELECT user_id, count(DISTINCT (family, product_id)) AS products, sum(spend) AS spend,
               CAST(DATE '2024-06-28' - max(dt) AS INTEGER) AS recency_days
        FROM ({BUYER_DAILY_SPEND}) GROUP BY user_id"""
    assert_matches_sql(segments_df.drop("segment"), expected_sql, sample)
    buyers = segments_df.toPandas()
    features = np.log1p(buyers[["products", "spend", "recency_days"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(buyers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.27 * (features**2).to_numpy().sum()
    mean_scaled_spend = features.spend.groupby(buyers.segment).mean()
    assert (
        list(mean_scaled_spend.index) == list(range(6))
        and mean_scaled_spend.is_monotonic_increasing
    )


@pytest.mark.parametrize(
    ("amounts", "segments"), [([5], [0]), ([5, 5], [0, 0]), ([5, 900, 5], [0, 1, 0])]
)
def test_fewer_distinct_buyers_than_segments(spark, warehouse_of, amounts, segments):
    usage = [
        make_usage_row(user_id, "Box", 0, amount)
        for user_id, amount in enumerate(amounts)
    ]
    buyers_df = models.buyer_segments(
        spark, warehouse_of(box_kpi=make_kpi_rows("Box", [0]), box_usage=usage)
    ).orderBy("user_id")
    assert [row.segment for row in buyers_df.collect()] == segments


def split_train_holdout(data_dir):
    """Return each user's ordered training products, and the held-out last product for users with at least three."""
    query = f"""
        SELECT user_id, list([family, product_id] ORDER BY first_dt, family, product_id) AS journey
        FROM ({BUYER_TOTALS}) GROUP BY user_id"""
    histories = {
        row["user_id"]: list(map(tuple, row["journey"]))
        for row in run_sql(query, data_dir).to_pylist()
    }
    holdout = {
        user_id: history.pop()
        for user_id, history in histories.items()
        if len(history) >= 3
    }
    return histories, holdout


def collect_recommendations(spark, data_dir):
    rows_by_user = {}
    for row in (
        models.product_recommendations(spark, data_dir)
        .orderBy("user_id", "position")
        .collect()
    ):
        rows_by_user.setdefault(row.user_id, []).append(row)
    for rows in rows_by_user.values():
        assert [row.position for row in rows] == list(range(1, len(rows) + 1))
        assert all(
            current_row.score >= next_row.score
            for current_row, next_row in zip(rows, rows[1:])
        )
    return {
        user_id: [(row.family, row.product_id) for row in rows]
        for user_id, rows in rows_by_user.items()
    }


def rank_by_popularity(histories):
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    return sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))


def test_recommendations_match_brute_force(spark, messy):
    histories, _ = split_train_holdout(messy)
    transition_counts = Counter(
        (sequence[i], next_product)
        for sequence in histories.values()
        for i in range(len(sequence))
        for next_product in sequence[i + 1 : i + 4]
    )
    expected = {}
    for user_id, history in histories.items():
        if candidates := [
            product
            for product in rank_by_popularity(histories)
            if product not in history
        ]:
            expected[user_id] = sorted(
                candidates, key=lambda product: -transition_counts[history[-1], product]
            )[:10]
    assert collect_recommendations(spark, messy) == expected


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample):
    histories, holdout = split_train_holdout(sample)
    recommendations = collect_recommendations(spark, sample)
    popular_products = rank_by_popularity(histories)
    hits = sum(
        product in recommendations[user_id] for user_id, product in holdout.items()
    )
    candidates = {
        user_id: [
            product for product in popular_products if product not in histories[user_id]
        ]
        for user_id in holdout
    }
    baseline_hits = sum(
        product in candidates[user_id][:10] for user_id, product in holdout.items()
    )
    assert hits >= 1.5 * baseline_hits


def test_recommendations_exclude_purchased_products_when_holdout_is_disabled(
    spark, messy
):
    purchased = {
        (row["user_id"], row["family"], row["product_id"])
        for row in run_sql(BUYER_TOTALS, messy).to_pylist()
    }
    recommended = collect_sorted_rows(
        models.product_recommendations(spark, messy, hold_out=False),
        "user_id",
        "family",
        "product_id",
    )
    assert recommended and purchased.isdisjoint(recommended)
