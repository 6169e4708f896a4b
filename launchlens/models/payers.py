"""Payer-level models: purchase propensity, value and tier forecasts, segmentation and recommendations.

Predictions are returned alongside the actual outcomes for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    floor,
    greatest,
    last_day,
    lead,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    stddev_pop,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from launchlens.config import DEFAULT_SETTINGS, MARKET_USER_KEY, PRODUCT_KEY, Settings
from launchlens.operators.products import select_kpi_rows, build_sale_windows
from launchlens.operators.purchases import (
    SaleCalendar,
    find_purchases,
    get_ledger_debits,
    aggregate_buyer_totals,
)
from launchlens.operators.scaling import (
    broadcast_if_small,
    forward_fill,
    log_bucket,
    with_position,
)
from launchlens.operators.tiers import (
    TIERS,
    get_market_snapshots,
    get_month_end_tiers,
    tier_to_number,
    spend_to_tier,
)
from launchlens.sources.warehouse import Source, read_table
from launchlens.sources.workspace import checkpoint

PERIOD_DAYS = 30
# Lookback window for recent spend, and forecast horizon for payer value, both in periods.
RECENT_PERIODS = 3
VALUE_PERIODS = 6
# Bounds on the value forecast: an absolute floor, and a cap as a multiple of the payer's peak period spend to date.
MIN_VALUE = 0.01
MAX_VALUE_GROWTH = 1e4
# L2 penalty for the Poisson regression, and the step size below which it has converged.
RIDGE_PENALTY = 0.01
MIN_STEP_SIZE = 1e-4
# Predictions are rounded to this many decimals. Further digits depend on floating-point summation order across tasks.
DECIMALS = 6
# Fraction of the predicted tier change that is applied. In backtests this keeps most of the gain over a no-change
# baseline and halves the loss in a small market's worst month.
CHANGE_DAMPING = 0.7

# A product is a follow-up to another if it is among the buyer's next this many products.
FOLLOW_STEPS = 3
# Id of the list that ranks all products by popularity. Each follow-up list uses the id of the preceding sale.
BEST_SELLERS_LIST_ID = -1


def _fit_linear_model(
    estimator: Estimator, examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression, or null if there are no examples."""
    inputs = [feature.cast("double") for feature in features]
    training = examples.select(
        array_to_vector(array(*inputs)).alias("features"),
        label.cast("double").alias("label"),
    )
    if training.isEmpty():
        return lit(None).cast("double")
    model = estimator.fit(training)
    return sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        lit(model.intercept),
    )


def _fit_poisson_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression and return its prediction as a column expression, or null if no label is positive.

    Spark's built-in solver takes full Newton steps, which diverge on heavy-tailed spend data. This solver starts
    from the mean and uses a backtracking line search, halving each step until the likelihood improves.
    """
    inputs = array(lit(1.0), *(feature.cast("double") for feature in features))
    training = checkpoint(examples.select(inputs.alias("inputs"), label.alias("label")))
    mean = training.agg(avg("label")).first()[0]
    if not mean:
        return lit(None).cast("double")

    def dot_product(values: Column, weights: np.ndarray) -> Column:
        terms = zip_with(
            values, lit(weights.tolist()), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    num_weights = len(features) + 1
    actual = col("label") / mean
    expected = exp("log_expected")
    value = col("value")
    derivatives = [
        avg(actual * col("log_expected") - expected),
        avg((actual - expected) * value),
        *(avg(expected * value * col("inputs")[index]) for index in range(num_weights)),
    ]
    penalty = RIDGE_PENALTY * np.diag(np.arange(num_weights) > 0)
    weights, step, best_likelihood = (
        np.zeros(num_weights),
        np.zeros(num_weights),
        -np.inf,
    )
    while True:
        trial = weights + step
        by_feature = (
            training.withColumn("log_expected", dot_product(col("inputs"), trial))
            .select("*", posexplode("inputs").alias("feature", "value"))
            .groupBy("feature")
            .agg(*derivatives)
        )
        stats = np.array(sorted(by_feature.collect()))
        likelihood = stats[0, 1] - trial @ penalty @ trial / 2
        gradient = stats[:, 2]
        hessian = stats[:, 3:]
        if likelihood > best_likelihood:
            weights, best_likelihood = trial, likelihood
            step = np.linalg.solve(hessian + penalty, gradient - penalty @ weights)
        else:
            step = step / 2
        if np.abs(step).max() < MIN_STEP_SIZE:
            return mean * exp(dot_product(inputs, weights + step))


def _build_payer_histories(
    ledger: DataFrame, snapshots: DataFrame, as_of: date, periods_ahead: int
) -> DataFrame:
    """Build point-in-time features and labels for each payer and ``period`` since their first spend.

    History is bucketed into periods, numbered so that period 0 ends on ``as_of``. Only the labels use data from after
    a period's end: ``next_spend`` and ``next_days`` are the total spend and the number of days with spend over the
    next ``periods_ahead`` periods.
    """
    age_days = datediff(lit(as_of), "dt")
    period = (-floor(age_days / PERIOD_DAYS)).cast("int").alias("period")
    period_spend = (
        get_ledger_debits(ledger)
        .filter(col("dt") <= as_of + timedelta(days=periods_ahead * PERIOD_DAYS))
        .groupBy("user_id", "dt")
        .agg(F.sum("spend").alias("spend"))
        .groupBy("user_id", period)
        .agg(
            F.sum("spend").alias("spend"),
            count("*").alias("days"),
            count_if(pmod(age_days, lit(PERIOD_DAYS)) < 7).alias("days_in_week"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    period_activity = (
        get_market_snapshots(snapshots, market=None)
        .filter(col("dt") <= as_of)
        .groupBy("user_id", period)
        .agg(
            F.max("dt").alias("seen_dt"),
            F.max(tier_to_number(col("pay_level"))).alias("tier"),
        )
    )
    periods = forward_fill(
        period_spend.join(period_activity, ["user_id", "period"], "full").fillna(0),
        series=["user_id"],
        step="period",
        last=greatest("period", lit(0)),
        reset=["spend", "days", "days_in_week", "tier"],
    )

    user_window = Window.partitionBy("user_id").orderBy("period")
    period_end = date_add(lit(as_of), col("period") * PERIOD_DAYS)
    history_cols = {
        "last_spend_dt": F.max("last_dt").over(user_window),
        "days_idle": datediff(period_end, F.max("last_dt").over(user_window)),
        "days_unseen": datediff(
            period_end, F.max(greatest("seen_dt", "last_dt")).over(user_window)
        ),
        "tenure": datediff(period_end, F.min("first_dt").over(user_window)),
        "best_spend": F.max("spend").over(user_window),
        "recent_tier": F.max("tier").over(
            user_window.rangeBetween(1 - RECENT_PERIODS, 0)
        ),
    }
    for name in ("spend", "days"):
        history_cols[f"recent_{name}"] = F.sum(name).over(
            user_window.rangeBetween(1 - RECENT_PERIODS, 0)
        )
        history_cols[f"prior_{name}"] = F.sum(name).over(
            user_window.rangeBetween(1 - VALUE_PERIODS, 0)
        )
        history_cols[f"all_{name}"] = F.sum(name).over(user_window)
        history_cols[f"next_{name}"] = zeroifnull(
            F.sum(name).over(user_window.rangeBetween(1, periods_ahead))
        )
    return periods.withColumns(history_cols).filter(
        (col("period") <= 0) & (col("all_days") > 0)
    )


def repeat_purchase_propensity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Predict the probability that each user who spent in the 90 days through ``as_of`` spends again in the next 30.

    Trains a logistic regression on examples taken at 30-day intervals across all earlier history, using only labels
    known by ``as_of``. By default ``as_of`` is the latest date whose own label is known at the cutoff.
    """
    ledger = read_table(spark, source, "spin_ledger")
    snapshots = read_table(spark, source, "tier_snapshot")

    as_of = as_of or settings.cutoff - timedelta(days=PERIOD_DAYS)
    spenders = checkpoint(
        _build_payer_histories(ledger, snapshots, as_of, periods_ahead=1).filter(
            col("recent_days") > 0
        )
    )

    log_cols = (
        "days_in_week",
        "days",
        "recent_days",
        "recent_spend",
        "tenure",
        "days_unseen",
        "days_idle",
    )
    features = [*map(log1p, log_cols), col("recent_tier")]
    spent_again = col("next_days") > 0
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    log_odds = zeroifnull(
        _fit_linear_model(
            estimator, spenders.filter(col("period") < 0), features, spent_again
        )
    )
    score = F.round(1 / (1 + exp(-log_odds)), DECIMALS)
    return spenders.filter(col("period") == 0).select(
        "user_id",
        "last_spend_dt",
        spent_again.alias("spent_again"),
        score.alias("score"),
    )


def payer_value_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast spend over the next 180 days for every user who had spent by ``as_of``.

    Trains a Poisson regression on examples taken at 30-day intervals across all earlier history, using only labels
    known by ``as_of``. It models mean rather than typical spend, so the forecasts can be summed. Without training
    data, the forecast falls back to the spend of the last 180 days.
    """
    ledger = read_table(spark, source, "spin_ledger")
    snapshots = read_table(spark, source, "tier_snapshot")

    as_of = as_of or settings.cutoff - timedelta(days=VALUE_PERIODS * PERIOD_DAYS)
    payers = checkpoint(
        _build_payer_histories(ledger, snapshots, as_of, periods_ahead=VALUE_PERIODS)
    )

    log_cols = [
        f"{prefix}{name}"
        for prefix in ("", "recent_", "prior_", "all_")
        for name in ("spend", "days")
    ]
    features = [
        *map(log1p, [*log_cols, "tenure", "days_idle", "days_unseen"]),
        col("recent_tier"),
    ]
    # Active players appear in every month-end snapshot, so a longer absence indicates churn.
    features += [col("days_unseen") > PERIOD_DAYS * periods for periods in (1, 2)]
    training = payers.filter(col("period") <= -VALUE_PERIODS)
    forecast = coalesce(
        _fit_poisson_regression(training, features, col("next_spend")), "prior_spend"
    )
    clipped = greatest(
        least(forecast, MAX_VALUE_GROWTH * (col("best_spend") + 1)), lit(MIN_VALUE)
    )
    return payers.filter(col("period") == 0).select(
        "user_id",
        "prior_spend",
        col("next_spend").alias("actual_spend"),
        F.round(clipped, 2).alias("predicted_spend"),
    )


def next_month_tier(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    months_back: int = 2,
) -> DataFrame:
    """Predict each market user's tier (0 to 7) one month ahead, as of the month end ``months_back`` before the run.

    Trains a linear regression on the month-over-month change at all earlier month ends. The model mostly captures
    mean reversion to the user's average tier.
    """
    ledger = read_table(spark, source, "spin_ledger")
    snapshots = read_table(spark, source, "tier_snapshot")

    spending = (
        get_ledger_debits(ledger)
        .groupBy("user_id", last_day("dt").alias("dt"))
        .agg(F.sum("spend").alias("spend"))
    )
    user_window = Window.partitionBy(*MARKET_USER_KEY).orderBy("dt")
    histories = checkpoint(
        get_month_end_tiers(snapshots, settings.market)
        .join(spending, ["user_id", "dt"], "left")
        .fillna(0, "spend")
        .withColumns(
            {
                f"recent_{name}": avg(name).over(user_window.rowsBetween(-2, 0))
                for name in ("tier", "spend")
            }
        )
        .withColumns(
            {f"usual_{name}": avg(name).over(user_window) for name in ("tier", "spend")}
        )
    )

    features = [
        *map(col, ("tier", "recent_tier", "usual_tier")),
        *(
            tier_to_number(spend_to_tier(col(name)))
            for name in ("spend", "recent_spend", "usual_spend")
        ),
        # A sudden drop from a high tier to 0 is more often a missing tier tag than real churn.
        when(col("tier") == 0, col("recent_tier")).otherwise(0),
    ]
    as_of = last_day(add_months(lit(settings.run_date), -months_back))
    training = histories.filter((col("dt") < as_of) & col("next_tier").isNotNull())
    estimator = LinearRegression(regParam=0.01, solver="normal")
    change = zeroifnull(
        _fit_linear_model(estimator, training, features, col("next_tier") - col("tier"))
    )
    predicted = least(
        greatest(col("tier") + CHANGE_DAMPING * change, lit(0)), lit(len(TIERS) - 1)
    )
    return histories.filter(col("dt") == as_of).select(
        "user_id",
        col("tier").alias("current_tier"),
        col("next_tier").alias("actual_tier"),
        F.round(predicted, DECIMALS).alias("predicted_tier"),
    )


def buyer_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    num_segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardized product count, spend and recency.

    Segments are numbered in ascending order of centroid spend.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    buyers = checkpoint(
        find_purchases(calendar, ledger, usage)
        .groupBy("user_id")
        .agg(
            count_distinct("sale_id").alias("products"),
            F.sum("spend").alias("spend"),
            datediff(lit(settings.cutoff), F.max("dt")).alias("recency_days"),
        )
    )
    features = [
        log1p(greatest(name, lit(0))) for name in ("spend", "products", "recency_days")
    ]
    stats = buyers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", lit(0))

    scaled = array(
        *(
            (feature - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(features, stats)
        )
    )
    training = buyers.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=30, tol=0.02).fit(
        training
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(training).select(
        *buyers.columns, segment_ids[col("prediction")].alias("segment")
    )


def _build_ranked_lists(
    purchase_sequences: DataFrame, calendar: SaleCalendar
) -> DataFrame:
    """Build the best-seller list and each product's follow-up list as ``list_id``, ``place``, ``sale_id``, ``score``.

    The score is the number of buyers who made the follow-up purchase, plus a fractional popularity tiebreaker.
    """
    buyer_counts = (
        purchase_sequences.groupBy("sale_id")
        .agg(count("*").alias("buyers"))
        .join(calendar.names, "sale_id")
    )
    ranked = with_position(
        buyer_counts, [], -log_bucket(col("buyers")), [desc("buyers"), *PRODUCT_KEY]
    )
    popularity = checkpoint(
        ranked.select(
            "sale_id", "position", (1 / (col("position") + 1)).alias("popularity")
        )
    )
    best_sellers = popularity.select(
        lit(BEST_SELLERS_LIST_ID).alias("list_id"),
        col("position").alias("place"),
        "sale_id",
        col("popularity").alias("score"),
    )
    follow_ups = (
        purchase_sequences.select(
            col("sale_id").alias("list_id"), explode("follow").alias("sale_id")
        )
        .groupBy("list_id", "sale_id")
        .agg(count("*").alias("buyers"))
        .join(popularity, "sale_id")
        .withColumn("score", col("buyers") + col("popularity"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("list_id").orderBy(desc("score"), "position")
            ),
        )
    )
    return best_sellers.unionByName(follow_ups.select(*best_sellers.columns))


def product_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top_k: int = 10,
    hold_out: bool = True,
) -> DataFrame:
    """Recommend ``top_k`` products per buyer: common follow-ups to their latest product first, then best sellers.

    Avoids a cross join of users and products. For a user who owns n products, at most n entries of a list are
    excluded, so the first n + ``top_k`` entries of the two lists always contain the exact result. With ``hold_out``,
    the latest purchase of each user with three or more is held out for evaluation.
    """
    spin_kpi = read_table(spark, source, "spin_kpi")
    box_kpi = read_table(spark, source, "box_kpi")
    ledger = read_table(spark, source, "spin_ledger")
    usage = read_table(spark, source, "box_usage")

    calendar = SaleCalendar(
        build_sale_windows(
            select_kpi_rows(settings.market, spin_kpi, box_kpi), settings.cutoff
        ),
        settings.market,
    )
    user_window = Window.partitionBy("user_id").orderBy("first_dt", *PRODUCT_KEY)
    is_held_out = (
        lead("sale_id").over(user_window).isNull() & (col("step") >= 3) & lit(hold_out)
    )
    next_sale_ids = array(
        *(
            lead("sale_id", offset).over(user_window)
            for offset in range(1, FOLLOW_STEPS + 1)
        )
    )
    purchase_sequences = checkpoint(
        aggregate_buyer_totals(find_purchases(calendar, ledger, usage))
        .join(calendar.names, "sale_id")
        .withColumn("step", row_number().over(user_window))
        .withColumn("held_out", is_held_out)
        .filter(~col("held_out"))
        .select(
            "user_id", "sale_id", "step", array_compact(next_sale_ids).alias("follow")
        )
    )

    user_lists = purchase_sequences.filter(size("follow") == 0).select(
        "user_id",
        explode(array("sale_id", lit(BEST_SELLERS_LIST_ID))).alias("list_id"),
        (col("step") + top_k).alias("depth"),
    )
    max_depths = user_lists.groupBy("list_id").agg(F.max("depth").alias("depth"))
    candidates = (
        _build_ranked_lists(purchase_sequences, calendar)
        .join(max_depths, "list_id")
        .filter(col("place") <= col("depth"))
    )
    owned = purchase_sequences.select("user_id", "sale_id", lit(True).alias("owned"))
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "sale_id")
    )
    return (
        user_lists.select(
            "user_id", "list_id", explode(sequence(lit(1), "depth")).alias("place")
        )
        .join(broadcast_if_small(candidates.drop("depth")), ["list_id", "place"])
        .unionByName(owned, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id", "sale_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(col("owned").isNull())
        .withColumn("position", position)
        .filter(col("position") <= top_k)
        .join(calendar.names, "sale_id")
        .select("user_id", "position", *PRODUCT_KEY, "score")
    )
