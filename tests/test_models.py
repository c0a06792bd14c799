"""Test the models against holdout data and in-memory reference implementations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.models import fraud
from ledgerlake.models.anomalies import compute_anomaly_scores
from ledgerlake.models.forecast import compute_forecast_errors, forecast_volume
from ledgerlake.models.segments import segment_customers
from ledgerlake.queries import models, streams
from ledgerlake.queries.sql_parts import (
    DISTINCT_EVENTS_CTE,
    RISKY_TYPE_PREDICATE,
    SILVER_CTE,
)
from ledgerlake.schemas import PAYMENTS
from ledgerlake.sources.inputs import read_table
from tests.compare import assert_rows, to_row_tuples, run_sql


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (
        scores.rank(na_option="top")[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_explainable_weights_match_reference_solver(spark, request, folder):
    folder = request.getfixturevalue(folder)
    training_sql = f"""
        WITH {SILVER_CTE}
        SELECT is_fraud, 1, ln(1 + amount), ({RISKY_TYPE_PREDICATE}) IS TRUE, (new_balance = 0) IS TRUE, (old_balance = amount) IS TRUE
        FROM silver WHERE is_fraud IN (0, 1) AND amount > 0"""
    rows = np.array(to_row_tuples(run_sql(training_sql, folder)), dtype=float)
    labels, features, weights, penalty = (
        rows[:, 0],
        rows[:, 1:],
        np.zeros(5),
        np.diag([0, 1, 1, 1, 1]) * 0.001,
    )
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (predicted - labels) / len(rows) + penalty @ weights
        hessian = (features.T * predicted * (1 - predicted)) @ features / len(
            rows
        ) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    feature_names = [
        "intercept",
        "log_amount",
        "risky_type",
        "emptied",
        "whole_balance",
    ]
    expected = [
        (name, weight, len(rows))
        for name, weight in zip(feature_names, weights.tolist())
    ]
    assert_rows(models.fraud_model_weights(spark, folder), expected, tolerance=1e-7)


def test_single_class_raises_for_explainable_model_and_uses_base_rate_for_scoring_model(
    table,
):
    payments = table(
        PAYMENTS,
        *[
            (1, "DEBIT", 5.0, None, None, None, label)
            for label in (0, 0, 0, 0, 9, None)
        ],
    )
    with pytest.raises(ValueError, match="both labels"):
        fraud.train_explainable_model(payments)
    scores = fraud.FraudModel.fit_or_base_rate(payments, fraud.payment_features).score(
        payments
    )
    assert_rows(scores.select("score").distinct(), [(0.1,)])


def test_model_outperforms_rule_on_holdout(spark, data_dir, tmp_path):
    result = fraud.backtest(read_table(spark, data_dir, "payments"), str(tmp_path))
    labelled = result.scores.where("is_fraud IN (0, 1)").toPandas()
    model, rule = result.quality.orderBy("scorer").collect()
    assert model.roc_auc == pytest.approx(
        roc_auc(labelled.score, labelled.is_fraud == 1)
    )
    assert model.squared_error == pytest.approx(
        ((labelled.score - labelled.is_fraud) ** 2).mean()
    )
    assert (
        model.roc_auc > rule.roc_auc + 0.05 and model.squared_error < rule.squared_error
    )


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    scores = models.fraud_model_scores(spark, odd_dir)
    holdout = run_sql(
        f"WITH {SILVER_CTE} SELECT * EXCLUDE fraud_flag FROM silver WHERE step > 288",
        odd_dir,
    )
    assert_rows(
        scores.where("score BETWEEN 0 AND 1").drop("score"), to_row_tuples(holdout)
    )

    new_label = F.when(F.col("step") > 288, 1).otherwise(F.col("is_fraud"))
    relabelled = fraud.backtest(
        read_table(spark, odd_dir, "payments").withColumn("is_fraud", new_label),
        str(tmp_path),
    )
    assert_rows(
        relabelled.scores.drop("is_fraud"), to_row_tuples(scores.drop("is_fraud"))
    )


def test_stream_scores_rank_flagged_events_high(spark, data_dir):
    flags = run_sql(
        f"WITH {DISTINCT_EVENTS_CTE} SELECT event_id, fraud_flag FROM distinct_events",
        data_dir,
    ).to_pandas()
    scored = (
        streams.stream_fraud_scoring(spark, data_dir)
        .toPandas()
        .merge(flags, validate="1:1")
    )
    assert len(scored) == len(flags) and scored.score.between(0, 1).all()
    scored = scored[scored.fraud_flag.isin(["Yes", "No"])]
    is_flagged = scored.fraud_flag == "Yes"
    assert (
        roc_auc(scored.score, is_flagged) >= roc_auc(scored.amount, is_flagged) - 0.01
    )


@pytest.mark.parametrize("folder", ["small_dir", "data_dir", "odd_dir"])
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, request, folder):
    folder = request.getfixturevalue(folder)
    shares = ", ".join(
        f"count(*) FILTER (type = '{name}') / count(*)"
        for name in ("CASH_IN", "CASH_OUT", "TRANSFER")
    )
    features_sql = f"""SELECT ln(count(*)), avg(ln(amount)), {shares} FROM payments
                   WHERE customer_id IS NOT NULL AND isfinite(amount) AND amount > 0
                   GROUP BY customer_id ORDER BY customer_id"""
    points = np.array(to_row_tuples(run_sql(features_sql, folder)))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(segments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                points[segments == segment].mean(axis=0)
                for segment in np.unique(segments)
            ]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        segments = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(40):
            segments = compute_centroid_distances(segments).argmin(axis=1)
        return (compute_centroid_distances(segments).min(axis=1) ** 2).sum()

    actual = models.customer_segments(spark, folder).orderBy("customer_id").toPandas()
    distances = compute_centroid_distances(actual.segment.to_numpy())
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert (actual.distance**2).sum() <= 1.15 * min(
        map(compute_kmeans_inertia, range(60))
    )


@pytest.mark.parametrize("customers", [0, 1, 7])
def test_identical_customers_share_one_segment(spark, table, tmp_path, customers):
    payments = table(
        PAYMENTS,
        *(
            (1, "DEBIT", 0.1, f"C{number}")
            for number in range(customers)
            for _ in range(3)
        ),
    )
    assert_rows(
        segment_customers(payments, str(tmp_path)),
        [(f"C{n}", 3, 0, 0.0) for n in range(customers)],
    )
    assert spark.read.parquet(str(tmp_path / "scaling")).count() == 5
    assert spark.read.parquet(str(tmp_path / "centres")).count() == min(customers, 1)


@pytest.mark.parametrize("folder", ["small_dir", "data_dir"])
def test_forecast_outperforms_previous_week_baseline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    counts = Counter(to_row_tuples(run_sql("SELECT type, step FROM payments", folder)))
    forecasts = models.volume_forecast(spark, folder)
    rows = forecasts.collect()
    assert len({(row.type, row.step) for row in rows}) == len(rows) == 240
    for row in rows:
        assert (row.actual, row.baseline) == tuple(
            counts[row.type, row.step - lag] for lag in (0, 168)
        )
        assert 337 <= row.step <= 384 and 0 <= row.forecast < math.inf
    errors = compute_forecast_errors(forecasts).toPandas()
    assert errors.forecast_error.sum() < errors.baseline_error.sum()


def test_forecast_preserves_per_type_seasonality_without_lookahead(table):
    history = [(step, "DEBIT") for step in range(1, 337)] + [
        (step, "TRANSFER") for step in (5, 173)
    ] * 40
    forecasts = forecast_volume(
        table(PAYMENTS, *history, *[(340, "TRANSFER")] * 500)
    ).where("forecast > 0")
    expected = [("DEBIT", step, 1.0) for step in range(337, 385)] + [
        ("TRANSFER", 341, 40.0)
    ]
    assert_rows(forecasts.select("type", "step", "forecast"), expected)


def test_anomaly_scores_detect_fraud_missed_by_rule(spark, data_dir):
    scored = (
        models.payment_anomaly_scores(spark, data_dir)
        .where("is_fraud IN (0, 1)")
        .toPandas()
    )
    unflagged = scored[~scored.caught_by_rule]
    assert roc_auc(scored.score, scored.is_fraud == 1) > 0.85
    baseline = unflagged.assign(score=unflagged.amount.fillna(0))
    assert (
        roc_auc(unflagged.score, unflagged.is_fraud == 1)
        > roc_auc(baseline.score, unflagged.is_fraud == 1) + 0.01
        > 0.8
    )
    hits, baseline_hits = (
        pdf.nlargest(len(pdf) // 100, "score").is_fraud.sum()
        for pdf in (unflagged, baseline)
    )
    assert hits > 1.2 * baseline_hits


def test_anomaly_scores_cover_all_payments_and_ignore_labels(
    spark, odd_dir, as_if_large
):
    payments = read_table(spark, odd_dir, "payments")
    scored = to_row_tuples(
        compute_anomaly_scores(payments)
        .where("score BETWEEN 0 AND 100")
        .drop("is_fraud")
    )
    assert len(scored) == payments.count()
    assert_rows(
        compute_anomaly_scores(payments.withColumn("is_fraud", F.lit(0))).drop(
            "is_fraud"
        ),
        scored,
    )
