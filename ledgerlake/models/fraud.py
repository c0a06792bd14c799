"""Logistic regression models for fraud detection.

Payments are aggregated into distinct feature rows with counts in a single scan of the lake, so the solver iterates
only over the aggregated table. The scoring models use coarsely binned features, which bounds that table's size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import is_above, nullify_non_finite
from ledgerlake.functions.times import STEPS_PER_DAY, hour_of_step
from ledgerlake.models.logistic import LogisticProblem
from ledgerlake.operators.fraud import (
    ALERT_THRESHOLD,
    RISKY_TYPES,
    is_labelled,
    is_large_and_risky,
    matches_fraud_rule,
)
from ledgerlake.runtime import from_records, materialize_measured, overwrite_parquet
from ledgerlake.schemas import DOUBLE, LONG, PAYMENTS, TEXT, columns

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
LAST_TRAINING_STEP = 288
WEIGHTS_SCHEMA = columns(feature=TEXT, weight=DOUBLE, training_rows=LONG)

Features = Callable[[], Mapping[str, Column]]


class InsufficientClassesError(ValueError):
    """Raised when the labelled training data is empty or contains only one class."""

    def __init__(self, rows: int, frauds: int):
        super().__init__(
            f"Training needs both labels, but {frauds} of the {rows} labelled payments are fraud."
        )
        self.rows, self.frauds = rows, frauds


def explainable_features() -> dict[str, Column]:
    """Return four interpretable features that an analyst can verify manually."""
    return {
        "log_amount": F.log1p("amount"),
        "risky_type": F.col("type").isin(*RISKY_TYPES),
        "emptied": F.col("new_balance") == 0,
        "whole_balance": F.col("old_balance") == F.col("amount"),
    }


def event_features() -> dict[str, Column]:
    """Return features derived from type and amount, the only inputs available on a stream event."""
    is_risky_type = F.col("type").isin(*RISKY_TYPES)
    # Log ratio of the amount (clipped to [1, 1e6]) to the alert threshold, rounded to the nearest 0.25.
    log_ratio = (
        F.rint(
            4
            * F.ln(
                F.least(F.greatest("amount", F.lit(1.0)), F.lit(1e6)) / ALERT_THRESHOLD
            )
        )
        / 4
    )
    return {
        "size": log_ratio,
        "no_amount": ~(F.col("amount") > 0).eqNullSafe(True),
        "risky_type": is_risky_type,
        "transfer": F.col("type") == "TRANSFER",
        "risky_size": F.when(is_risky_type, log_ratio),
        "risky_size_near_limit": F.when(
            is_risky_type, F.greatest(log_ratio + 1, F.lit(0.0))
        ),
        "risky_above_limit": is_large_and_risky(),
    }


def payment_features() -> dict[str, Column]:
    """Return the event features plus balance, hour-of-day and fraud rule features."""
    is_whole_balance = F.col("old_balance") == F.col("amount")
    hour_angle = hour_of_step() * (math.tau / STEPS_PER_DAY)
    return event_features() | {
        "emptied": F.col("new_balance") == 0,
        "whole_balance": is_whole_balance,
        "risky_whole_balance": F.col("type").isin(*RISKY_TYPES) & is_whole_balance,
        "rule": matches_fraud_rule(),
        "rule_on_whole_balance": matches_fraud_rule() & is_whole_balance,
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
    }


def _to_numeric_features(features: Features) -> dict[str, Column]:
    """Cast each feature to double, replacing nulls with 0."""
    return {
        name: F.zeroifnull(expr.cast("double")) for name, expr in features().items()
    }


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression weights keyed by feature name, saved as a table for inspection and for scoring jobs."""

    features: Features
    weights: Mapping[str, float]
    training_rows: int

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        features: Features,
        penalty: float,
        exact: bool = False,
    ) -> FraudModel:
        """Fit on the labelled payments with an L2 ``penalty``. Both classes must be present."""
        feature_cols = _to_numeric_features(features)
        labelled = nullify_non_finite(payments.filter(is_labelled()))
        examples, (row_count, fraud_count) = materialize_measured(
            labelled.groupBy(
                "is_fraud", *(expr.alias(name) for name, expr in feature_cols.items())
            ).count(),
            F.struct(F.sum("count"), F.sum(F.col("count") * F.col("is_fraud"))),
        )
        if not row_count or fraud_count in (0, row_count):
            raise InsufficientClassesError(row_count or 0, fraud_count or 0)
        problem = LogisticProblem(
            examples.withColumnRenamed("is_fraud", "label"), list(feature_cols), penalty
        )
        weights = problem.solve_exactly() if exact else problem.solve()
        return cls(features, dict(zip([INTERCEPT, *feature_cols], weights)), row_count)

    @classmethod
    def fit_or_base_rate(
        cls, payments: DataFrame, features: Features, penalty: float = 2e-5
    ) -> FraudModel:
        """Call ``fit``, falling back to predicting the smoothed fraud base rate if either class is missing."""
        try:
            return cls.fit(payments, features, penalty)
        except InsufficientClassesError as error:
            log.warning("%s Every score will be the base rate.", error)
            odds = (error.frauds + 0.5) / (error.rows - error.frauds + 0.5)
            return cls(
                features,
                {INTERCEPT: math.log(odds), **dict.fromkeys(features(), 0.0)},
                error.rows,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Features) -> FraudModel:
        """Load the model at ``path``, which must have been fitted on the same ``features``."""
        weight_rows = spark.read.schema(WEIGHTS_SCHEMA).parquet(path).collect()
        weights = {row.feature: row.weight for row in weight_rows}
        if weights.keys() != {INTERCEPT, *features()}:
            raise ValueError(f"The model at {path} was fitted on other features.")
        return cls(features, weights, weight_rows[0].training_rows)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Overwrite the weights at ``path`` and return the saved table."""
        rows = [
            {"feature": name, "weight": weight, "training_rows": self.training_rows}
            for name, weight in self.weights.items()
        ]
        return overwrite_parquet(
            from_records(spark, rows, WEIGHTS_SCHEMA).coalesce(1), path
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the fraud probability as a ``score`` column to a batch or streaming DataFrame."""
        terms = (
            self.weights[name] * expr
            for name, expr in _to_numeric_features(self.features).items()
        )
        log_odds = sum(terms, F.lit(self.weights[INTERCEPT]))
        return nullify_non_finite(rows).withColumn("score", 1 / (1 + F.exp(-log_odds)))


def train_explainable_model(payments: DataFrame, penalty: float = 0.0005) -> FraudModel:
    """Train a small model on unbinned amounts, solved to full precision so that its weights can be reported."""
    return FraudModel.fit(
        payments.filter(is_above("amount", 0)),
        explainable_features,
        penalty,
        exact=True,
    )


def train_event_model(payments: DataFrame, path: str) -> FraudModel:
    """Fit a model that can score stream events, and save it at ``path``."""
    model = FraudModel.fit_or_base_rate(payments, event_features)
    model.save(payments.sparkSession, path)
    return model


class BacktestResult(NamedTuple):
    scores: DataFrame
    """The later payments, each with its ``score``."""
    quality: DataFrame
    """Per ``scorer``, the model or the rule: ``roc_auc`` and ``squared_error`` on the later, labelled payments."""


def backtest(
    payments: DataFrame, output_dir: str, last_training_step: int = LAST_TRAINING_STEP
) -> BacktestResult:
    """Train through ``last_training_step``, score later payments, and save the model and metrics in ``output_dir``."""
    spark = payments.sparkSession
    train_df = payments.filter(F.col("step") <= last_training_step)
    test_df = payments.filter(F.col("step") > last_training_step).select(PAYMENTS.names)

    FraudModel.fit_or_base_rate(train_df, payment_features).save(
        spark, f"{output_dir}/model"
    )
    scores = FraudModel.load(spark, f"{output_dir}/model", payment_features).score(
        test_df
    )

    # Convert the rule to a probability using the training fraud rates of matching and non-matching payments.
    matches_rule = matches_fraud_rule().eqNullSafe(True)
    fraud_rates = dict(
        train_df.filter(is_labelled())
        .groupBy(matches_rule)
        .agg(F.avg("is_fraud"))
        .collect()
    )
    rule_score = F.when(matches_rule, fraud_rates.get(True, 1.0)).otherwise(
        fraud_rates.get(False, 0.0)
    )
    metrics = evaluate_scorers(
        scores.filter(is_labelled()), {"model": F.col("score"), "rule": rule_score}
    )
    return BacktestResult(scores, overwrite_parquet(metrics, f"{output_dir}/quality"))


def evaluate_scorers(labelled: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Compute ROC AUC (ties count as 0.5) and mean squared error for each scorer.

    Rows are first aggregated by distinct score. The features are binned, which bounds the score cardinality.
    """
    scores = labelled.select(
        "is_fraud", *(score.alias(name) for name, score in scorers.items())
    )
    positives = F.col("fraud")
    negatives = F.col("honest")
    score = F.col("score")
    score_counts = (
        scores.unpivot("is_fraud", list(scorers), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            F.sum("is_fraud").cast("double").alias("fraud"),
            F.sum(1.0 - F.col("is_fraud")).alias("honest"),
        )
        .withColumn(
            "outranked",
            F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
            - negatives / 2,
        )
    )
    return score_counts.groupBy("scorer").agg(
        F.sum(positives + negatives).cast("long").alias("payments"),
        F.sum(positives).cast("long").alias("frauds"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2)
            / F.sum(positives + negatives)
        ).alias("squared_error"),
    )
