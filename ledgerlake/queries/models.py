"""Model training and scoring on payment data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.models.anomalies import compute_anomaly_scores
from ledgerlake.models.forecast import compute_forecast_errors, forecast_volume
from ledgerlake.models.fraud import backtest, train_explainable_model
from ledgerlake.models.segments import segment_customers
from ledgerlake.runtime import overwrite_parquet, new_scratch_path
from ledgerlake.sources.inputs import read_table

log = logging.getLogger(__name__)


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier payments and score later ones, saving and logging metrics for the model and the rule.

    The time-based split prevents data leakage: the scored period is excluded from training.
    """
    result = backtest(
        read_table(spark, data_dir, "payments"), new_scratch_path(spark, "fraud_model")
    )
    for row in result.quality.collect():
        log.info(
            "On later payments the %s has ROC AUC %s and squared error %s.",
            row.scorer,
            *row[-2:],
        )
    return result.scores


def fraud_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small, explainable fraud model, then save and return its weights.

    Each weight is the change in the log odds of fraud per unit of its feature.
    """
    return train_explainable_model(read_table(spark, data_dir, "payments")).save(
        spark, new_scratch_path(spark, "fraud_weights")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments.

    Segments let behaviour be compared among peers; a large ``distance`` indicates an outlier that fits no segment.
    """
    return segment_customers(
        read_table(spark, data_dir, "payments"), new_scratch_path(spark, "segments")
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two days of hourly counts per type from the first two weeks, saving and logging the errors.

    ``baseline`` is the count one week earlier. The forecast must outperform it to be useful for planning.
    """
    output_dir = new_scratch_path(spark, "forecast")
    forecasts = overwrite_parquet(
        forecast_volume(read_table(spark, data_dir, "payments")),
        f"{output_dir}/forecasts",
    )
    for row in overwrite_parquet(
        compute_forecast_errors(forecasts), f"{output_dir}/errors"
    ).collect():
        log.info(
            "%s: the forecast is off by %d, the baseline by %d.",
            row.type,
            row.forecast_error,
            row.baseline_error,
        )
    return forecasts


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its anomaly score and the reasons for it.

    Scoring is unsupervised, so it can surface fraud patterns not yet captured by the rule or the labels.
    """
    return compute_anomaly_scores(read_table(spark, data_dir, "payments"))
