"""Forecast hourly payment counts per type from the last two weeks.

Each type's weekly volume is distributed using day-of-week and hour-of-day seasonality pooled across all types.
Type-specific deviations from the pooled profile are kept if they are consistent across both weeks, and otherwise
smoothed out as noise. Payments are scanned once; all later steps use one row per type and hour of the week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import (
    DAYS_PER_WEEK,
    STEPS_PER_DAY,
    day_of_step,
    hour_of_step,
)
from ledgerlake.schemas import PAYMENT_TYPES

STEPS_PER_WEEK = DAYS_PER_WEEK * STEPS_PER_DAY
# Week-over-week growth is clamped to these limits, then damped before being extrapolated.
_TREND_DAMPING = 0.5
_GROWTH_LIMITS = (0.8, 1.25)


def forecast_volume(
    payments: DataFrame, last_known_step: int = 2 * STEPS_PER_WEEK, horizon: int = 48
) -> DataFrame:
    """Return ``forecast``, ``actual`` and prior-week ``baseline`` per type and step after ``last_known_step``."""
    if not 1 <= horizon <= STEPS_PER_WEEK:
        raise ValueError(f"The horizon is 1 to {STEPS_PER_WEEK} steps, not {horizon}.")
    hourly = _with_type_seasonality(
        _with_pooled_seasonality(_count_by_hour_of_week(payments, last_known_step))
    )

    min_growth, max_growth = map(F.lit, _GROWTH_LIMITS)
    growth = F.coalesce(F.try_divide(_total("last"), _total("first")), F.lit(1.0))
    next_total = (
        F.col("last_total")
        * F.least(F.greatest(growth, min_growth), max_growth) ** _TREND_DAMPING
    )
    # The median minimises absolute error, and the Poisson median is approximately floor(mean + 1/3).
    forecast = F.floor(next_total * F.col("own_shape") + 1 / 3).cast("double")
    forecasts = hourly.select(
        "type",
        "step",
        "actual",
        F.col("last").alias("baseline"),
        forecast.alias("forecast"),
    )
    return forecasts.filter(F.col("step") <= last_known_step + horizon)


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and the baseline per type."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return forecasts.groupBy("type").agg(F.sum("actual").alias("actual"), *errors)


def _count_by_hour_of_week(payments: DataFrame, last_known_step: int) -> DataFrame:
    """Count payments per type and forecast step (``actual``), and at that hour in the ``first`` and ``last`` week."""
    week_offsets = {"first": -2, "last": -1, "actual": 0}
    step_offset = F.col("step") - (last_known_step + 1)
    in_range = F.col("step").between(
        last_known_step - 2 * STEPS_PER_WEEK + 1, last_known_step + STEPS_PER_WEEK
    )
    observed = payments.filter(F.col("type").isin(*PAYMENT_TYPES) & in_range).select(
        "type",
        (last_known_step + 1 + F.pmod(step_offset, F.lit(STEPS_PER_WEEK))).alias(
            "step"
        ),
        F.floor(step_offset / STEPS_PER_WEEK).alias("week"),
    )
    steps = payments.sparkSession.range(
        last_known_step + 1, last_known_step + STEPS_PER_WEEK + 1, numPartitions=1
    )
    time_spine = steps.select(
        F.explode(F.lit(list(PAYMENT_TYPES))).alias("type"), F.col("id").alias("step")
    )
    counts = (
        F.count_if(F.col("week") == offset).alias(name)
        for name, offset in week_offsets.items()
    )
    return (
        observed.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("type", "step")
        .agg(*counts)
    )


def _with_pooled_seasonality(hourly: DataFrame) -> DataFrame:
    """Add ``smooth_shape``, the hour's share of weekly volume pooled across types, and weekly totals per type."""
    combined = F.col("first") + F.col("last")
    day_share, hour_share = (
        _safe_divide(_total(combined, key), _total(combined))
        for key in (day_of_step() % DAYS_PER_WEEK, hour_of_step())
    )
    totals = {f"{week}_total": _total(week, "type") for week in ("first", "last")}
    return hourly.withColumns({"smooth_shape": day_share * hour_share, **totals})


def _with_type_seasonality(hourly: DataFrame) -> DataFrame:
    """Add ``own_shape``, a blend of the observed and pooled profiles weighted by residual agreement across weeks."""
    first_residual, last_residual = (
        F.col(week) - F.col(f"{week}_total") * F.col("smooth_shape")
        for week in ("first", "last")
    )
    mean_residual = (first_residual + last_residual) / 2
    agreement = _safe_divide(
        _total(first_residual * last_residual, "type"),
        _total(mean_residual * mean_residual, "type"),
    )
    # A type with only one week of history has no earlier week to compare with, so use its observed profile.
    weight = F.when(F.col("first_total") == 0, 1.0).otherwise(
        F.greatest(agreement, F.lit(0.0))
    )
    observed = _safe_divide(
        F.col("first") + F.col("last"), F.col("first_total") + F.col("last_total")
    )
    return hourly.withColumn(
        "own_shape", weight * observed + (1 - weight) * F.col("smooth_shape")
    )


def _total(value: Column | str, *partition_cols: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
