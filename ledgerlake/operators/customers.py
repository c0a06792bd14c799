"""Per-customer payment metrics. The data can be heavily skewed towards a single customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import is_above, money_sum
from ledgerlake.functions.times import STEPS_PER_DAY, day_of_step
from ledgerlake.operators.fraud import is_alert
from ledgerlake.operators.medians import (
    count_values,
    exact_medians,
    large_group_medians,
    split_by_hot_keys,
)
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize


def filter_valid_customer_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null customer ID and a finite, positive amount."""
    return payments.filter(F.isnotnull("customer_id") & is_above("amount", 0))


def build_risk_profiles(payments: DataFrame) -> DataFrame:
    """Compute each customer's volume, median amount, active days, most frequent payment type and alert metrics."""
    payments = payments.filter(F.isnotnull("customer_id"))
    # Pre-aggregate by day and type to reduce skew before grouping by customer alone.
    daily = payments.groupBy("customer_id", day_of_step().alias("day"), "type").agg(
        F.count("*").alias("payments"),
        money_sum("amount").alias("amount"),
        F.count_if(is_alert()).alias("alerts"),
        F.max(F.when(is_alert(), F.col("step"))).alias("last_alert_step"),
    )
    type_count = F.sum("payments").over(Window.partitionBy("customer_id", "type"))
    is_first_row_of_day = (
        F.row_number().over(Window.partitionBy("customer_id", "day").orderBy("type"))
        == 1
    )
    # Repartition once so both windows and the final aggregation share a single shuffle.
    daily = daily.repartition("customer_id").withColumns(
        {
            "type_rank": F.struct(-type_count, "type"),
            "opens_day": is_first_row_of_day & F.isnotnull("day"),
        }
    )
    profiles = daily.groupBy("customer_id").agg(
        F.sum("payments").alias("txn_count"),
        money_sum("amount").alias("txn_amount"),
        F.count_if("opens_day").alias("active_days"),
        F.min(F.when(F.isnotnull("type"), F.col("type_rank")))["type"].alias(
            "main_type"
        ),
        F.sum("alerts").alias("alert_count"),
        F.max("last_alert_step").alias("last_alert_step"),
    )
    medians = exact_medians(
        payments, "customer_id", "amount", HotKeys.find(payments, "customer_id")
    )
    return profiles.join(medians, "customer_id", "left").select(
        "customer_id",
        "txn_count",
        "txn_amount",
        F.col("median").alias("median_amount"),
        "active_days",
        "main_type",
        "alert_count",
        "last_alert_step",
    )


def summarize_payment_history(payments: DataFrame) -> DataFrame:
    """Compute each customer's payment count, alert count and mean positive amount."""
    with_positive_amount = payments.withColumn(
        "paid", F.when(is_above("amount", 0), F.col("amount"))
    )
    return (
        with_positive_amount.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("history_count"),
            F.count_if(is_alert()).alias("history_alerts"),
            F.try_divide(money_sum("paid"), F.count("paid")).alias("usual_amount"),
        )
    )


def velocity(payments: DataFrame) -> DataFrame:
    """Compute rolling 24-hour payment counts and amounts for each hour in which a customer made a payment.

    Payments are pre-aggregated by hour, so the window processes at most one row per customer and hour.
    """
    hourly = (
        filter_valid_customer_payments(payments)
        .filter(F.isnotnull("step"))
        .groupBy("customer_id", "step")
        .agg(F.count("*").alias("txn_count"), money_sum("amount").alias("amount"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    window_24h = customer_window.rangeBetween(1 - STEPS_PER_DAY, 0)
    return hourly.select(
        "customer_id",
        "step",
        "txn_count",
        F.sum("txn_count").over(window_24h).alias("count_24h"),
        money_sum("amount", over=window_24h).alias("amount_24h"),
        (F.col("step") - F.lag("step").over(customer_window)).alias(
            "hours_since_previous"
        ),
    )


def find_amount_outliers(
    payments: DataFrame,
    min_score: float = 20,
    min_payments: int = 10,
    min_spread: float = 0.001,
) -> DataFrame:
    """Find payments more than ``min_score`` median absolute deviations (MAD) above the customer's median."""
    payments = filter_valid_customer_payments(payments).select(
        "customer_id", "step", "type", "amount"
    )
    hot_keys = HotKeys.find(payments, "customer_id")
    skewed, non_skewed = split_by_hot_keys(payments, hot_keys)

    customer_window = Window.partitionBy("customer_id")
    with_stats = non_skewed.withColumns(
        {
            "median_amount": F.percentile("amount", 0.5).over(customer_window),
            "size": F.count("*").over(customer_window),
        }
    ).filter(F.col("size") >= min_payments)
    with_stats = with_stats.withColumn(
        "spread", F.percentile(_absolute_deviation(), 0.5).over(customer_window)
    )
    if hot_keys:
        with_stats = with_stats.unionByName(
            hot_keys.lookup(skewed, _compute_median_and_mad(skewed, hot_keys))
        )

    is_scorable = (F.col("size") >= min_payments) & (F.col("spread") >= min_spread)
    score = F.when(
        is_scorable, (F.col("amount") - F.col("median_amount")) / F.col("spread")
    )
    scored = with_stats.select(*payments.columns, "median_amount", score.alias("score"))
    return scored.filter(F.round("score", 6) > min_score)


def _absolute_deviation() -> Column:
    return F.abs(F.col("amount") - F.col("median_amount"))


def _compute_median_and_mad(payments: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute ``median_amount``, ``size`` and MAD (``spread``) for customers with too many payments for a window."""
    amount_counts = count_values(payments, "customer_id", "amount")
    medians = large_group_medians(
        amount_counts, "customer_id", "amount"
    ).withColumnRenamed("median", "median_amount")
    medians = materialize(medians)
    deviations = hot_keys.lookup(amount_counts, medians).withColumn(
        "distance", _absolute_deviation()
    )
    mads = large_group_medians(deviations, "customer_id", "distance").selectExpr(
        "customer_id", "median AS spread"
    )
    return materialize(medians.join(mads, "customer_id"))
