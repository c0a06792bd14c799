"""Approximate aggregates from mergeable sketches whose size doesn't grow with the number of payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import finite_or_null
from ledgerlake.functions.times import DAYS_PER_WEEK, day_of_step

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def daily_customer_sketches(payments: DataFrame, precision: int = 15) -> DataFrame:
    """Return the payment count and a HyperLogLog sketch of customers for each day.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.6%.
    """
    # IDs are hashed first because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision)
    return (
        payments.filter("step IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(day_of_step().alias("day"))
        .agg(F.count("*").alias("txn_count"), sketch.alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct customer counts using only the daily sketches."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    is_current_day = F.col("age") == 0
    return (
        exploded.groupBy((F.col("day") + F.col("age")).alias("day"))
        .agg(
            F.max(F.when(is_current_day, F.col("txn_count"))).alias("txn_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("customers"))).alias(
                "daily_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "weekly_customers"
            ),
        )
        .filter(F.isnotnull("txn_count"))
    )


def estimate_amount_quantiles(
    payments: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of finite amounts per type. Each is an observed amount with rank error up to ~n / accuracy."""
    estimates = (
        payments.filter(finite_or_null("amount").isNotNull())
        .groupBy("type")
        .agg(
            F.count("*").alias("txn_count"),
            F.percentile_approx("amount", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    quantile_cols = (
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return estimates.select("type", "txn_count", *quantile_cols)
