"""The fraud detection rule and the reports analysts use to review alerts and tune it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.draws import DeterministicRandom
from ledgerlake.functions.money import is_above, money_sum, nullify_non_finite
from ledgerlake.functions.times import day_of_step
from ledgerlake.runtime import from_records
from ledgerlake.schemas import PAYMENTS

# Fraud policy: the outbound payment types, the amount above which they are suspicious, and the
# fraction of suspicious stream events to flag.
RISKY_TYPES = ("TRANSFER", "CASH_OUT")
ALERT_THRESHOLD = 8000
EVENT_FLAG_RATE = 0.15

SCORECARD_THRESHOLDS = (1000, 2000, 4000, 8000, 16000, 32000, 64000)


def is_large_and_risky(limit: float = ALERT_THRESHOLD) -> Column:
    return F.col("type").isin(*RISKY_TYPES) & is_above("amount", limit)


def matches_fraud_rule(limit: float = ALERT_THRESHOLD) -> Column:
    """Match transfers and cash-outs above ``limit`` that leave a zero balance. Null if the result is unknown."""
    return is_large_and_risky(limit) & (F.col("new_balance") == 0)


def is_alert(limit: float = ALERT_THRESHOLD) -> Column:
    """Check whether a payment is labelled as fraud, matches the fraud rule, or both."""
    return (F.col("is_fraud") == 1) | matches_fraud_rule(limit)


def is_flagged() -> Column:
    return F.col("fraud_flag") == "Yes"


def is_labelled() -> Column:
    return F.col("is_fraud").isin(0, 1)


def flag_payments(payments: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """Build silver payments: set ``fraud_flag`` from the fraud label or rule, and nullify non-finite numbers."""
    return nullify_non_finite(
        payments.withColumn("fraud_flag", _yes_or_no(is_alert(limit)))
    )


def find_alerts(payments: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """Return only the flagged rows of ``flag_payments``, filtering first to allow predicate pushdown."""
    return flag_payments(payments.filter(is_alert(limit)), limit)


def flag_events(
    events: DataFrame,
    seed: int = 42,
    rate: float = EVENT_FLAG_RATE,
    limit: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Flag a random sample of the ``eligible`` events, since events have no balance or fraud label to check.

    Sampling depends only on the seed and event ID, so replays and streaming runs produce the same flags.
    """
    events = events.withColumn("eligible", is_large_and_risky(limit).eqNullSafe(True))
    is_sampled = DeterministicRandom(seed, ["event_id"]).uniform("flag") < rate
    return events.withColumn("fraud_flag", _yes_or_no(F.col("eligible") & is_sampled))


def build_rule_scorecard(
    payments: DataFrame, thresholds: Sequence[int] = SCORECARD_THRESHOLDS
) -> DataFrame:
    """Evaluate the fraud rule against the labels at each threshold, in a single pass over the payments."""
    thresholds = sorted(thresholds)
    # A match at one threshold implies a match at all lower ones, so the count identifies which ones matched.
    match_count = sum(
        F.when(matches_fraud_rule(threshold), 1).otherwise(0)
        for threshold in thresholds
    )
    totals = (
        payments.filter(is_labelled())
        .groupBy(
            (F.col("is_fraud") == 1).alias("fraud"), match_count.alias("limits_passed")
        )
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("amount"))
    )
    # A zero-count row keeps every threshold in the scorecard, even when there are no payments.
    placeholder = from_records(payments.sparkSession, [{"payments": 0}], totals.schema)
    indexed_thresholds = F.posexplode(F.lit(thresholds).cast("array<bigint>")).alias(
        "index", "threshold"
    )
    is_match = F.col("limits_passed") > F.col("index")
    is_fraud = F.col("fraud")

    def count_payments(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("payments")).otherwise(0))

    return (
        totals.unionByName(placeholder)
        .select("*", indexed_thresholds)
        .withColumn("missed", F.when(~is_match & is_fraud, F.col("amount")))
        .groupBy("threshold")
        .agg(
            count_payments(is_match & is_fraud).alias("true_positives"),
            count_payments(is_match & ~is_fraud).alias("false_positives"),
            count_payments(~is_match & is_fraud).alias("false_negatives"),
            count_payments(~is_match & ~is_fraud).alias("true_negatives"),
            F.try_divide(
                count_payments(is_match & is_fraud), count_payments(is_match)
            ).alias("precision"),
            F.try_divide(
                count_payments(is_match & is_fraud), count_payments(is_fraud)
            ).alias("recall"),
            F.zeroifnull(money_sum("missed")).alias("missed_amount"),
        )
    )


def build_review_queue(alerts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` customers by total flagged amount for each day."""
    totals = (
        alerts.filter("step IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(day_of_step().alias("day"), "customer_id")
        .agg(
            F.count("*").alias("alert_count"),
            money_sum("amount").alias("alert_amount"),
            F.min("step").alias("first_step"),
        )
    )
    # Spark applies the rank filter in each task before the shuffle, so no task receives all of a day's customers.
    rank_window = Window.partitionBy("day").orderBy(
        F.round("alert_amount", 2).desc_nulls_last(), "customer_id"
    )
    queue = totals.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    return queue.select(
        "day",
        F.col("rank").cast("long"),
        "customer_id",
        "alert_count",
        "alert_amount",
        "first_step",
    )


def find_split_payments(
    payments: DataFrame,
    min_amount: float = 6000,
    limit: float = ALERT_THRESHOLD,
    min_payments: int = 3,
) -> DataFrame:
    """Find customer-days with several transfers or cash-outs just under ``limit``. Duplicate rows count once."""
    near_limit = payments.filter(
        F.col("type").isin(*RISKY_TYPES) & F.col("amount").between(min_amount, limit)
    )
    return (
        near_limit.filter("step IS NOT NULL AND customer_id IS NOT NULL")
        .select(PAYMENTS.names)
        .distinct()
        .groupBy("customer_id", day_of_step().alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            money_sum("amount").alias("txn_amount"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        .filter(F.col("txn_count") >= min_payments)
    )


def _yes_or_no(condition: Column) -> Column:
    return F.when(condition, "Yes").otherwise("No")
