"""Fraud reports, customer behaviour analysis, sampling and approximate aggregates over payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import customers, fraud, sampling, sketches
from ledgerlake.queries.sql_parts import (
    DAY_EXPR,
    RISKY_TYPE_PREDICATE,
    SILVER_CTE,
    total,
)
from ledgerlake.runtime import overwrite_parquet, new_scratch_path
from ledgerlake.sources.inputs import read_table


def fraud_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rule's precision, recall and missed fraud amount at seven amount thresholds.

    Shows the trade-off between false positives and detected fraud when moving the threshold from 8000.
    """
    return fraud.build_rule_scorecard(read_table(spark, data_dir, "payments"))


FRAUD_RULE_SCORECARD_SQL = f"""
WITH {SILVER_CTE},
judged AS (
    SELECT threshold, is_fraud, amount, coalesce({RISKY_TYPE_PREDICATE} AND new_balance = 0 AND amount > threshold, false) AS fired
    FROM (SELECT unnest([1000, 2000, 4000, 8000, 16000, 32000, 64000])::BIGINT AS threshold)
    LEFT JOIN silver ON is_fraud IN (0, 1))
SELECT threshold,
       count(*) FILTER (fired AND is_fraud = 1) AS true_positives,
       count(*) FILTER (fired AND is_fraud = 0) AS false_positives,
       count(*) FILTER (NOT fired AND is_fraud = 1) AS false_negatives,
       count(*) FILTER (NOT fired AND is_fraud = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       coalesce({total("amount", "FILTER (NOT fired AND is_fraud = 1)")}, 0) AS missed_amount
FROM judged GROUP BY threshold"""


def alert_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers per day by total flagged amount.

    Sets priorities for analysts, who cannot review every alert. Ties are broken by ascending customer ID.
    """
    return fraud.build_review_queue(
        fraud.find_alerts(read_table(spark, data_dir, "payments"))
    )


ALERT_REVIEW_QUEUE_SQL = f"""
WITH {SILVER_CTE},
totals AS (
    SELECT {DAY_EXPR} AS day, customer_id, count(*) AS alert_count, {total("amount")} AS alert_amount,
           min(step) AS first_step
    FROM silver WHERE fraud_flag = 'Yes' AND step IS NOT NULL AND customer_id IS NOT NULL GROUP BY day, customer_id)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(alert_amount, 2) DESC NULLS LAST, customer_id) AS rank,
       customer_id, alert_count, alert_amount, first_step
FROM totals QUALIFY rank <= 20"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer made three or more transfers or cash-outs just under the alert threshold.

    Splitting a payment (structuring) is the simplest way to evade the rule, which evaluates payments individually.
    """
    return fraud.find_split_payments(read_table(spark, data_dir, "payments"))


SPLIT_PAYMENTS_SQL = f"""
SELECT customer_id, {DAY_EXPR} AS day, count(*) AS txn_count, {total("amount")} AS txn_amount,
       min(step) AS first_step, max(step) AS last_step
FROM (SELECT DISTINCT * FROM payments)
WHERE {RISKY_TYPE_PREDICATE} AND amount BETWEEN 6000 AND 8000 AND customer_id IS NOT NULL AND step IS NOT NULL
GROUP BY customer_id, day HAVING count(*) >= 3"""


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's payments and alerts for case review.

    The median is exact, and ``main_type`` is the customer's most frequent payment type.
    """
    return customers.build_risk_profiles(read_table(spark, data_dir, "payments"))


CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT customer_id, count(*) AS txn_count, {total("amount")} AS txn_amount, median(amount) AS median_amount,
       count(DISTINCT {DAY_EXPR}) AS active_days,
       first(type ORDER BY of_type DESC, type) FILTER (type IS NOT NULL) AS main_type,
       count(*) FILTER (fraud_flag = 'Yes') AS alert_count, max(step) FILTER (fraud_flag = 'Yes') AS last_alert_step
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, type) AS of_type FROM silver)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 24-hour payment count and amount for every hour with a payment.

    A spike after long inactivity (see ``hours_since_previous``) is typical of account takeover.
    """
    return customers.velocity(read_table(spark, data_dir, "payments"))


CUSTOMER_VELOCITY_SQL = f"""
WITH hourly AS (
    SELECT customer_id, step, count(*) AS n, {total("amount")} AS amount FROM payments
    WHERE customer_id IS NOT NULL AND step IS NOT NULL AND isfinite(amount) AND amount > 0 GROUP BY customer_id, step)
SELECT own.customer_id, own.step, own.n AS txn_count,
       (sum(earlier.n) FILTER (earlier.step > own.step - 24))::BIGINT AS count_24h,
       {total("earlier.amount", "FILTER (earlier.step > own.step - 24)")} AS amount_24h,
       min(nullif(own.step - earlier.step, 0)) AS hours_since_previous
FROM hourly own JOIN hourly earlier ON earlier.customer_id = own.customer_id AND earlier.step <= own.step
GROUP BY own.customer_id, own.step, own.n"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are unusually large for the customer.

    ``score`` is the number of median absolute deviations above the customer's median. Scores over 20 are reported
    for customers with at least ten payments.
    """
    return customers.find_amount_outliers(read_table(spark, data_dir, "payments"))


AMOUNT_OUTLIERS_SQL = """
WITH paid AS (SELECT * FROM payments WHERE customer_id IS NOT NULL AND isfinite(amount) AND amount > 0),
medians AS (SELECT customer_id, median(amount) AS median_amount FROM paid GROUP BY customer_id HAVING count(*) >= 10),
spreads AS (
    SELECT customer_id, median_amount, median(abs(amount - median_amount)) AS spread
    FROM paid JOIN medians USING (customer_id) GROUP BY customer_id, median_amount)
SELECT customer_id, step, type, amount, median_amount, (amount - median_amount) / spread AS score
FROM paid JOIN spreads USING (customer_id) WHERE spread >= 0.001 AND round(score, 6) > 20"""


def inject_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject 250 synthetic fraud cases into the payments to test fraud controls.

    The cases are marked by ``injected`` and are deterministic for a given input.
    """
    return sampling.inject_fraud(read_table(spark, data_dir, "payments"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample containing all alerts and about 1% of other payments.

    Sums weighted by ``weight`` estimate population totals. The sample is deterministic, so auditors can reproduce it.
    """
    return sampling.audit_sample(read_table(spark, data_dir, "payments"))


def flag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event fraud rule, which flags a deterministic 15% of large transfers and cash-outs.

    Events have no balance or label, so the batch rule cannot be applied to them.
    """
    flagged = fraud.flag_events(read_table(spark, data_dir, "payment_events"))
    return flagged.select("event_id", "eligible", "fraud_flag").distinct()


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active customers from persisted daily sketches.

    Sketches are mergeable, so weekly counts do not require rescanning payments.
    """
    daily = sketches.daily_customer_sketches(read_table(spark, data_dir, "payments"))
    return sketches.estimate_active_customers(
        overwrite_parquet(daily, new_scratch_path(spark, "daily_customers"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per payment type.

    The quantiles indicate how many payments an alert threshold would affect.
    """
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "payments"))
