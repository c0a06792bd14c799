"""Synthetic input tables for demos at any scale. The same seed produces the same rows on any cluster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.draws import DeterministicRandom
from ledgerlake.functions.times import FIRST_STEP_START, SECOND
from ledgerlake.operators.fraud import flag_events
from ledgerlake.operators.sampling import INJECTED_CASES, inject_fraud
from ledgerlake.runtime import from_records
from ledgerlake.schemas import EVENTS, PAYMENT_TYPES, PAYMENTS, POLICY_FILES

# Sample data distributions: payment type proportions, (mu, sigma) of the log-normal amounts,
# and the values that accounts and transactions cycle through.
TYPE_SHARES = {
    "CASH_IN": 0.22,
    "CASH_OUT": 0.35,
    "DEBIT": 0.05,
    "PAYMENT": 0.28,
    "TRANSFER": 0.10,
}
PAYMENT_AMOUNT_PARAMS = (6.2, 1.2)
OPENING_BALANCE_PARAMS = (8.0, 1.4)
TRANSACTION_AMOUNT_PARAMS = (3.8, 0.9)
ACCOUNT_TYPES = ("checking", "savings", "credit")
DESCRIPTIONS = ("Payroll", "Groceries", "ATM", "Gas", "Rent", "Transfer")
LAST_STEP = 399
CUSTOMER_COUNT = 4000
STATEMENT_DAYS = 60
PAYMENT_ROWS = 15_000
ACCOUNT_ROWS = 25
EVENT_ROWS = 20

SAMPLE_POLICIES = {
    "alert_handling.md": "# Alert handling\n\nA payment is flagged as fraud when a large transfer or cash-out "
    "leaves nothing in the account. Work the review queue from the top before the day ends.",
    "screen_privacy.md": "# Screen privacy\n\nScreens show only the last four characters of an account number.",
    "daily_figures.md": "# Daily figures\n\nThe morning summary quotes the headline counts of the gold layer.",
}


def generate_sample_tables(
    spark: SparkSession, today: date, scale: int = 1
) -> dict[str, DataFrame]:
    """Generate all input tables for the batch and event jobs, keyed by table name."""
    accounts = generate_accounts(spark, ACCOUNT_ROWS * scale)
    policies = [{"file": file, "text": text} for file, text in SAMPLE_POLICIES.items()]
    return {
        "payments": generate_payments(
            spark, PAYMENT_ROWS * scale, customers=CUSTOMER_COUNT * scale
        ),
        "accounts": accounts,
        "bank_transactions": generate_transactions(accounts, today),
        "payment_events": generate_events(
            generate_rate_rows(spark, EVENT_ROWS * scale), CUSTOMER_COUNT * scale
        ),
        "policy_files": from_records(spark, policies, POLICY_FILES),
    }


def generate_payments(
    spark: SparkSession,
    num_rows: int = PAYMENT_ROWS,
    num_frauds: int = INJECTED_CASES,
    customers: int = CUSTOMER_COUNT,
    seed: int = 42,
) -> DataFrame:
    """Generate random payments, ``num_frauds`` of which are labelled as fraud."""
    rng = DeterministicRandom(seed, ["id"])
    payments = spark.range(num_rows).withColumns(
        {
            "step": rng.integer("step", 1, LAST_STEP),
            "type": rng.choice("type", TYPE_SHARES),
            "amount": _random_amount(rng, "amount", PAYMENT_AMOUNT_PARAMS),
            "customer_id": _random_customer_id(rng, customers),
            "old_balance": _random_amount(rng, "balance", OPENING_BALANCE_PARAMS),
            "is_fraud": F.lit(0).cast("long"),
        }
    )
    new_balance = F.greatest(
        F.round(F.col("old_balance") - F.col("amount"), 2), F.lit(0.0)
    )
    return inject_fraud(
        payments.withColumn("new_balance", new_balance), num_frauds, seed
    ).select(PAYMENTS.names)


def generate_accounts(spark: SparkSession, num_rows: int = ACCOUNT_ROWS) -> DataFrame:
    row_id = F.col("id")
    return spark.range(num_rows).select(
        F.format_string("acct-%03d", row_id).alias("account_id"),
        F.format_string("Member %d", row_id + 1).alias("member_name"),
        _cycle_values(ACCOUNT_TYPES, row_id).alias("account_type"),
        (1200 + 375.5 * row_id).alias("balance"),
        F.lit("Sample Bank").alias("bank"),
        F.lit("Springfield").alias("city"),
        F.lit("VA").alias("state"),
    )


def generate_transactions(
    accounts: DataFrame, end_date: date, per_account: int = 32, seed: int = 7
) -> DataFrame:
    """Generate ``per_account`` transactions for each account over the statement period ending on ``end_date``."""
    rng = DeterministicRandom(seed, ["account_id", "number"])
    numbered = accounts.select(
        "account_id",
        F.explode(F.sequence(F.lit(0), F.lit(per_account - 1))).alias("number"),
    )
    return numbered.select(
        F.format_string("txn-%s-%04d", "account_id", "number").alias("transaction_id"),
        "account_id",
        F.date_sub(
            F.lit(end_date), rng.integer("age", 0, STATEMENT_DAYS - 1).cast("int")
        ).alias("date"),
        _cycle_values(DESCRIPTIONS, F.col("number")).alias("description"),
        _random_amount(rng, "amount", TRANSACTION_AMOUNT_PARAMS).alias("amount"),
    )


def generate_rate_rows(
    spark: SparkSession, num_rows: int, start: datetime = FIRST_STEP_START
) -> DataFrame:
    """Generate one row per second, like Spark's ``rate`` source: an incrementing ``value`` and a ``timestamp``."""
    timestamp = F.timestamp_micros(F.unix_micros(F.lit(start)) + F.col("id") * SECOND)
    return spark.range(num_rows).select(
        F.col("id").alias("value"), timestamp.alias("timestamp")
    )


def generate_events(
    rate_df: DataFrame, customers: int = CUSTOMER_COUNT, seed: int = 42
) -> DataFrame:
    """Generate one event per row of ``rate_df``, which comes from ``generate_rate_rows`` or a ``rate`` stream."""
    rng = DeterministicRandom(seed, ["value", "timestamp"])
    digest = F.md5(F.concat_ws(":", F.lit(seed), "value", F.unix_micros("timestamp")))
    utc_time = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("timestamp"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    events = rate_df.select(
        F.regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        ).alias("event_id"),
        F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("+00:00")).alias(
            "event_ts"
        ),
        _cycle_values(PAYMENT_TYPES, rng.bits("type")).alias("type"),
        _random_amount(rng, "amount", PAYMENT_AMOUNT_PARAMS).alias("amount"),
        _random_customer_id(rng, customers).alias("customer_id"),
    )
    return flag_events(events, seed).select(EVENTS.names)


def _random_amount(
    rng: DeterministicRandom, label: str, lognormal_params: tuple[float, float]
) -> Column:
    return F.rint(rng.lognormal(label, *lognormal_params) * 100) / 100


def _random_customer_id(rng: DeterministicRandom, customers: int) -> Column:
    return F.concat(
        F.lit("C"), rng.integer("customer", 100_000, 100_000 + customers - 1)
    )


def _cycle_values(values: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(values)), F.pmod(index, F.lit(len(values))).cast("int"))
