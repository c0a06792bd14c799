"""Schemas of the input and lake tables, shared by readers, writers and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlake.functions.money import nullify_non_finite

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns from ``base``, adding or overriding the columns in ``types``."""
    merged = {field.name: field.dataType for field in base or []} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

PAYMENTS = columns(
    step=LONG,
    type=TEXT,
    amount=DOUBLE,
    customer_id=TEXT,
    old_balance=DOUBLE,
    new_balance=DOUBLE,
    is_fraud=LONG,
)
FLAGGED_PAYMENTS = columns(PAYMENTS, fraud_flag=TEXT)
PAYMENT_CHANGES = columns(FLAGGED_PAYMENTS, cdc_op=TEXT, cdc_ts=TIMESTAMP)

ACCOUNTS = columns(
    account_id=TEXT,
    member_name=TEXT,
    account_type=TEXT,
    balance=DOUBLE,
    bank=TEXT,
    city=TEXT,
    state=TEXT,
)
ACCOUNT_ATTRIBUTES = tuple(ACCOUNTS.names[1:])
ACCOUNT_CHANGES = columns(ACCOUNTS, change_id=LONG, cdc_op=TEXT, cdc_ts=TIMESTAMP)

BANK_TRANSACTIONS = columns(
    transaction_id=TEXT, account_id=TEXT, date=DATE, description=TEXT, amount=DOUBLE
)

EVENTS = columns(
    event_id=TEXT,
    event_ts=TEXT,
    type=TEXT,
    amount=DOUBLE,
    customer_id=TEXT,
    fraud_flag=TEXT,
)
STREAM_RECORDS = columns(
    sequence_number=LONG,
    shard_id=TEXT,
    partition_key=TEXT,
    arrival_ts=TIMESTAMP,
    payload=TEXT,
)

POLICY_FILES = columns(file=TEXT, text=TEXT)
QUESTIONS = columns(question_id=LONG, question=TEXT)
STOP_WORDS = columns(word=TEXT)

INPUT_TABLES = {
    "payments": PAYMENTS,
    "payment_csv_lines": columns(file=TEXT, line_no=LONG, line=TEXT),
    "payment_events": EVENTS,
    "stream_records": STREAM_RECORDS,
    "accounts": ACCOUNTS,
    "account_changes": ACCOUNT_CHANGES,
    "bank_transactions": BANK_TRANSACTIONS,
    "policy_files": POLICY_FILES,
    "policy_revisions": columns(revision_id=LONG, file=TEXT, text=TEXT),
    "policy_questions": QUESTIONS,
    "stop_words": STOP_WORDS,
}

LAKE_TABLES = {
    ("bronze", "payments"): PAYMENTS,
    ("bronze", "accounts"): ACCOUNTS,
    ("bronze", "account_changes"): ACCOUNT_CHANGES,
    ("bronze", "bank_transactions"): columns(BANK_TRANSACTIONS, date=TEXT),
    ("silver", "payments"): FLAGGED_PAYMENTS,
    ("silver", "fraud_alerts"): FLAGGED_PAYMENTS,
    ("silver", "clean_payments"): PAYMENTS,
    ("silver", "accounts"): ACCOUNTS,
    ("silver", "account_history"): StructType(
        [
            *columns(account_id=TEXT, version=LONG),
            *ACCOUNTS[1:],
            *columns(valid_from=TIMESTAMP, valid_to=TIMESTAMP),
        ]
    ),
    ("gold", "daily_volume"): columns(
        type=TEXT, txn_count=LONG, txn_amount=DOUBLE, fraud_count=LONG
    ),
    ("gold", "fraud_summary"): columns(
        type=TEXT, alert_count=LONG, alert_amount=DOUBLE
    ),
    ("gold", "account_balances"): columns(
        account_type=TEXT, account_count=LONG, total_balance=DOUBLE
    ),
    ("gold", "quality_report"): columns(
        check_name=TEXT, table_name=TEXT, passed=BOOLEAN, value=LONG
    ),
    ("quarantine", "payments"): columns(PAYMENTS, reasons=TEXT),
    ("quarantine", "payment_lines"): columns(file=TEXT, line=TEXT, reason=TEXT),
}


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them. Raise ``ValueError`` if any are missing."""
    existing_columns = set(df.columns)
    missing = [name for name in schema.names if name not in existing_columns]
    if missing:
        raise ValueError(f"Declared columns are missing: {', '.join(missing)}")
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema`` and replace NaN and infinity with null, for compatibility with other engines."""
    return nullify_non_finite(cast_to_schema(df, schema))
