"""Reporting queries for dashboards and ad hoc analysis."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.money import money_sum_sql
from ledgerlake.operators import reports
from ledgerlake.operators.fraud import find_alerts, flag_payments
from ledgerlake.operators.gold import DAILY_VOLUME, FRAUD_SUMMARY
from ledgerlake.queries.sql_parts import (
    GOLD_CTES,
    SILVER_CTE,
    finite_or_null,
    ranked_sql,
    total,
)
from ledgerlake.runtime import for_each
from ledgerlake.sources.catalog import DEFAULT_TIME_LIMIT_SECONDS, Catalog
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.lake import Lake

# Pre-aggregate transactions so that even a high-volume account contributes only one row to the join.
ACTIVITY_BY_ACCOUNT_TYPE_STATEMENT = f"""
WITH per_account AS (
    SELECT account_id, count(*) AS transactions, {money_sum_sql("amount")} AS amount,
           count_if(amount > :limit AND amount < double('inf')) AS large
    FROM bronze_bank_transactions GROUP BY account_id)
SELECT account_type, sum(transactions) AS txn_count, {money_sum_sql("amount")} AS txn_amount, sum(large) AS large_count
FROM per_account LEFT JOIN bronze_accounts USING (account_id)
GROUP BY account_type"""


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments, accounts, bank transactions and fraud alerts in the lake.

    These KPIs feed the daily finance summary. A missing table has a count of 0.
    """
    tables = {
        ("silver", "payments"): flag_payments(read_table(spark, data_dir, "payments")),
        **_read_bronze_account_tables(spark, data_dir),
    }
    return reports.kpis(_build_lake(spark, tables))


KPIS_SQL = f"""
WITH {SILVER_CTE}
SELECT count(*) AS payments, (SELECT count(*) FROM accounts) AS accounts,
       (SELECT count(*) FROM bank_transactions) AS bank_transactions,
       count(*) FILTER (fraud_flag = 'Yes') AS fraud_alerts
FROM silver"""


def amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount per payment type.

    Provides the data for the dashboard chart.
    """
    return reports.amount_by_type(read_table(spark, data_dir, "payments"))


AMOUNT_BY_TYPE_SQL = (
    f"SELECT type, {total('amount')} AS total_amount FROM payments GROUP BY type"
)


def volume_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default report: the gold volume table ranked by descending amount."""
    volume_df = DAILY_VOLUME.build(
        flag_payments(read_table(spark, data_dir, "payments"))
    )
    return reports.run_saved_query(
        _build_catalog(spark, {("gold", DAILY_VOLUME.name): volume_df}), "gold_volume"
    )


VOLUME_RANKED_SQL = f"WITH {GOLD_CTES} " + ranked_sql(
    "FROM gold_daily_volume", "round(txn_amount, 2)"
)


def silver_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and alerts per type from the catalog's silver payments, ranked by descending amount.

    No gold table is read, so the result is current even when gold is stale and can be used to validate it.
    """
    silver_df = flag_payments(read_table(spark, data_dir, "payments"))
    return reports.run_saved_query(
        _build_catalog(spark, {("silver", "payments"): silver_df}), "silver_volume"
    )


SILVER_PAYMENT_VOLUME_SQL = VOLUME_RANKED_SQL


def fraud_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold fraud summary table ranked by descending alert amount."""
    summary_df = FRAUD_SUMMARY.build(
        find_alerts(read_table(spark, data_dir, "payments"))
    )
    return reports.run_saved_query(
        _build_catalog(spark, {("gold", FRAUD_SUMMARY.name): summary_df}), "gold_fraud"
    )


FRAUD_RANKED_SQL = f"WITH {GOLD_CTES} " + ranked_sql(
    "FROM gold_fraud_summary", "round(alert_amount, 2)"
)


def payments_preview(
    spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` silver payments, ordered by all columns.

    Payments have no primary key, so this ordering keeps the preview deterministic regardless of file layout.
    """
    return reports.preview(flag_payments(read_table(spark, data_dir, "payments")), n)


_PAYMENT_POSITION = "row_number() OVER (ORDER BY step, type, amount, customer_id, old_balance, new_balance, is_fraud)"

PAYMENTS_PREVIEW_SQL = f"WITH {SILVER_CTE} SELECT {_PAYMENT_POSITION} AS position, * FROM silver QUALIFY position <= 50"


def alerts_preview(
    spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` fraud alerts, ordered by all columns.

    The alert filter is applied before the limit, so the page is full whenever enough alerts exist.
    """
    return reports.preview(find_alerts(read_table(spark, data_dir, "payments")), n)


ALERTS_PREVIEW_SQL = f"""
WITH {SILVER_CTE}
SELECT {_PAYMENT_POSITION} AS position, * FROM silver WHERE fraud_flag = 'Yes' QUALIFY position <= 50"""


def transactions_preview(
    spark: SparkSession, data_dir: str, n: int = reports.MAX_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` bank transactions ordered by ID, as listed on the dashboard."""
    return reports.preview(
        read_table(spark, data_dir, "bank_transactions"), n, ["transaction_id"]
    )


TRANSACTIONS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY transaction_id) AS position, * FROM bank_transactions QUALIFY position <= 200"""


def sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = ACTIVITY_BY_ACCOUNT_TYPE_STATEMENT,
    parameters: Mapping[str, Any] | None = None,
    time_limit_seconds: float = DEFAULT_TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Run an ad hoc SQL statement against the bronze accounts and transactions tables.

    A statement that is invalid or times out raises an error with the reason. The default statement reports activity
    per account type and groups transactions with no matching account under a null type.
    """
    catalog = _build_catalog(spark, _read_bronze_account_tables(spark, data_dir))
    return catalog.run(
        statement, parameters or {"limit": 1000}, time_limit_seconds
    ).rows_or_raise()


SQL_QUERY_SQL = f"""
SELECT account_type, count(*) AS txn_count, {total("amount")} AS txn_amount,
       count(*) FILTER ({finite_or_null("amount")} > 1000) AS large_count
FROM bank_transactions LEFT JOIN accounts USING (account_id) GROUP BY account_type"""


def _read_bronze_account_tables(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, str], DataFrame]:
    return {
        ("bronze", name): read_table(spark, data_dir, name)
        for name in ("accounts", "bank_transactions")
    }


def _build_lake(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> Lake:
    lake = Lake.scratch(spark)
    for_each(lambda key: lake.replace(*key, tables[key]), tables)
    return lake


def _build_catalog(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> Catalog:
    lake = _build_lake(spark, tables)
    catalog = Catalog.scratch(spark)
    for layer, name in tables:
        catalog.register_lake_table(lake, layer, name)
    return catalog
