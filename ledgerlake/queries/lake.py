"""Load the lake's layers and run the batch jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import gold
from ledgerlake.operators.fraud import find_alerts, flag_payments
from ledgerlake.plans import medallion
from ledgerlake.plans.batch import (
    BatchInputs,
    run_daily_refresh,
    read_raw_tables,
    run_batch,
)
from ledgerlake.queries.sql_parts import (
    GOLD_CTES,
    SILVER_CTE,
    finite_or_null,
    ranked_sql,
)
from ledgerlake.runtime import new_scratch_path
from ledgerlake.schemas import conform
from ledgerlake.sources.catalog import Catalog
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.lake import Lake, declared_schema

# Fixed run timestamp that keeps the results of the predefined jobs reproducible.
RUN_TIME = datetime(2026, 3, 19, tzinfo=UTC)


def batch_lakehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job with a publish directory and no warehouse, and return its summary.

    The summary reports load counts, which optional steps ran and how many quality checks passed.
    """
    inputs = BatchInputs.from_folder(spark, data_dir)
    return run_batch(
        inputs,
        Lake.scratch(spark),
        publish_to=new_scratch_path(spark, "published"),
        run_time=RUN_TIME,
    )


BATCH_LAKEHOUSE_LOAD_SQL = f"""
WITH {GOLD_CTES}
SELECT count(*) AS payments,
       (SELECT count(*) FROM accounts) AS accounts,
       (SELECT count(*) FROM bank_transactions) AS bank_transactions,
       count(*) FILTER (fraud_flag = 'Yes') AS fraud_alerts,
       (SELECT count(*) FROM policy_files WHERE ends_with(file, '.md')) AS policy_docs,
       'uploaded' AS publish_status, 13::BIGINT AS published_outputs,
       'ok' AS query_status, (SELECT count(*) FROM gold_daily_volume) AS query_rows,
       'skipped' AS warehouse_status,
       1 + 2 * (count(*) > 0)::BIGINT + (count(*) FILTER (amount <= 0) = 0)::BIGINT AS quality_passed,
       4::BIGINT AS quality_total
FROM silver"""


def daily_refresh_with_retry(
    spark: SparkSession, data_dir: str, fail_after: str = "silver"
) -> DataFrame:
    """Run the daily refresh, injecting one failure after the ``fail_after`` step to test recovery on retry.

    The report (volume per type, by descending amount) must match that of an uninterrupted run.
    """
    pending_failures = {fail_after}

    def fail_once(step: str) -> None:
        if step in pending_failures:
            pending_failures.remove(step)
            raise InterruptedError(f"recovery drill after the {step} step")

    tables = read_raw_tables(spark, data_dir)
    lake = Lake.scratch(spark)
    catalog = Catalog.scratch(spark)
    return run_daily_refresh(
        tables, lake, catalog, retry_delay_seconds=0, after_step=fail_once
    )


DAILY_REFRESH_WITH_RETRY_SQL = f"WITH {GOLD_CTES} " + ranked_sql(
    "FROM gold_daily_volume", "round(txn_amount, 2)"
)


def managed_medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers as managed tables and return the row count of each gold table.

    Intended for teams that query tables by name and let the catalog manage storage locations.
    """
    return gold.row_counts(
        medallion.rebuild_managed_gold(_build_managed_tables(spark, data_dir))
    )


MANAGED_MEDALLION_BUILD_SQL = f"""
WITH {GOLD_CTES}
SELECT model, count(row_count) AS "rows" FROM models LEFT JOIN gold USING (model) GROUP BY model"""


def gold_models_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables from their SQL definitions, rebuild them in place, and return all rows.

    The three tables are unioned into a common schema, with ``model`` identifying the source table.
    The rebuild must fully overwrite the first build.
    """
    catalog = _build_managed_tables(spark, data_dir)
    medallion.rebuild_managed_gold(catalog)
    return gold.union_gold_tables(medallion.rebuild_managed_gold(catalog), "model")


GOLD_MODELS_REBUILD_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold"


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fraud flag to each raw payment, then write and return the silver payments table.

    All fraud reports use this flag so that they share one definition of an alert.
    """
    return Lake.scratch(spark).replace(
        "silver", "payments", flag_payments(read_table(spark, data_dir, "payments"))
    )


FLAG_FRAUD_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all flagged payments.

    This is the analysts' daily worklist, so it has no row limit and includes alerts with a null customer or amount.
    """
    return Lake.scratch(spark).replace(
        "silver", "fraud_alerts", find_alerts(read_table(spark, data_dir, "payments"))
    )


FRAUD_ALERTS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE fraud_flag = 'Yes'"


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform bank transactions to the catalog's declared schema.

    Dates become ``yyyy-MM-dd`` strings and NaN becomes null, for compatibility with every engine that reads the lake.
    """
    return conform(
        read_table(spark, data_dir, "bank_transactions"),
        declared_schema("bronze", "bank_transactions"),
    )


CONFORM_TYPES_SQL = f"""
SELECT transaction_id, account_id, strftime(date, '%Y-%m-%d') AS date, description, {finite_or_null("amount")} AS amount
FROM bank_transactions"""


def account_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze accounts twice and return all rows. The second load must overwrite the first."""
    lake = Lake.scratch(spark)
    accounts = read_table(spark, data_dir, "accounts")
    for _ in range(2):
        lake.replace("bronze", "accounts", accounts)
    return lake.read("bronze", "accounts")


ACCOUNT_LISTING_SQL = "SELECT * FROM accounts"


def gold_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the payment count, total amount and alert count per payment type.

    "Daily" refers to the refresh schedule: the table covers all payments and has no day column.
    """
    return _write_gold_table(
        gold.DAILY_VOLUME, flag_payments(read_table(spark, data_dir, "payments"))
    )


GOLD_DAILY_VOLUME_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold_daily_volume"


def gold_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alert count and total flagged amount per payment type.

    Types without alerts are omitted.
    """
    return _write_gold_table(
        gold.FRAUD_SUMMARY, find_alerts(read_table(spark, data_dir, "payments"))
    )


GOLD_FRAUD_SUMMARY_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold_fraud_summary"


def gold_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account count and total balance per account type.

    Balances are summed as is; credit account balances are not negated.
    """
    return _write_gold_table(
        gold.ACCOUNT_BALANCES, read_table(spark, data_dir, "accounts")
    )


GOLD_ACCOUNT_BALANCES_SQL = f"WITH {GOLD_CTES} SELECT * FROM gold_account_balances"


def _write_gold_table(model: gold.GoldModel, source: DataFrame) -> DataFrame:
    return Lake.scratch(source.sparkSession).replace(
        "gold", model.name, model.build(source)
    )


def _build_managed_tables(spark: SparkSession, data_dir: str) -> Catalog:
    catalog = Catalog.scratch(spark)
    medallion.load_managed_tables(
        catalog,
        *(read_table(spark, data_dir, name) for name in ("payments", "accounts")),
    )
    return catalog
