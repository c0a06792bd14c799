"""Reports for dashboards and analysts: KPIs, table previews and saved queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum, money_sum_sql
from ledgerlake.operators.fraud import is_flagged
from ledgerlake.operators.gold import DAILY_VOLUME, FRAUD_SUMMARY
from ledgerlake.sources.catalog import LANDING_TABLE, Catalog
from ledgerlake.sources.lake import Lake

DEFAULT_PREVIEW_ROWS = 50
MAX_PREVIEW_ROWS = 200


def _ranked_sql(relation: str, measure: str) -> str:
    """Build SQL that ranks a relation with one row per payment type by ``measure``, descending."""
    position = f"bigint(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, type NULLS LAST))"
    return f"SELECT {position} AS position, * FROM {relation} ORDER BY position"


_EVENT_VOLUME_SQL = (
    f"SELECT type, count(*) AS event_count, {money_sum_sql('amount')} AS event_amount "
    f"FROM {LANDING_TABLE} GROUP BY type"
)
SAVED_QUERIES = {
    "gold_volume": _ranked_sql(DAILY_VOLUME.table, "round(txn_amount, 2)"),
    "gold_fraud": _ranked_sql(FRAUD_SUMMARY.table, "round(alert_amount, 2)"),
    "silver_volume": _ranked_sql(f"({DAILY_VOLUME.sql})", "round(txn_amount, 2)"),
    "stream_volume": _ranked_sql(f"({_EVENT_VOLUME_SQL})", "event_count"),
}
DEFAULT_QUERY = "gold_volume"


def run_saved_query(catalog: Catalog, name: str = DEFAULT_QUERY) -> DataFrame:
    """Run one of ``SAVED_QUERIES`` on the catalog's tables."""
    if name not in SAVED_QUERIES:
        raise ValueError(
            f"There is no saved query {name!r}. Choose from: {', '.join(SAVED_QUERIES)}."
        )
    return catalog.sql(SAVED_QUERIES[name])


def kpis(lake: Lake) -> DataFrame:
    """Return a single row with the lake's payment, account, bank transaction and fraud alert counts."""
    counts = [
        lake.read("silver", "payments").agg(
            F.count("*").alias("payments"),
            F.count_if(is_flagged()).alias("fraud_alerts"),
        ),
        lake.read("bronze", "accounts").agg(F.count("*").alias("accounts")),
        lake.read("bronze", "bank_transactions").agg(
            F.count("*").alias("bank_transactions")
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    names = ("payments", "accounts", "bank_transactions", "fraud_alerts")
    return combined.agg(*(F.max(name).alias(name) for name in names))


def amount_by_type(payments: DataFrame) -> DataFrame:
    return payments.groupBy("type").agg(money_sum("amount").alias("total_amount"))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` (default: all columns), nulls last. Each task emits at most ``n``."""
    return df.orderBy(*map(F.asc_nulls_last, order_by or df.columns)).limit(n)


def preview(
    df: DataFrame, n: int = DEFAULT_PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_rows`` with a row number in the ``position`` column."""
    if not 1 <= n <= MAX_PREVIEW_ROWS:
        raise ValueError(f"A preview has 1 to {MAX_PREVIEW_ROWS} rows, not {n}.")
    position = F.row_number().over(
        Window.orderBy(*map(F.asc_nulls_last, order_by or df.columns))
    )
    return first_rows(df, n, order_by).select(
        position.cast("long").alias("position"), "*"
    )
