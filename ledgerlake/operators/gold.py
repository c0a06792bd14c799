"""Gold reporting models. Each is defined once and can be built from a DataFrame or as SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum_sql


@dataclass(frozen=True)
class GoldModel:
    """An aggregation of a ``source`` table by ``key``, with a row ``count`` and the ``total`` of a ``money`` column."""

    name: str
    source: tuple[str, str]
    key: str
    count: str
    total: str
    money: str
    counts_fraud: bool = False

    @property
    def table(self) -> str:
        """The model's table name in the catalog and the warehouse."""
        return f"gold_{self.name}"

    @property
    def sql(self) -> str:
        """The SELECT statement that builds the model from its source table in the catalog."""
        return f"SELECT {self.key}, {', '.join(self._measures())} FROM {'_'.join(self.source)} GROUP BY {self.key}"

    def build(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Build the model from ``df``, which must have the source table's columns. ``extra_keys`` refine the grain."""
        return df.groupBy(*extra_keys, self.key).agg(*map(F.expr, self._measures()))

    def _measures(self) -> list[str]:
        measures = [
            f"count(*) AS {self.count}",
            f"{money_sum_sql(self.money)} AS {self.total}",
        ]
        return (
            [*measures, "count_if(fraud_flag = 'Yes') AS fraud_count"]
            if self.counts_fraud
            else measures
        )


DAILY_VOLUME = GoldModel(
    "daily_volume",
    source=("silver", "payments"),
    key="type",
    count="txn_count",
    total="txn_amount",
    money="amount",
    counts_fraud=True,
)
FRAUD_SUMMARY = GoldModel(
    "fraud_summary",
    source=("silver", "fraud_alerts"),
    key="type",
    count="alert_count",
    total="alert_amount",
    money="amount",
)
ACCOUNT_BALANCES = GoldModel(
    "account_balances",
    source=("bronze", "accounts"),
    key="account_type",
    count="account_count",
    total="total_balance",
    money="balance",
)
GOLD_MODELS = (DAILY_VOLUME, FRAUD_SUMMARY, ACCOUNT_BALANCES)


def union_gold_tables(
    tables: Mapping[GoldModel, DataFrame], label_col: str
) -> DataFrame:
    """Union gold tables into a common schema, with each table's name in ``label_col``."""
    aligned_dfs = [
        df.select(
            F.lit(model.table).alias(label_col),
            F.col(model.key).alias("group_value"),
            F.col(model.count).alias("row_count"),
            F.col(model.total).alias("total"),
            (
                F.col("fraud_count") if model.counts_fraud else F.lit(None).cast("long")
            ).alias("fraud_count"),
        )
        for model, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, aligned_dfs)


def row_counts(tables: Mapping[GoldModel, DataFrame]) -> DataFrame:
    """Return the name (``model``) and row count (``rows``) of each gold table."""
    counts = [
        df.agg(F.lit(model.table).alias("model"), F.count("*").alias("rows"))
        for model, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
