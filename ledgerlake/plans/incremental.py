"""Incrementally maintained tables. Loads are identified by name, and replaying a load is a no-op."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.functions.money import (
    cents,
    amount_from_parts,
    money_sum,
    remainder,
    nullify_non_finite,
)
from ledgerlake.functions.times import day_of_step
from ledgerlake.operators.accounts import deduplicate_transactions, with_known_account
from ledgerlake.operators.changes import (
    DELETE,
    change_sort_key,
    drop_deleted_accounts,
    is_known_operation,
    latest_changes,
    snapshot_as_changes,
)
from ledgerlake.operators.fraud import flag_payments
from ledgerlake.operators.gold import DAILY_VOLUME
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import run_concurrently
from ledgerlake.schemas import (
    ACCOUNT_CHANGES,
    BANK_TRANSACTIONS,
    BOOLEAN,
    DOUBLE,
    FLAGGED_PAYMENTS,
    LONG,
    TEXT,
    columns,
)
from ledgerlake.sources.loads import DELETED_COLUMN, AppendTable, KeyedTable, Load

_VOLUME_BY_DAY_SCHEMA = columns(
    day=LONG, type=TEXT, txn_count=LONG, txn_amount=DOUBLE, fraud_count=LONG
)
_ACCOUNT_BALANCE_SCHEMA = columns(account_type=TEXT, balance=DOUBLE)
_BALANCE_COMPONENTS_SCHEMA = columns(
    account_type=TEXT,
    accounts=LONG,
    balances=LONG,
    cents=DecimalType(28),
    remainder=DOUBLE,
)


class VolumeByDay:
    """Silver payments partitioned by day, with gold volume aggregates per day and type."""

    def __init__(self, spark: SparkSession, path: str):
        self.silver = AppendTable(
            spark, f"{path}/silver", columns(FLAGGED_PAYMENTS, day=LONG), ["day"]
        )
        self.gold = KeyedTable(
            spark, f"{path}/gold", _VOLUME_BY_DAY_SCHEMA, ["day", "type"]
        )

    def add(self, payments: DataFrame, load_name: str) -> None:
        """Append a load, which may contain rows for any day, and update only the affected gold rows."""
        self.silver.append(
            flag_payments(payments).withColumn("day", day_of_step()), load_name
        )
        for pending_load in self.gold.lacks(self.silver.loads()):
            self._count_in(pending_load)

    def read(self) -> DataFrame:
        return self.gold.read()

    def _count_in(self, load: Load) -> None:
        increments = DAILY_VOLUME.build(self.silver.read([load]), "day").withColumn(
            "touched", F.lit(True)
        )
        totals = (
            increments.unionByName(self.gold.read(), allowMissingColumns=True)
            .groupBy("day", "type")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                money_sum("txn_amount").alias("txn_amount"),
                F.sum("fraud_count").alias("fraud_count"),
                F.max("touched").alias("touched"),
            )
        )
        self.gold.upsert(totals.filter("touched"), load.name)


class SilverTransactions:
    """Bank transactions, deduplicated across overlapping extracts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, columns(BANK_TRANSACTIONS, known_account=BOOLEAN)
        )

    def add(self, batch: DataFrame, accounts: DataFrame, load_name: str) -> None:
        """Insert new transactions, flagging whether each belongs to a known account."""
        if self.table.has(load_name):
            return
        bounds_df = batch.agg(F.unix_date(F.min("date")), F.unix_date(F.max("date")))
        bounds, hot_keys = run_concurrently(
            bounds_df.first, lambda: HotKeys.find(batch, "account_id")
        )
        min_date, max_date = (F.date_from_unix_date(F.lit(day)) for day in bounds)
        # Duplicates share the original's date, so files outside the batch's date range can be skipped.
        existing = self.table.read().filter(
            F.col("date").between(min_date, max_date) | F.isnull("date")
        )
        new = deduplicate_transactions(batch, *BANK_TRANSACTIONS.names[1:]).join(
            existing, "transaction_id", "left_anti"
        )
        self.table.append(
            with_known_account(nullify_non_finite(new), accounts, hot_keys), load_name
        )

    def read(self) -> DataFrame:
        return self.table.read()


class AccountsTable:
    """Current account state, maintained from a CDC feed.

    Stores the latest change for each account. Deletes are retained as tombstones so that an older,
    late-arriving update cannot recreate a deleted account.
    """

    _SNAPSHOT_LOAD = "opening snapshot"

    def __init__(self, spark: SparkSession, path: str):
        # ``held_before`` is the pre-image of the type and balance, used to update downstream aggregates.
        schema = columns(ACCOUNT_CHANGES, held_before=_ACCOUNT_BALANCE_SCHEMA)
        self.table = KeyedTable(spark, f"{path}/accounts", schema, ["account_id"])
        self.quarantine = AppendTable(spark, f"{path}/quarantine", ACCOUNT_CHANGES)

    def is_open(self) -> bool:
        return self.table.has(self._SNAPSHOT_LOAD)

    def open_with(self, accounts: DataFrame) -> None:
        """Load the initial snapshot, which must precede all changes. This is a no-op if it is already loaded."""
        if self.table.loads() and not self.is_open():
            raise ValueError(
                "The opening snapshot must be stored before any change is merged."
            )
        self.table.upsert(
            snapshot_as_changes(accounts).withColumn("held_before", F.lit(None)),
            self._SNAPSHOT_LOAD,
        )

    def merge(self, changes: DataFrame, load_name: str) -> None:
        """Upsert changes newer than the existing rows, and quarantine changes with an unknown CDC operation."""
        incoming = latest_changes(changes.filter(is_known_operation()))
        changed_ids = changes.select("account_id").distinct()
        existing = self.table.read(
            lambda df: df.join(changed_ids, "account_id", "left_semi")
        ).select(
            "account_id",
            change_sort_key().alias("stored_order"),
            F.when(
                F.col("cdc_op") != DELETE, F.struct(*_ACCOUNT_BALANCE_SCHEMA.names)
            ).alias("held_before"),
        )
        is_newer = F.isnull("stored_order") | (
            change_sort_key() > F.col("stored_order")
        )
        run_concurrently(
            lambda: self.table.upsert(
                incoming.join(existing, "account_id", "left").filter(is_newer),
                load_name,
            ),
            lambda: self.quarantine.append(
                changes.filter(~is_known_operation()), load_name
            ),
        )

    def read(self) -> DataFrame:
        """Return non-deleted accounts, each with the ID of its latest change."""
        return drop_deleted_accounts(self.table.read())


class BalancesByType:
    """Account count and total balance per account type, updated incrementally from an ``AccountsTable``.

    Each load adds its accounts' new values and subtracts their previous values, avoiding a full
    recomputation. Totals are stored as exact cents to prevent floating-point drift.
    """

    def __init__(self, spark: SparkSession, path: str, accounts: AccountsTable):
        self.accounts = accounts.table
        self.table = KeyedTable(
            spark, path, _BALANCE_COMPONENTS_SCHEMA, ["account_type"]
        )

    def catch_up(self) -> None:
        """Apply all pending loads from the accounts table to the totals."""
        for load in self.table.lacks(self.accounts.loads()):
            changes = self.accounts.read_load(load)
            additions = _signed_balance_components(
                changes.filter(F.col("cdc_op") != DELETE), sign=1
            )
            retractions = _signed_balance_components(
                changes.filter(F.isnotnull("held_before")).select("held_before.*"),
                sign=-1,
            )
            sums = (
                F.sum(name).alias(name) for name in _BALANCE_COMPONENTS_SCHEMA.names[1:]
            )
            totals = (
                self.table.read()
                .unionByName(additions)
                .unionByName(retractions)
                .groupBy("account_type")
                .agg(*sums)
            )
            self.table.upsert(
                totals.withColumn(DELETED_COLUMN, F.col("accounts") == 0), load.name
            )

    def read(self) -> DataFrame:
        total = F.when(
            F.col("balances") > 0, amount_from_parts(F.col("cents"), F.col("remainder"))
        )
        return self.table.read().select(
            "account_type",
            F.col("accounts").alias("account_count"),
            total.alias("total_balance"),
        )


def _signed_balance_components(balances: DataFrame, sign: int) -> DataFrame:
    components = {
        "accounts": F.lit(1),
        "balances": remainder("balance").isNotNull().cast("int"),
        "cents": cents("balance"),
        "remainder": remainder("balance"),
    }
    return balances.select(
        "account_type",
        *(
            (expr if sign > 0 else -expr).alias(name)
            for name, expr in components.items()
        ),
    )
