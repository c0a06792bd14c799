"""Change data capture (CDC) operators for payments and the account change feed.

Each change record contains the full after-image of a row. ``c`` and ``u`` upsert the row and ``d`` deletes it.
Changes are applied in ``cdc_ts``, ``change_id`` order, regardless of out-of-order or duplicate delivery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.timeline import with_window_columns
from ledgerlake.runtime import materialize
from ledgerlake.schemas import ACCOUNT_ATTRIBUTES, ACCOUNT_CHANGES, ACCOUNTS

CREATE, UPDATE, DELETE = "c", "u", "d"


def as_creates(df: DataFrame, batch_time: datetime | None = None) -> DataFrame:
    """Convert rows to CDC create records stamped with ``batch_time``, which defaults to the query timestamp."""
    cdc_ts = F.lit(batch_time) if batch_time else F.current_timestamp()
    return df.withColumns({"cdc_op": F.lit(CREATE), "cdc_ts": cdc_ts})


def is_known_operation() -> Column:
    return F.isnotnull("cdc_op") & F.col("cdc_op").isin(CREATE, UPDATE, DELETE)


def change_sort_key() -> Column:
    """Return a key that orders changes chronologically. Snapshot rows have null fields, so they sort first."""
    return F.struct("cdc_ts", "change_id")


def snapshot_as_changes(accounts: DataFrame) -> DataFrame:
    """Convert a snapshot to create records that sort before all real changes."""
    envelope = {
        "change_id": F.lit(None).cast("long"),
        "cdc_op": F.lit(CREATE),
        "cdc_ts": F.lit(None).cast("timestamp"),
    }
    return accounts.withColumns(envelope).select(ACCOUNT_CHANGES.names)


def change_log(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot with the changes that have a known CDC operation."""
    return snapshot_as_changes(accounts).unionByName(
        changes.filter(is_known_operation()).select(ACCOUNT_CHANGES.names)
    )


def latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each account, optionally also grouping by ``extra_keys``.

    Uses an aggregate rather than a window, so each task reduces a hot account to one row before the shuffle.
    """
    keys = ["account_id", *extra_keys]
    payload = F.struct(*(name for name in changes.columns if name not in keys))
    return (
        changes.groupBy(keys)
        .agg(F.max_by(payload, change_sort_key()).alias("latest"))
        .select(*keys, "latest.*")
    )


def drop_deleted_accounts(latest: DataFrame) -> DataFrame:
    """Return the accounts whose latest change is not a delete, with that change's ID as ``last_change_id``."""
    return latest.filter(F.col("cdc_op") != DELETE).select(
        *ACCOUNTS.names, F.col("change_id").alias("last_change_id")
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the account snapshot and return the current state."""
    return drop_deleted_accounts(latest_changes(change_log(accounts, changes)))


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one numbered version per period in which an account existed unchanged.

    ``valid_from`` is null for the snapshot version and ``valid_to`` is null for the current version.
    """
    state = F.when(F.col("cdc_op") != DELETE, F.struct(*ACCOUNT_ATTRIBUTES))
    states = latest_changes(change_log(accounts, changes), "cdc_ts")
    states = materialize(
        states.select(
            "account_id", F.col("cdc_ts").alias("valid_from"), state.alias("row")
        )
    )

    with_previous = with_window_columns(
        states, "account_id", "valid_from", previous={"row_before": F.col("row")}
    )
    periods = materialize(
        with_previous.filter(~F.col("row").eqNullSafe(F.col("row_before"))).drop(
            "row_before"
        )
    )
    versions = with_window_columns(
        periods,
        "account_id",
        "valid_from",
        following={"valid_to": F.col("valid_from")},
        running_sum={"version": F.isnotnull("row").cast("long")},
    )
    return versions.filter(F.isnotnull("row")).select(
        "account_id", "version", "row.*", "valid_from", "valid_to"
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the creates, updates and deletes between two account snapshots."""
    attributes = F.struct(*ACCOUNT_ATTRIBUTES)
    joined = old.select("account_id", attributes.alias("old")).join(
        new.select("account_id", attributes.alias("new")), "account_id", "full"
    )
    operation = (
        F.when(F.isnull("old"), CREATE).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_cols = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in ACCOUNT_ATTRIBUTES
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "account_id",
        operation.alias("cdc_op"),
        F.when(operation == UPDATE, F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        F.col("old.balance").alias("old_balance"),
        F.col("new.balance").alias("new_balance"),
    )
