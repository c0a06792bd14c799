"""Reports on accounts and their bank transactions. Positive amounts are outflows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import finite_or_null, is_above, money_sum
from ledgerlake.functions.text import mask_string
from ledgerlake.functions.times import DAY, ceil_div
from ledgerlake.operators.changes import DELETE, change_log, latest_changes
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize


def deduplicate_transactions(transactions: DataFrame, *cols: str) -> DataFrame:
    """Select ``transaction_id`` and ``cols``, dropping the exact duplicates produced by overlapping extracts."""
    return transactions.select("transaction_id", *cols).distinct()


def masked_activity(
    accounts: DataFrame,
    transactions: DataFrame,
    report_date: date,
    dormant_after_days: int = 30,
) -> DataFrame:
    """Summarise activity per account, masking all but the last characters of the account id."""
    activity = (
        deduplicate_transactions(transactions, "account_id", "date")
        .groupBy("account_id")
        .agg(F.count("*").alias("txn_count"), F.max("date").alias("last_date"))
    )
    inactive_days = F.datediff(F.lit(report_date), "last_date")
    return accounts.join(activity, "account_id", "left").select(
        mask_string("account_id").alias("masked_id"),
        "account_type",
        "balance",
        F.zeroifnull("txn_count").alias("txn_count"),
        "last_date",
        F.coalesce(inactive_days > dormant_after_days, F.lit(True)).alias("dormant"),
    )


def daily_balances(
    accounts: DataFrame, transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each account's closing balance for every day in the date range.

    The running balance is computed on active days only. Inactive days are forward-filled afterwards, so the
    rows that make up most of the result are never shuffled or sorted.
    """
    if start_date > end_date:
        raise ValueError(
            f"The period starts on {start_date}, after its end on {end_date}."
        )
    in_period = F.col("date") >= start_date
    movements = deduplicate_transactions(
        transactions.filter(F.col("date") <= end_date), "account_id", "date", "amount"
    ).select(
        "account_id",
        F.greatest("date", F.lit(start_date)).alias("date"),
        in_period.alias("counted"),
        F.when(in_period, F.col("amount")).alias("outflow"),
        (-F.col("amount")).alias("change"),
    )
    opening_balances = accounts.select(
        "account_id",
        F.lit(start_date).alias("date"),
        F.col("balance").alias("change"),
        finite_or_null("balance").isNotNull().alias("has_balance"),
    )
    active_days = (
        movements.unionByName(opening_balances, allowMissingColumns=True)
        .groupBy("account_id", "date")
        .agg(
            F.count_if("counted").alias("txn_count"),
            F.round(F.zeroifnull(money_sum("outflow")), 2).alias("net_outflow"),
            money_sum("change").alias("change"),
            F.max("has_balance").alias("has_balance"),
        )
    )
    running_window = Window.partitionBy("account_id").orderBy("date")
    intervals = active_days.withColumns(
        {
            # Null for an unknown account, which has no opening balance row.
            "has_balance": F.max("has_balance").over(running_window),
            "closing": F.round(money_sum("change", over=running_window), 2),
            "until": F.coalesce(
                F.date_sub(F.lead("date").over(running_window), 1), F.lit(end_date)
            ),
        }
    ).filter(F.isnotnull("has_balance"))

    days = intervals.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.datediff("until", "date")))
    )
    is_active = F.col("day") == 0
    return days.select(
        "account_id",
        F.date_add("date", "day").alias("date"),
        F.when(is_active, F.col("txn_count")).otherwise(0).alias("txn_count"),
        F.when(is_active, F.col("net_outflow")).otherwise(0.0).alias("net_outflow"),
        F.when(F.col("has_balance"), F.col("closing")).alias("closing_balance"),
    )


def spend_rollup(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Roll up spending by month, state and category. ``level`` is the number of dimensions a row is grouped by."""
    category = F.nullif(
        F.lower(F.regexp_extract("description", "[A-Za-z]+", 0)), F.lit("")
    )
    spending = transactions.filter(is_above("amount", 0)).withColumns(
        {"month": F.trunc("date", "month"), "category": category}
    )
    # Pre-aggregate per account so that high-volume accounts do not skew the join.
    per_account = (
        deduplicate_transactions(spending, "account_id", "month", "category", "amount")
        .groupBy("account_id", "month", "category")
        .agg(F.count("*").alias("transactions"), money_sum("amount").alias("amount"))
        .join(accounts.select("account_id", "state"), "account_id", "left")
    )
    dimensions = ("month", "state", "category")
    totals = per_account.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).cast("long").alias("level"),
        F.sum("transactions").alias("txn_count"),
        F.count_distinct("account_id").alias("account_count"),
        money_sum("amount").alias("txn_amount"),
    )
    month = F.date_format("month", "yyyy-MM").alias("month")
    return totals.select(
        "level", month, "state", "category", "txn_count", "account_count", "txn_amount"
    )


def recurring_transactions(
    transactions: DataFrame,
    min_occurrences: int = 3,
    min_gap_days: int = 5,
    gap_tolerance_days: int = 3,
) -> DataFrame:
    """Detect series of matching transactions that recur at regular intervals, and estimate each next due date."""
    series_keys = ["account_id", "description", "amount"]
    valid = transactions.filter(
        F.isnotnull("date")
        & F.isnotnull("description")
        & (finite_or_null("amount") != 0)
    )
    # Deduplicate by date to limit each window partition to one row per calendar day.
    dates = valid.select(*series_keys, "date").distinct()
    gap = F.datediff(
        "date", F.lag("date").over(Window.partitionBy(*series_keys).orderBy("date"))
    )
    is_regular = (F.min("gap") >= min_gap_days) & (
        F.max("gap") - F.min("gap") <= gap_tolerance_days
    )
    recurring = (
        dates.withColumn("gap", gap)
        .groupBy(series_keys)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.floor(F.avg("gap") + 0.5).alias("period_days"),
            is_regular.alias("is_steady"),
        )
        .filter(F.col("is_steady") & (F.col("occurrences") >= min_occurrences))
    )
    return recurring.drop("is_steady").withColumn(
        "next_date", F.date_add("last_date", F.col("period_days").cast("int"))
    )


def transactions_as_of(
    transactions: DataFrame, accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each transaction with its account's ``status``, type and state as of the start of that day (UTC).

    This as-of join reduces both changes and transactions to one row per account and day, forward-fills the
    latest state with a window, and joins the result back to the transactions.
    """
    effective_date = F.date_from_unix_date(
        ceil_div(F.unix_micros("cdc_ts"), DAY).cast("int")
    )
    cdc_log = change_log(accounts, changes).select(
        "account_id",
        "cdc_ts",
        "change_id",
        "cdc_op",
        "account_type",
        "state",
        effective_date.alias("date"),
    )
    states = latest_changes(cdc_log, "date").select(
        "account_id",
        "date",
        F.struct("cdc_op", "account_type", "state").alias("change"),
    )
    lookup_keys = (
        transactions.filter(F.isnotnull("date")).select("account_id", "date").distinct()
    )

    # Snapshot rows have a null date and sort first; within a date, changes sort before lookup rows.
    as_of_window = Window.partitionBy("account_id").orderBy(
        F.asc_nulls_first("date"), F.isnull("change")
    )
    states_as_of = (
        states.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("deciding", F.last("change", ignorenulls=True).over(as_of_window))
        .filter(F.isnull("change"))
        .select("account_id", "date", "deciding.*")
    )
    hot_keys = HotKeys.find(transactions, "account_id", "date")
    joined = hot_keys.lookup(
        deduplicate_transactions(transactions, "account_id", "date"),
        materialize(states_as_of) if hot_keys else states_as_of,
        "left",
    )

    is_open = F.col("cdc_op") != DELETE
    status = (
        F.when(F.isnull("date"), "undated")
        .when(is_open, "open")
        .when(~is_open, "closed")
        .otherwise("unknown")
    )
    open_account_cols = (
        F.when(is_open, F.col(name)).alias(name) for name in ("account_type", "state")
    )
    return joined.select(
        "transaction_id",
        "account_id",
        "date",
        status.alias("status"),
        *open_account_cols,
    )


def with_known_account(
    transactions: DataFrame, accounts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``known_account`` flag indicating whether the transaction's account exists in ``accounts``."""
    known_accounts = accounts.select("account_id", F.lit(True).alias("known_account"))
    return hot_keys.lookup(transactions, known_accounts, "left").fillna(
        {"known_account": False}
    )
