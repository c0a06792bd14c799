"""Extract transfers between accounts, and detect transfer rings and pass-through accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import is_above, money_sum
from ledgerlake.operators.accounts import deduplicate_transactions
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.skew import HotKeys

TRANSFER_PREFIX = "Transfer to "


def find_transfers(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``sender``, ``receiver``, ``date`` and ``amount`` of each transfer to another known account."""
    receiver = F.substr("description", F.lit(len(TRANSFER_PREFIX) + 1))
    outgoing = (
        transactions.filter(
            F.col("description").startswith(TRANSFER_PREFIX) & is_above("amount", 0)
        )
        .withColumns({"sender": F.col("account_id"), "receiver": receiver})
        .filter("sender != receiver")
    )
    known_accounts = accounts.select(F.col("account_id").alias("receiver"))
    transfers = deduplicate_transactions(
        outgoing, "sender", "receiver", "date", "amount"
    ).drop("transaction_id")
    return HotKeys.find(outgoing, "receiver").lookup(
        transfers, known_accounts, "left_semi"
    )


def transfer_groups(transfers: DataFrame) -> DataFrame:
    """Return the connected components of the transfer graph, each identified by its lowest account ID."""
    return connected_components(transfers, "sender", "receiver").withColumnRenamed(
        "node", "account_id"
    )


def find_pass_through_accounts(
    transfers: DataFrame,
    within_days: int = 2,
    min_received: float = 250,
    min_share: float = 0.9,
) -> DataFrame:
    """Find days on which an account received a large amount and quickly forwarded most of it (a money mule pattern).

    Outflows are allocated FIFO to inflows from the same day or the preceding ``within_days``, and are counted only
    once. ``sent`` is the allocated part of a day's inflow, and its ``share`` is at most 1.
    """
    dated_transfers = transfers.filter(F.isnotnull("date"))
    amount, null = F.col("amount"), F.lit(None)
    legs = F.stack(F.lit(2), "receiver", amount, null, "sender", null, amount)
    flows = dated_transfers.select("date", legs.alias("account_id", "received", "sent"))
    totals_in_cents = [
        F.rint(F.zeroifnull(money_sum(name)) * 100).alias(name)
        for name in ("received", "sent")
    ]
    window = Window.partitionBy("account_id").orderBy(F.unix_date("date"))
    expired_window = window.rangeBetween(Window.unboundedPreceding, -within_days - 1)
    daily = flows.groupBy("account_id", "date").agg(*totals_in_cents)
    daily = daily.withColumns(
        {
            "arrived": F.sum("received").over(window),
            "expired": F.zeroifnull(F.sum("received").over(expired_window)),
        }
    )
    # The array has one entry per active day of an account, regardless of the number of transfers.
    days = F.sort_array(
        F.collect_list(F.struct("date", "received", "sent", "arrived", "expired"))
    )
    ledgers = (
        daily.groupBy("account_id")
        .agg(days.alias("days"))
        .withColumn("spent", _outflow_intervals(F.col("days")))
    )

    def add_overlap(total: Column, interval: Column) -> Column:
        start = F.greatest(interval["start"], F.col("arrived") - F.col("received"))
        return total + F.greatest(
            F.least(interval["end"], F.col("arrived")) - start, F.lit(0.0)
        )

    inflows = ledgers.select("account_id", "spent", F.inline("days")).filter(
        F.col("received") >= 100 * min_received
    )
    return (
        inflows.withColumn(
            "sent",
            F.least(F.aggregate("spent", F.lit(0.0), add_overlap), F.col("received")),
        )
        .withColumn("share", F.try_divide("sent", "received"))
        .filter(F.col("share") >= min_share)
        .selectExpr(
            "account_id",
            "date",
            "received / 100 AS received",
            "sent / 100 AS sent",
            "share",
        )
    )


def _outflow_intervals(days: Column) -> Column:
    """Return the ``start`` and ``end`` offsets of the cumulative inflow consumed by each day's outflow."""

    def make_interval(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), end.alias("end")))

    def allocate_outflow(intervals: Column, day: Column) -> Column:
        start = F.greatest(F.element_at(intervals, -1)["end"], day["expired"])
        return F.concat(
            intervals,
            make_interval(start, F.least(start + day["sent"], day["arrived"])),
        )

    initial_value = make_interval(F.lit(0.0), F.lit(0.0)).cast(
        "array<struct<start: double, end: double>>"
    )
    return F.aggregate(
        F.filter(days, lambda day: day["sent"] > 0), initial_value, allocate_outflow
    )
