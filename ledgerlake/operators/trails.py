"""Temporal reachability over transfers. Each iteration is materialized, so executor loss recomputes at most one."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.fraud import ALERT_THRESHOLD
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize, materialize_measured

_STEPS_BEFORE_SHORTCUTS = 8


def trace_money(transfers: DataFrame, limit: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the earliest date on which money from a transfer above ``limit`` could have reached each account.

    Each iteration follows the outgoing edges of the frontier: the accounts whose date just improved. On long paths,
    it also follows shortcut edges that double in length every iteration (pointer jumping), so the rest of a chain
    takes a logarithmic number of iterations. Shortcuts are resampled once exhausted.
    """
    edges, size = materialize_measured(
        transfers.filter(F.isnotnull("date"))
        .groupBy("sender", "receiver", "date")
        .agg((F.max("amount") > limit).alias("is_large")),
        F.count("*"),
    )
    hot_senders = HotKeys.find(edges, "sender", at_most=size)
    hops = edges.select(
        "sender",
        "receiver",
        F.col("date").alias("leaves"),
        F.col("date").alias("arrives"),
    )
    seeds = edges.filter("is_large").groupBy(F.col("receiver").alias("account_id"))
    reached, frontier_size = materialize_measured(
        seeds.agg(
            F.min("date").alias("first_reached"),
            F.lit(True).alias("direct"),
            F.lit(True).alias("improved"),
        ),
        F.count("*"),
    )
    iteration = 0
    shortcut_iter = _iter_shortcuts(edges, size, hot_senders)
    while frontier_size:
        iteration += 1
        senders = reached.select(
            F.col("account_id").alias("sender"), "first_reached", "improved"
        )
        onward = hot_senders.lookup(hops, senders.filter("improved"))
        if iteration > _STEPS_BEFORE_SHORTCUTS:
            shortcuts = next(shortcut_iter).drop("needed_by")
            onward = onward.unionByName(
                HotKeys.find(shortcuts, "sender", at_most=size).lookup(
                    shortcuts, senders
                )
            )
        onward = onward.filter("leaves >= first_reached")
        reached, frontier_size = materialize_measured(
            _earliest(reached, onward), F.count_if("improved")
        )
    return reached.drop("improved")


def _earliest(reached: DataFrame, onward: DataFrame) -> DataFrame:
    """Relax the ``onward`` edges into ``reached``, flagging accounts with a new or earlier date as ``improved``."""
    arrivals = onward.select(
        F.col("receiver").alias("account_id"), "arrives", F.lit(False).alias("direct")
    )
    old = F.min("first_reached")
    new = F.least(F.min("first_reached"), F.min("arrives"))
    return (
        reached.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            new.alias("first_reached"),
            F.max("direct").alias("direct"),
            (~new.eqNullSafe(old)).alias("improved"),
        )
    )


def _iter_shortcuts(
    edges: DataFrame, size: int, hot_senders: HotKeys
) -> Iterator[DataFrame]:
    """Yield shortcuts of 2, 4, 8, ... hops until none remain or can grow, then resample predecessors and repeat."""
    endpoints = F.stack(
        F.lit(2), "receiver", "date", F.lit(0), "sender", F.lit(None), F.lit(1)
    )
    accounts = materialize(
        edges.select(endpoints.alias("sender", "paid", "pays"))
        .groupBy("sender")
        .agg(F.min("paid").alias("first_paid"), F.sum("pays").alias("fan_out"))
    )
    # A path can't continue through an account that hasn't received anything yet.
    traversable_edges = materialize(
        hot_senders.lookup(edges, accounts).filter("first_paid <= date")
    )
    for draw in count():
        shortcuts = _sample_predecessors(traversable_edges, draw)
        for _ in range(size.bit_length()):
            shortcuts = materialize(_double_shortcuts(shortcuts, size))
            yield shortcuts
            if shortcuts.isEmpty():
                break


def _sample_predecessors(edges: DataFrame, draw: int) -> DataFrame:
    """For each date on which an account sends (``needed_by``), sample one incoming edge on or before that date.

    The sampling weight decreases with the sender's out-degree. A hub needs no shortcuts, because reaching it
    also reaches all of its receivers.
    """
    uniform = (
        F.pmod(F.xxhash64(F.lit(draw), "sender", "receiver"), F.lit(2**32)) + 0.5
    ) / 2**32
    candidate = F.struct(
        (-F.ln(uniform) * F.pow("fan_out", 2)).alias("cost"), "date", "sender"
    )
    daily = edges.select("receiver", "date", candidate.alias("offer")).unionByName(
        edges.select(F.col("sender").alias("receiver"), "date"),
        allowMissingColumns=True,
    )
    daily = daily.groupBy("receiver", "date").agg(
        F.min("offer").alias("offer"), F.bool_or(F.isnull("offer")).alias("sends")
    )
    # Prefer a sender's latest edge, since any path that can use an earlier one can also use the latest.
    sort_key = F.when(
        F.isnotnull("offer"),
        F.struct("offer.cost", (-F.unix_date("offer.date")).alias("age"), "offer"),
    )
    best_candidate = F.min(sort_key).over(
        Window.partitionBy("receiver").orderBy("date")
    )["offer"]
    chosen = daily.withColumn("paid", best_candidate).filter(
        "sends AND paid IS NOT NULL"
    )
    return materialize(
        chosen.selectExpr(
            "receiver",
            "date AS needed_by",
            "paid.date AS arrives",
            "paid.sender",
            "paid.date AS leaves",
        )
    )


def _double_shortcuts(shortcuts: DataFrame, at_most: int) -> DataFrame:
    """Double each shortcut's length by prepending its predecessor. The number of shortcuts never grows."""
    predecessors = shortcuts.selectExpr(
        "receiver AS sender",
        "needed_by AS leaves",
        "sender AS origin",
        "leaves AS leaves_origin",
    )
    joined = HotKeys.find(shortcuts, "sender", "leaves", at_most=at_most).lookup(
        shortcuts, predecessors
    )
    return joined.selectExpr(
        "receiver",
        "needed_by",
        "arrives",
        "origin AS sender",
        "leaves_origin AS leaves",
    )
