"""Deterministic sampling of payments, which have no primary key. The same input and seed give the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.draws import DeterministicRandom
from ledgerlake.functions.money import nullify_non_finite
from ledgerlake.operators.fraud import RISKY_TYPES, find_alerts, is_alert
from ledgerlake.operators.skew import hot_key_threshold
from ledgerlake.runtime import shuffle_partitions
from ledgerlake.schemas import PAYMENTS

# Synthetic fraud: the number of cases to inject and their amount range.
INJECTED_CASES = 250
INJECTED_AMOUNT_RANGE = (5_000, 250_000)
MAX_INJECTED_CASES = 100_000


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based index among duplicate rows, so that each row can be sampled independently.

    Duplicates are counted and then exploded, because a window would sort them all in one task.
    Very large groups are split into chunks that are distributed across the cluster.
    """
    chunk_size = hot_key_threshold(df.sparkSession)
    counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    small_groups = counts.filter(F.col("_copies") <= chunk_size).withColumn(
        "_first", F.lit(1)
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), "_copies", F.lit(chunk_size)))
    large_groups = counts.filter(F.col("_copies") > chunk_size).withColumn(
        "_first", chunk_starts
    )
    # An explicit partition count stops adaptive query execution from coalescing these small partitions.
    large_groups = large_groups.repartition(
        shuffle_partitions(df.sparkSession), *large_groups.columns
    )
    indices = F.sequence("_first", F.least("_copies", F.col("_first") + chunk_size - 1))
    return small_groups.unionByName(large_groups).select(
        *df.columns, F.explode(indices).alias("copy")
    )


def inject_fraud(
    payments: DataFrame, cases: int = INJECTED_CASES, seed: int = 42
) -> DataFrame:
    """Turn ``cases`` transfers and cash-outs, sampled without replacement, into fraud that empties the account.

    Adds ``original_amount`` and ``injected`` to every payment.
    """
    if not 0 <= cases <= MAX_INJECTED_CASES:
        raise ValueError(
            f"Between 0 and {MAX_INJECTED_CASES} cases can be planted, not {cases}."
        )
    payments = nullify_non_finite(payments.select(PAYMENTS.names))
    is_eligible = F.col("type").isin(*RISKY_TYPES)
    candidates = with_duplicate_index(payments.filter(is_eligible))
    rng = DeterministicRandom(seed, candidates.columns)

    # Give each candidate a unique random sort key and take the lowest. The check above bounds the sample size.
    sort_key = F.struct(rng.bits("ticket").alias("bits"), *candidates.columns)
    sampled = candidates.orderBy(rng.bits("ticket"), *candidates.columns).limit(cases)
    sampled_keys = sampled.select(sort_key.alias("winning_ticket"))
    min_cents, max_cents = (bound * 100 for bound in INJECTED_AMOUNT_RANGE)
    amount = F.when(
        F.isnotnull("winning_ticket"), rng.integer("amount", min_cents, max_cents) / 100
    )
    on = (rng.bits("ticket") == F.col("winning_ticket.bits")) & (
        sort_key == F.col("winning_ticket")
    )
    joined = candidates.join(F.broadcast(sampled_keys), on, "left").select(
        *PAYMENTS.names, amount.alias("planted")
    )

    is_injected = F.isnotnull("planted")
    ineligible = payments.filter(~is_eligible | F.isnull("type"))
    updates = {
        "amount": F.coalesce("planted", "amount"),
        "old_balance": F.coalesce("planted", "old_balance"),
        "new_balance": F.when(is_injected, 0.0).otherwise(F.col("new_balance")),
        "is_fraud": F.when(is_injected, 1).otherwise(F.col("is_fraud")),
        "original_amount": F.col("amount"),
        "injected": is_injected,
    }
    return (
        joined.unionByName(ineligible, allowMissingColumns=True)
        .withColumns(updates)
        .drop("planted")
    )


def audit_sample(payments: DataFrame, one_in: int = 100, seed: int = 42) -> DataFrame:
    """Return all alerts, plus the other payments sampled with probability 1 / ``one_in``.

    ``weight`` is the number of payments that a sampled row represents.
    """
    non_alerts = nullify_non_finite(
        payments.select(PAYMENTS.names).filter(~is_alert().eqNullSafe(True))
    )
    candidates = with_duplicate_index(non_alerts)
    sampled = candidates.filter(
        DeterministicRandom(seed, candidates.columns).integer("audit", 1, one_in) == 1
    )
    alerts = find_alerts(payments).select(
        *PAYMENTS.names, "fraud_flag", F.lit(1).cast("long").alias("weight")
    )
    return alerts.unionByName(
        sampled.select(
            *PAYMENTS.names,
            F.lit("No").alias("fraud_flag"),
            F.lit(one_in).alias("weight"),
        )
    )
