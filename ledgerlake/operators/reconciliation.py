"""Reconcile the event stream against batch payments, and detect conflicting duplicate events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum, nullify_non_finite
from ledgerlake.functions.payloads import with_decoded_event
from ledgerlake.functions.times import (
    FIRST_STEP_START,
    day_of_step,
    parse_event_time,
    step_of_time,
)
from ledgerlake.schemas import EVENTS

_SETTLEMENT_KEY = ("step", "customer_id", "type")
_MATCH_KEY = (*_SETTLEMENT_KEY, "amount")
_MATCH_KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in _MATCH_KEY)


def _count_by_match_key(
    payments: DataFrame, events: DataFrame, origin: datetime
) -> DataFrame:
    """Count the ``batch`` and ``stream`` rows for each step, customer, type and amount.

    Rows with the same key are interchangeable, so matching needs only these counts and no row-level join.
    """
    stream_df = events.select("event_id", "event_ts", *_MATCH_KEY[1:]).distinct()
    stream_df = stream_df.withColumn("time", parse_event_time()).withColumn(
        "step", step_of_time("time", origin)
    )
    combined = payments.select(*_MATCH_KEY, F.lit(True).alias("in_batch")).unionByName(
        stream_df.select(*_MATCH_KEY, F.lit(False).alias("in_batch"))
    )
    source_counts = F.count_if("in_batch").alias("batch"), F.count_if(
        ~F.col("in_batch")
    ).alias("stream")
    return nullify_non_finite(combined).groupBy(*_MATCH_KEY).agg(*source_counts)


def reconcile(
    payments: DataFrame, events: DataFrame, origin: datetime = FIRST_STEP_START
) -> DataFrame:
    """Match payments to events one to one, and return matched and unmatched counts per day and type."""
    key_counts = _count_by_match_key(payments, events, origin).withColumns(
        {
            "matched": F.when(
                F.expr(_MATCH_KEY_NOT_NULL), F.least("batch", "stream")
            ).otherwise(0),
            "batch_amount": F.col("amount") * F.nullifzero("batch"),
            "stream_amount": F.col("amount") * F.nullifzero("stream"),
        }
    )
    return key_counts.groupBy(day_of_step().alias("day"), "type").agg(
        F.sum("batch").alias("batch_count"),
        F.sum("stream").alias("stream_count"),
        F.sum("matched").alias("matched"),
        (F.sum("batch") - F.sum("matched")).alias("batch_only"),
        (F.sum("stream") - F.sum("matched")).alias("stream_only"),
        money_sum("batch_amount").alias("batch_amount"),
        money_sum("stream_amount").alias("stream_amount"),
    )


def find_settlement_differences(
    payments: DataFrame, events: DataFrame, origin: datetime = FIRST_STEP_START
) -> DataFrame:
    """Find payments whose settled amount differs from the amount in their event.

    After excluding exact matches, returns one row per customer, type and hour that has both unmatched ``events``
    and unmatched ``payments``. ``status`` is ``paired`` if there is exactly one of each. Otherwise it is
    ``ambiguous``: the pairing cannot be determined, and the amounts are totals.
    """
    count_diff = F.col("batch") - F.col("stream")
    unmatched = _count_by_match_key(payments, events, origin).filter(
        F.expr(_MATCH_KEY_NOT_NULL) & (count_diff != 0)
    )
    counts = {
        "events": F.when(count_diff < 0, -count_diff),
        "payments": F.when(count_diff > 0, count_diff),
    }
    amounts = {
        "announced_amount": F.expr("amount * events"),
        "settled_amount": F.expr("amount * payments"),
    }
    return (
        unmatched.withColumns(counts)
        .withColumns(amounts)
        .groupBy(*_SETTLEMENT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *(money_sum(name).alias(name) for name in amounts),
        )
        .filter("events > 0 AND payments > 0")
        .withColumn(
            "difference",
            F.round(F.col("settled_amount") - F.col("announced_amount"), 2),
        )
        .withColumn(
            "status", F.expr("IF(events = 1 AND payments = 1, 'paired', 'ambiguous')")
        )
    )


def find_resend_conflicts(records: DataFrame) -> DataFrame:
    """Find events resent with different values. Ingestion keeps the first version, so these corrections are dropped."""
    valid_events = with_decoded_event(records).filter(F.col("event_id") != "")
    versions = valid_events.groupBy(EVENTS.names).agg(
        F.count("*").alias("records"),
        F.min("sequence_number").alias("first"),
        F.max("sequence_number").alias("last"),
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("versions"),
            F.min("first").alias("landed_sequence_number"),
            F.min_by("amount", "first").alias("landed_amount"),
            F.max_by("amount", "last").alias("latest_amount"),
        )
        .filter("versions > 1")
    )
