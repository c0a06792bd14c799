"""Payment event transformations shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum
from ledgerlake.functions.times import parse_event_time
from ledgerlake.operators.fraud import is_flagged
from ledgerlake.schemas import DOUBLE, LONG

EVENT_TOTAL_COLUMNS = {
    "event_count": LONG,
    "event_amount": DOUBLE,
    "flagged_count": LONG,
}


def event_total_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``EVENT_TOTAL_COLUMNS``."""
    return [
        F.count("*").alias("event_count"),
        money_sum("amount").alias("event_amount"),
        F.count_if(is_flagged()).alias("flagged_count"),
    ]


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``event_ts`` can't be parsed."""
    return events.withColumn("event_time", parse_event_time())


def deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id`` within each Arrow batch, without a shuffle.

    In streaming queries, Spark deduplicates only after the shuffle, so a producer stuck retrying one event
    would send every duplicate to the same task. Prune unused columns first, as all columns pass through the UDF.
    """

    # Nested so it is pickled by value and executors don't need the package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["event_id"].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(codes, return_index=True)[1])

    return events.mapInArrow(deduplicate_batches, events.schema)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop producer retries, which are exact duplicates. No watermark is set, so late events are never dropped."""
    return (
        deduplicate_within_batches(events) if events.isStreaming else events
    ).dropDuplicates(["event_id"])


def select_timestamped_events(events: DataFrame, *cols: str) -> DataFrame:
    """Return ``event_id``, ``event_time`` and ``cols`` for events with a valid timestamp, deduplicated by ID."""
    return deduplicate_events(
        with_event_time(events)
        .select("event_id", "event_time", *cols)
        .dropna(subset="event_time")
    )


def select_timestamped_customer_events(events: DataFrame, *cols: str) -> DataFrame:
    """Apply ``select_timestamped_events`` to events with a non-null ``customer_id``, keeping that column."""
    return select_timestamped_events(
        events.filter(F.isnotnull("customer_id")), "customer_id", *cols
    )
