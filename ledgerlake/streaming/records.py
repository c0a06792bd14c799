"""Decode raw stream records, quarantine bad records and deduplicate by event ID.

A record is valid only if its payload is a single JSON object with a non-empty string ``event_id``.

Spark's streaming deduplication keeps an arbitrary record when duplicates share a micro-batch. It is therefore
used only to detect new IDs, and the first record for each ID is then selected within the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.payloads import with_decoded_event
from ledgerlake.operators.events import deduplicate_events, deduplicate_within_batches
from ledgerlake.runtime import run_concurrently
from ledgerlake.schemas import EVENTS, LONG, TEXT, TIMESTAMP, columns
from ledgerlake.sources.loads import AppendTable
from ledgerlake.streaming.backlog import OrderedJob

BAD_RECORDS_SCHEMA = columns(
    sequence_number=LONG, shard_id=TEXT, arrival_ts=TIMESTAMP, payload=TEXT
)
_ORDER_COLUMNS = ("arrival_ts", "sequence_number")
_LATEST_ARRIVAL_SCHEMA = columns(arrival_ts=TIMESTAMP)
_DEDUPLICATED_SCHEMA = columns(EVENTS, sequence_number=LONG, arrival_ts=TIMESTAMP)


def decode_with_new_id_markers(
    source: DataFrame, retention: str | None = None, allow_empty_id: bool = False
) -> DataFrame:
    """Decode records and add one ``is_new`` marker row for each ID not already in the deduplication state.

    Bad records have a null ``event_id`` and are the only rows that retain their ``payload``.
    """
    is_valid = F.isnotnull("event_id") if allow_empty_id else F.col("event_id") != ""
    ids_df = with_decoded_event(source, ["event_id"]).filter(is_valid)
    if retention:
        arrivals_df = deduplicate_within_batches(
            ids_df.select("event_id", "arrival_ts")
        ).withWatermark("arrival_ts", retention)
        new_ids_df = arrivals_df.dropDuplicatesWithinWatermark(["event_id"])
    else:
        new_ids_df = deduplicate_events(ids_df.select("event_id"))
    records_df = with_decoded_event(source).withColumn(
        "event_id", F.when(is_valid, F.col("event_id"))
    )
    records_df = records_df.withColumn(
        "payload", F.when(F.isnull("event_id"), F.col("payload"))
    ).drop("partition_key")
    return records_df.unionByName(
        new_ids_df.select("event_id", F.lit(True).alias("is_new")),
        allowMissingColumns=True,
    )


def get_bad_records(batch_df: DataFrame) -> DataFrame:
    return batch_df.filter(F.isnull("event_id"))


def get_first_records(batch_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the first record for each new ID. Partial aggregation reduces hot IDs before the shuffle."""
    value_cols = [
        name
        for name in batch_df.columns
        if name not in (*order_cols, "event_id", "is_new", "payload")
    ]
    record_struct = F.when(F.isnull("is_new"), F.struct(*order_cols, *value_cols))
    return (
        batch_df.filter(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(F.min(record_struct).alias("first"), F.max("is_new").alias("is_new"))
        .filter("is_new")
        .select("event_id", "first.*")
    )


@dataclass
class BoundedDeduplication(OrderedJob):
    """Emits the first record of each event, keeping IDs in state only while duplicates are expected.

    An ID is kept for ``retention``, measured in arrival time, after the watermark reaches it. The watermark trails
    the latest arrival by the same interval, which is the lag allowed between shards. Records behind the watermark
    are not dropped as late: they are deduplicated against the output table instead of the state store.
    """

    retention: str = "24 hours"

    def position(self) -> Column:
        return F.unix_micros("arrival_ts")

    @cached_property
    def _newest_arrivals(self) -> AppendTable:
        return self._batch_table("newest_arrivals", _LATEST_ARRIVAL_SCHEMA)

    @cached_property
    def passed(self) -> AppendTable:
        return self._batch_table("passed", _DEDUPLICATED_SCHEMA)

    @cached_property
    def quarantine(self) -> AppendTable:
        return self._batch_table("quarantine", BAD_RECORDS_SCHEMA)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                decode_with_new_id_markers(source, self.retention),
                "passed",
                self._store,
            )
        ]

    def read(self) -> DataFrame:
        return self.passed.read()

    def _store(self, batch_df: DataFrame, load_name: str) -> None:
        # Spark runs an empty micro-batch to evict expired state.
        if batch_df.isEmpty():
            return
        deduplicated_df = get_first_records(batch_df, _ORDER_COLUMNS)
        if (late_df := self._late_records(batch_df)) is not None:
            deduplicated_df = deduplicated_df.unionByName(late_df)
        run_concurrently(
            lambda: self.passed.append(deduplicated_df, load_name),
            lambda: self.quarantine.append(get_bad_records(batch_df), load_name),
        )
        # Write this last so that a replay uses the same lateness cutoff as the first attempt.
        self._newest_arrivals.append(
            batch_df.agg(F.max("arrival_ts").alias("arrival_ts")), load_name
        )

    def _late_records(self, batch_df: DataFrame) -> DataFrame | None:
        """Return each ID's first record behind the watermark, unless the output has that ID within ``retention`` of it."""
        if not self._newest_arrivals.loads():
            return None
        latest_arrival_micros = (
            self._newest_arrivals.read().agg(F.max(self.position())).first()[0]
        )
        retention_micros = F.unix_micros(
            F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {self.retention}")
        )
        late_df = batch_df.filter(
            self.position() <= F.lit(latest_arrival_micros) - retention_micros
        )
        if late_df.isEmpty():
            return None
        unmarked_ids_df = late_df.select("event_id").subtract(
            batch_df.filter("is_new").select("event_id")
        )
        marked_df = late_df.unionByName(
            unmarked_ids_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        existing_df = self.passed.read().select(
            F.col("event_id").alias("passed_id"), self.position().alias("passed_at")
        )
        is_duplicate = (F.col("event_id") == F.col("passed_id")) & (
            F.abs(self.position() - F.col("passed_at")) < retention_micros
        )
        return get_first_records(marked_df, _ORDER_COLUMNS).join(
            existing_df, is_duplicate, "left_anti"
        )
