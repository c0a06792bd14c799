"""Landing zone ingestion, either directly from producer events or from raw stream records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.events import deduplicate_events
from ledgerlake.runtime import run_concurrently
from ledgerlake.schemas import LONG, TEXT, columns
from ledgerlake.sources import files
from ledgerlake.sources.landing import LandingZone
from ledgerlake.sources.loads import AppendTable
from ledgerlake.streaming.backlog import OrderedJob
from ledgerlake.streaming.job import StreamJob
from ledgerlake.streaming.records import (
    BAD_RECORDS_SCHEMA,
    get_bad_records,
    get_first_records,
    decode_with_new_id_markers,
)

_LANDING_COUNTS_SCHEMA = columns(received=LONG, landed=LONG)
_SHARD_COUNTS_SCHEMA = columns(
    shard_id=TEXT, records=LONG, landed=LONG, rejected=LONG, last_sequence_number=LONG
)


def _append_to_landing_zone(
    zone: LandingZone,
    job_folder: str,
    load_name: str,
    events_df: DataFrame,
    partition_time_col: str,
) -> None:
    """Append a micro-batch to the landing zone, checking for already landed events only on replay."""
    marker_path = f"{job_folder}/begun/{load_name}"
    is_replay = files.exists(zone.spark, marker_path)
    if not is_replay:
        files.create_marker(zone.spark, marker_path)
    zone.append(events_df, F.col(partition_time_col), may_be_landed=is_replay)


@dataclass
class DirectLanding(StreamJob):
    """Lands deduplicated events, partitioned by ``folder_time`` (the micro-batch timestamp by default)."""

    zone: LandingZone
    folder_time: Column | None = None

    @cached_property
    def _receipts(self) -> AppendTable:
        return self._batch_table("receipts", _LANDING_COUNTS_SCHEMA)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        folder_time = (
            F.current_timestamp() if self.folder_time is None else self.folder_time
        )
        new_events_df = deduplicate_events(source).withColumn(
            "folder_time", folder_time
        )
        # Add one marker row per input event so that the received count includes dropped duplicates.
        received_markers_df = source.select(F.lit(True).alias("received"))

        def write_batch(batch_df: DataFrame, load_name: str) -> None:
            is_event = F.isnull("received")
            counts_df = batch_df.agg(
                F.count("received").alias("received"),
                F.count_if(is_event).alias("landed"),
            )
            run_concurrently(
                lambda: _append_to_landing_zone(
                    self.zone,
                    self.folder,
                    load_name,
                    batch_df.filter(is_event),
                    "folder_time",
                ),
                lambda: self._receipts.append(counts_df, load_name),
            )

        return [
            self._each_batch(
                new_events_df.unionByName(
                    received_markers_df, allowMissingColumns=True
                ),
                "landing",
                write_batch,
            )
        ]

    def read(self) -> DataFrame:
        return self.zone.read()

    def counts(self) -> Row:
        """Return the ``received`` and ``landed`` event counts across all runs."""
        return (
            self._receipts.read()
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in _LANDING_COUNTS_SCHEMA.names
                )
            )
            .first()
        )


@dataclass
class Drain(OrderedJob):
    """Lands the first record of each event, partitioned by arrival hour, and quarantines bad records.

    Deduplication state never expires, so duplicates are dropped however late they arrive. Records may be unordered
    within a micro-batch, but sequence numbers must increase across batches, which ``in_order`` ensures. If a record
    for an already landed event falls below the high-water mark of earlier batches, the wrong record may have landed,
    so the job fails unless ``strict_order`` is disabled.
    """

    zone: LandingZone
    allow_empty_id: bool = False
    strict_order: bool = True

    def position(self) -> Column:
        return F.col("sequence_number")

    @cached_property
    def quarantine(self) -> AppendTable:
        return self._batch_table("quarantine", BAD_RECORDS_SCHEMA)

    @cached_property
    def _tallies(self) -> AppendTable:
        return self._batch_table("tallies", _SHARD_COUNTS_SCHEMA)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        def write_batch(batch_df: DataFrame, load_name: str) -> None:
            if self.strict_order and not self._tallies.has(load_name):
                self._check_order(batch_df)
            deduplicated_df = self._staged(
                get_first_records(batch_df, ["sequence_number"]), "winners"
            )
            run_concurrently(
                lambda: _append_to_landing_zone(
                    self.zone, self.folder, load_name, deduplicated_df, "arrival_ts"
                ),
                lambda: self.quarantine.append(get_bad_records(batch_df), load_name),
                lambda: self._tallies.append(
                    _count_records_by_shard(batch_df, deduplicated_df), load_name
                ),
            )

        return [
            self._each_batch(
                decode_with_new_id_markers(source, allow_empty_id=self.allow_empty_id),
                "drain",
                write_batch,
            )
        ]

    def read(self) -> DataFrame:
        return self.zone.read()

    def landed_count(self) -> int:
        """Return the number of events landed across all runs."""
        return self._tallies.read().agg(F.zeroifnull(F.sum("landed"))).first()[0]

    def shard_report(self) -> DataFrame:
        """Return each shard's record counts by outcome and its highest sequence number across all runs."""
        per_shard = self._tallies.read().groupBy("shard_id")
        return per_shard.agg(
            F.sum("records").alias("records"),
            F.sum("landed").alias("landed"),
            (F.sum("records") - F.sum("landed") - F.sum("rejected")).alias(
                "duplicates"
            ),
            F.sum("rejected").alias("rejected"),
            F.max("last_sequence_number").alias("last_sequence_number"),
        )

    def _check_order(self, batch_df: DataFrame) -> None:
        high_water_mark = (
            self._tallies.read().agg(F.max("last_sequence_number")).first()[0]
            if self._tallies.loads()
            else None
        )
        out_of_order_df = batch_df.filter(
            F.col("sequence_number") < F.lit(high_water_mark)
        ).dropna(subset="event_id")
        if out_of_order_df.isEmpty():
            return
        if record := out_of_order_df.join(
            batch_df.filter("is_new").select("event_id"), "event_id", "left_anti"
        ).first():
            raise ValueError(
                f"Record {record.sequence_number} of a landed event came after record {high_water_mark}."
            )


def _count_records_by_shard(
    batch_df: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Count a micro-batch's total, landed and rejected records per shard."""
    records_df = batch_df.filter(F.isnull("is_new")).withColumn(
        "is_bad", F.isnull("event_id")
    )
    landed_df = deduplicated_df.select("shard_id", F.lit(True).alias("has_landed"))
    outcomes_df = records_df.unionByName(landed_df, allowMissingColumns=True)
    return outcomes_df.groupBy("shard_id").agg(
        F.count("is_bad").alias("records"),
        F.count("has_landed").alias("landed"),
        F.count_if("is_bad").alias("rejected"),
        F.max("sequence_number").alias("last_sequence_number"),
    )
