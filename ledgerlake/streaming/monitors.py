"""Streaming aggregations that monitor event volume, customer totals, lateness and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from ledgerlake.functions.payloads import with_decoded_event
from ledgerlake.functions.times import DAY, HOUR, MINUTE, utc_hour_start
from ledgerlake.operators.events import (
    EVENT_TOTAL_COLUMNS,
    event_total_aggregates,
    deduplicate_events,
    select_timestamped_events,
    with_event_time,
)
from ledgerlake.schemas import EVENTS, LONG, TEXT, TIMESTAMP, columns
from ledgerlake.streaming.job import AggregateJob


class HourlyVolume(AggregateJob):
    """Aggregates volume and flagged events by UTC event hour and type. Events with no event time are quarantined."""

    schema = columns(hour_start=TIMESTAMP, type=TEXT, **EVENT_TOTAL_COLUMNS)
    keys = ("hour_start", "type")

    def aggregate(self, source: DataFrame) -> DataFrame:
        events_df = select_timestamped_events(source, "type", "amount", "fraud_flag")
        return events_df.groupBy(
            utc_hour_start("event_time").alias("hour_start"), "type"
        ).agg(*event_total_aggregates())

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        missing_time_df = (
            with_event_time(source).filter(F.isnull("event_time")).select(EVENTS.names)
        )
        return [*super().start(source), self._append(missing_time_df, "set_aside")]

    def set_aside(self) -> DataFrame:
        return self._appended("set_aside", EVENTS)


class CustomerTotals(AggregateJob):
    """Maintains each customer's running totals and latest event by event time."""

    schema = columns(
        customer_id=TEXT,
        **EVENT_TOTAL_COLUMNS,
        last_event_ts=TIMESTAMP,
        last_event_id=TEXT,
    )
    keys = ("customer_id",)

    def aggregate(self, source: DataFrame) -> DataFrame:
        events_df = with_event_time(
            deduplicate_events(source.filter(F.isnotnull("customer_id")).drop("type"))
        )
        event_struct = F.struct(
            F.col("event_time").alias("last_event_ts"),
            F.col("event_id").alias("last_event_id"),
        )
        latest_event = F.max(F.when(F.isnotnull("event_time"), event_struct))
        totals_df = events_df.groupBy("customer_id").agg(
            *event_total_aggregates(), latest_event.alias("latest")
        )
        return totals_df.select("customer_id", *EVENT_TOTAL_COLUMNS, "latest.*")


class LatenessReport(AggregateJob):
    """Counts valid records per arrival hour, bucketed by the delay between event time and arrival time."""

    _CLASSES = (
        "unreadable",
        "early",
        "within_minute",
        "within_hour",
        "within_day",
        "over_day",
    )
    schema = columns(
        arrival_hour=TIMESTAMP, records=LONG, **dict.fromkeys(_CLASSES, LONG)
    )
    keys = ("arrival_hour",)

    def aggregate(self, source: DataFrame) -> DataFrame:
        valid_df = with_event_time(
            with_decoded_event(source, ["event_id", "event_ts"]).filter(
                F.col("event_id") != ""
            )
        )
        delay = F.col("delay")
        lateness_bucket = (
            F.when(delay.isNull(), "unreadable")
            .when(delay < 0, "early")
            .when(delay <= MINUTE, "within_minute")
            .when(delay <= HOUR, "within_hour")
            .when(delay <= DAY, "within_day")
            .otherwise("over_day")
        )
        bucket_counts = (
            F.count_if(F.col("lateness") == name).alias(name) for name in self._CLASSES
        )
        return (
            valid_df.withColumn(
                "delay", F.unix_micros("arrival_ts") - F.unix_micros("event_time")
            )
            .withColumn("lateness", lateness_bucket)
            .groupBy(utc_hour_start("arrival_ts").alias("arrival_hour"))
            .agg(F.count("*").alias("records"), *bucket_counts)
        )


class HeavyCustomers(AggregateJob):
    """Detects hot partition keys using a per-shard frequent-items sketch in the state store.

    Each sketch tracks about 1,500 keys regardless of cardinality, with a count error below 0.2% of the
    shard's records.
    """

    _TRACKED_KEYS = 1000
    _STORED_KEYS = 100
    schema = columns(
        shard_id=TEXT,
        shard_records=LONG,
        busiest=ArrayType(columns(item=TEXT, count=LONG)),
    )
    keys = ("shard_id",)

    def aggregate(self, source: DataFrame) -> DataFrame:
        top_keys = F.expr(
            f"approx_top_k(partition_key, {self._STORED_KEYS}, {self._TRACKED_KEYS})"
        )
        return source.groupBy("shard_id").agg(
            F.count("*").alias("shard_records"), top_keys.alias("busiest")
        )

    def read(self, min_share: float = 0.015) -> DataFrame:
        """Return keys estimated to account for at least ``min_share`` of their shard's records.

        The default includes every key whose true share is at least 2%.
        """
        if min_share < 1 / self._STORED_KEYS:
            raise ValueError(
                f"Only keys with at least 1/{self._STORED_KEYS} of a shard are sure to be stored."
            )
        key_counts = F.inline("busiest").alias("partition_key", "estimated_records")
        estimates_df = super().read().select("shard_id", key_counts, "shard_records")
        return estimates_df.filter(
            F.col("estimated_records") >= min_share * F.col("shard_records")
        )
