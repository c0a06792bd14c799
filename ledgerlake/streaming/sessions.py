"""Customer sessionization that handles arbitrarily late events.

Spark's built-in session windows emit a session only after the watermark closes it, drop late events, and
shuffle all of a customer's events to one task. This job stores sessions in a table instead, and each
micro-batch replaces the sessions it extends or merges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.money import money_sum
from ledgerlake.functions.times import MINUTE, period_number
from ledgerlake.operators.events import (
    EVENT_TOTAL_COLUMNS,
    event_total_aggregates,
    select_timestamped_customer_events,
)
from ledgerlake.schemas import TEXT, TIMESTAMP, columns
from ledgerlake.sources.loads import DELETED_COLUMN, KeyedTable
from ledgerlake.streaming.job import StreamJob

SESSION_GAP = 30 * MINUTE
_SESSIONS_SCHEMA = columns(
    customer_id=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    **EVENT_TOTAL_COLUMNS,
)


class CustomerSessions(StreamJob):
    """Groups each customer's payments into sessions separated by more than ``SESSION_GAP`` of inactivity."""

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/table",
            _SESSIONS_SCHEMA,
            ["customer_id", "session_start"],
        )

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        events_df = select_timestamped_customer_events(source, "amount", "fraud_flag")
        return [self._each_batch(events_df, "table", self._extend)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _extend(self, events_df: DataFrame, load_name: str) -> None:
        # Events in the same SESSION_GAP-wide time bucket always share a session. Pre-aggregating limits skew:
        # the window in _merge receives at most one new row per customer and bucket.
        partial_sessions_df = events_df.groupBy(
            "customer_id", period_number("event_time", SESSION_GAP)
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *event_total_aggregates(),
        )
        existing_df = self._within_reach(events_df).withColumn(
            "stored_start", F.col("session_start")
        )
        merged_df = _merge(
            existing_df.unionByName(
                partial_sessions_df.select(_SESSIONS_SCHEMA.names),
                allowMissingColumns=True,
            )
        )

        # A merged session is keyed by its earliest start time. Emit tombstones for the superseded keys.
        exploded_start = F.explode(
            F.array_union(F.array("session_start"), "stored_starts")
        )
        changes_df = merged_df.withColumn("start", exploded_start).withColumns(
            {
                "session_start": F.col("start"),
                DELETED_COLUMN: F.col("start") != F.col("session_start"),
            }
        )
        self.table.upsert(changes_df, load_name)

    def _within_reach(self, events_df: DataFrame) -> DataFrame:
        """Return existing sessions for the batch's customers, excluding those that ended too early to be affected."""
        if not self.table.loads():
            return self.table.read()
        cutoff_micros = events_df.agg(
            F.unix_micros(F.min("event_time")) - SESSION_GAP
        ).first()[0]
        is_recent = F.col("session_end") >= F.timestamp_micros(
            F.lit(cutoff_micros).cast("long")
        )
        customers_df = events_df.select("customer_id").distinct()
        return self.table.read(
            lambda sessions_df: sessions_df.filter(is_recent).join(
                customers_df, "customer_id", "left_semi"
            )
        )


def _merge(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``SESSION_GAP`` apart, and return those with new events."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("session_start") - F.unix_micros(max_previous_end) > SESSION_GAP
    )
    return (
        partial_sessions_df.withColumn("opens_session", is_new_session)
        .withColumn("session", F.count_if("opens_session").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            money_sum("event_amount").alias("event_amount"),
            F.sum("flagged_count").alias("flagged_count"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.isnull("stored_start")).alias("has_new_events"),
        )
        .filter("has_new_events")
    )
