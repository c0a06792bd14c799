"""Streaming fraud detection jobs for payment events."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.money import finite_or_null, is_above, money_sum
from ledgerlake.functions.times import HOUR, SECOND, floor_div
from ledgerlake.models.fraud import FraudModel, event_features
from ledgerlake.operators.customers import summarize_payment_history
from ledgerlake.operators.events import (
    deduplicate_events,
    select_timestamped_customer_events,
)
from ledgerlake.operators.fraud import is_flagged
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import overwrite_parquet
from ledgerlake.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns
from ledgerlake.sources.loads import AppendTable
from ledgerlake.streaming.job import AggregateJob, StreamJob

_CASH_OUT_PAIRS_SCHEMA = columns(
    transfer_event_id=TEXT,
    cash_out_event_id=TEXT,
    customer_id=TEXT,
    amount=DOUBLE,
    delay_seconds=LONG,
)
_ENRICHED_ALERTS_SCHEMA = columns(
    event_id=TEXT,
    customer_id=TEXT,
    amount=DOUBLE,
    history_count=LONG,
    history_alerts=LONG,
    usual_amount=DOUBLE,
    amount_ratio=DOUBLE,
)
_SCORES_SCHEMA = columns(event_id=TEXT, type=TEXT, amount=DOUBLE, score=DOUBLE)


@dataclass
class VelocityAlerts(AggregateJob):
    """Flag customers with at least ``min_events`` payments in a sliding event-time window."""

    schema = columns(
        customer_id=TEXT, window_start=TIMESTAMP, event_count=LONG, event_amount=DOUBLE
    )
    keys = ("customer_id", "window_start")

    min_events: int = 5
    window: str = "10 minutes"
    slide: str = "5 minutes"

    def aggregate(self, source: DataFrame) -> DataFrame:
        # Counts only increase, so a stored alert never has to be retracted.
        return (
            select_timestamped_customer_events(source, "amount")
            .groupBy("customer_id", F.window("event_time", self.window, self.slide))
            .agg(
                F.count("*").alias("event_count"),
                money_sum("amount").alias("event_amount"),
            )
            .filter(F.col("event_count") >= self.min_events)
            .select(
                "customer_id",
                F.col("window.start").alias("window_start"),
                "event_count",
                "event_amount",
            )
        )


@dataclass
class TransferCashOuts(StreamJob):
    """Match transfers to cash-outs with the same customer and amount up to an hour later, in any arrival order.

    A customer repeating one amount within an hour can skew the join, so cash-outs are salted into ``lanes`` buckets
    by event id and transfers are replicated to each. Checkpointed state depends on ``lanes``; keep it fixed on restart.
    """

    lanes: int = 4

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        def build_join_side(event_type: str) -> DataFrame:
            filtered = source.filter(
                (F.col("type") == event_type) & is_above("amount", 0)
            )
            events = select_timestamped_customer_events(filtered, "amount")
            prefix = event_type.lower()
            event_micros = F.unix_micros("event_time")
            prefixed_columns = F.col("event_id").alias(
                f"{prefix}_event_id"
            ), event_micros.alias(f"{prefix}_time")
            return events.select(
                "customer_id",
                "amount",
                floor_div(event_micros, HOUR).alias("hour"),
                *prefixed_columns,
            )

        # Including the hour in the join key limits matches to events close in time and spreads a high-volume
        # customer's state across partitions. Each transfer is replicated to its own hour and the next.
        transfers = build_join_side("TRANSFER").withColumn(
            "hour", F.explode(F.array("hour", F.col("hour") + 1))
        )
        transfers = transfers.withColumn(
            "lane", F.explode(F.lit(list(range(self.lanes))))
        )
        cash_outs = build_join_side("CASH_OUT").withColumn(
            "lane", F.pmod(F.hash("cash_out_event_id"), F.lit(self.lanes))
        )
        delay = F.col("cash_out_time") - F.col("transfer_time")
        pairs = (
            transfers.join(cash_outs, ["customer_id", "amount", "hour", "lane"])
            .filter(delay.between(0, HOUR))
            .withColumn("delay_seconds", floor_div(delay, SECOND))
        )
        return [self._append(pairs.select(_CASH_OUT_PAIRS_SCHEMA.names), "pairs")]

    def read(self) -> DataFrame:
        return self._appended("pairs", _CASH_OUT_PAIRS_SCHEMA)


@dataclass
class AlertEnrichment(StreamJob):
    """Enrich flagged events with customer history from ``payments``, which is re-aggregated on every start.

    A stream-static join would shuffle the full history for every micro-batch. Joining each batch separately
    allows the history to be filtered first to the few customers with an alert.
    """

    payments: DataFrame

    @cached_property
    def table(self) -> AppendTable:
        return self._batch_table("alerts", _ENRICHED_ALERTS_SCHEMA)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        history = overwrite_parquet(
            summarize_payment_history(self.payments), f"{self.folder}/history"
        )
        flagged = source.filter(is_flagged()).select(
            "event_id", "customer_id", finite_or_null("amount").alias("amount")
        )

        def enrich_batch(alerts: DataFrame, load_name: str) -> None:
            matched_history = history.join(
                alerts.select("customer_id").distinct(), "customer_id", "left_semi"
            )
            enriched = (
                HotKeys.find(alerts, "customer_id")
                .lookup(alerts, matched_history, "left")
                .fillna(0, ["history_count", "history_alerts"])
                .withColumn("amount_ratio", F.try_divide("amount", "usual_amount"))
            )
            self.table.append(enriched, load_name)

        return [self._each_batch(deduplicate_events(flagged), "alerts", enrich_batch)]

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass
class FraudScoring(StreamJob):
    """Score each event's fraud probability with the model saved at ``model_path``, trained on ``event_features``."""

    model_path: str

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        model = FraudModel.load(self.spark, self.model_path, event_features)
        return [
            self._append(
                model.score(
                    deduplicate_events(source.select("event_id", "type", "amount"))
                ),
                "scores",
            )
        ]

    def read(self) -> DataFrame:
        return self._appended("scores", _SCORES_SCHEMA)
