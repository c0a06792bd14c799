"""Landing zone for payment events, stored as JSON Lines and partitioned by ``year=/month=/day=/hour=`` in UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import finite_or_null, money_sum
from ledgerlake.functions.times import HOUR, parse_event_time, period_number, utc_date
from ledgerlake.runtime import default_settings, new_scratch_path
from ledgerlake.schemas import EVENTS, TEXT, columns
from ledgerlake.sources import files

_PARTITION_COLUMNS = ("year", "month", "day", "hour")
_LANDING_SCHEMA = columns(EVENTS, **dict.fromkeys(_PARTITION_COLUMNS, TEXT))
# Opening a directory costs more than writing a small partition, so avoid coalescing small partitions into one task.
# Split large partitions early, since JSON output is several times the size of the shuffle data.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def backfill_time(run_time: datetime) -> Column:
    """Return the partition timestamp for a backfill: the event time, or ``run_time`` if it can't be parsed."""
    return F.coalesce(parse_event_time(), F.lit(run_time))


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> LandingZone:
        """Create an empty landing zone in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "landing"))

    def append(
        self, events: DataFrame, folder_time: Column, may_be_landed: bool = False
    ) -> None:
        """Append events to hourly partitions by ``folder_time``: one file per partition, more for large ones.

        With ``may_be_landed``, events already in the target partitions are skipped, so an interrupted
        write can be retried idempotently. No other partitions are listed or read.
        """
        date = utc_date("folder_time")
        df = events.withColumns(
            {"amount": finite_or_null("amount"), "folder_time": folder_time}
        ).select(
            *EVENTS.names,
            _zero_pad(F.year(date), 4).alias("year"),
            _zero_pad(F.month(date), 2).alias("month"),
            _zero_pad(F.day(date), 2).alias("day"),
            _zero_pad(F.pmod(period_number("folder_time", HOUR), F.lit(24)), 2).alias(
                "hour"
            ),
        )
        if may_be_landed:
            hours = df.select(*_PARTITION_COLUMNS).distinct().collect()
            paths = [
                "/".join(
                    [
                        self.path,
                        *(f"{name}={hour[name]}" for name in _PARTITION_COLUMNS),
                    ]
                )
                for hour in hours
            ]
            if existing := [path for path in paths if files.exists(self.spark, path)]:
                df = df.join(
                    self.spark.read.schema(EVENTS).json(existing, mode="FAILFAST"),
                    "event_id",
                    "left_anti",
                )
        with default_settings(df.sparkSession, _PARTITION_SIZE_SETTINGS):
            df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
                *_PARTITION_COLUMNS
            ).json(self.path, mode="append", ignoreNullFields=False)

    def read(self) -> DataFrame:
        """Read all events with a ``landing_hour`` column (``yyyy/MM/dd/HH``) that supports partition pruning."""
        events = files.read_or_empty(self.spark, self.path, _LANDING_SCHEMA, "json")
        return events.select(*EVENTS.names, _landing_hour().alias("landing_hour"))

    def folder_totals(self) -> DataFrame:
        """Return the event count and total amount for each hourly partition."""
        totals = F.count("*").alias("event_count"), money_sum("amount").alias(
            "event_amount"
        )
        return self.read().groupBy("landing_hour").agg(*totals)


def _landing_hour() -> Column:
    return F.concat_ws("/", *_PARTITION_COLUMNS)


def _zero_pad(number: Column, min_width: int) -> Column:
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(min_width)), "0")
