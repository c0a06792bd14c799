"""End-to-end event pipeline: ingest producer events into the landing zone and compact them into silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import utc_date
from ledgerlake.operators.events import event_total_aggregates, with_event_time
from ledgerlake.runtime import from_records, run_concurrently
from ledgerlake.schemas import DATE, EVENTS, LONG, TEXT, TIMESTAMP, columns
from ledgerlake.sources import files
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.landing import LandingZone
from ledgerlake.streaming.landing import DirectLanding, Drain
from ledgerlake.streaming.topic import Publisher

SILVER_EVENTS = columns(
    EVENTS, landing_hour=TEXT, event_time=TIMESTAMP, event_date=DATE
)
_SUMMARY_SCHEMA = columns(
    events=LONG, stream_puts=LONG, landed_from_stream=LONG, landed_direct=LONG
)


def run_events(
    source: DataFrame,
    checkpoint_dir: str,
    topic: str | None = None,
    landing: str | None = None,
    folder_time: Column | None = None,
) -> DataFrame:
    """Ingest each stream event exactly once, through the ``topic`` directory if set, otherwise directly.

    Processes all available events, tracks progress in ``checkpoint_dir``, and returns one row of cumulative counts
    across all runs. Without a ``landing`` directory this is a no-op and all counts are 0. Events are partitioned
    by arrival hour, which ``folder_time`` can override for direct ingestion.
    """
    spark = source.sparkSession
    counts = dict.fromkeys(_SUMMARY_SCHEMA.names, 0)
    if landing and topic:
        publisher = Publisher(spark, topic).run(source)
        # Allow empty IDs to match direct ingestion, which accepts any ID from the producer.
        ingestion = Drain(
            spark, checkpoint_dir, LandingZone(spark, landing), allow_empty_id=True
        ).run(publisher.subscribe())
        published, keyless, landed = run_concurrently(
            publisher.read().count, publisher.set_aside().count, ingestion.landed_count
        )
        counts |= {
            "events": published + keyless,
            "stream_puts": published,
            "landed_from_stream": landed,
        }
    elif landing:
        direct = DirectLanding(
            spark, checkpoint_dir, LandingZone(spark, landing), folder_time=folder_time
        ).run(source)
        counts["events"], counts["landed_direct"] = direct.counts()
    return from_records(spark, [counts], _SUMMARY_SCHEMA)


def compact_landing(zone: LandingZone, lake: Lake) -> DataFrame:
    """Overwrite silver ``payment_events`` with all landed events, typed and partitioned by UTC event date.

    Each partition gets one file, or several well-sized files if it is large. Events without a parseable timestamp
    go to the null partition. Existing data remains until the write completes. The landing zone is append-only,
    so dynamic partition overwrite leaves no stale partitions.
    """
    path = f"{lake.root}/silver/payment_events"
    events = with_event_time(zone.read()).withColumn(
        "event_date", utc_date("event_time")
    )
    writer = events.hint("rebalance", "event_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", "event_date")
    return files.read_or_empty(zone.spark, path, SILVER_EVENTS)


def summarize_events_by_date(silver_events: DataFrame) -> DataFrame:
    """Return control totals and the number of distinct landing-hour partitions for each event date."""
    landing_hours = F.count_distinct("landing_hour").alias("landing_hours")
    return silver_events.groupBy("event_date").agg(
        *event_total_aggregates(), landing_hours
    )
