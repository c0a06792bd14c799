"""Queries that run streaming jobs over an entire input table and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.payloads import with_decoded_event
from ledgerlake.models.fraud import train_event_model
from ledgerlake.operators.reports import run_saved_query
from ledgerlake.plans.events import (
    compact_landing,
    summarize_events_by_date,
    run_events,
)
from ledgerlake.queries.lake import RUN_TIME
from ledgerlake.queries.sql_parts import (
    CURRENT_ACCOUNTS_CTES,
    DISTINCT_EVENTS_CTE,
    EVENT_TIME_EXPR,
    LANDED_CTES,
    SILVER_CTE,
    ranked_sql,
    total,
)
from ledgerlake.runtime import for_each, new_scratch_path
from ledgerlake.schemas import EVENTS
from ledgerlake.sources.catalog import Catalog
from ledgerlake.sources.inputs import read_table, stream_table
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.landing import LandingZone, backfill_time
from ledgerlake.streaming.alerts import (
    AlertEnrichment,
    FraudScoring,
    TransferCashOuts,
    VelocityAlerts,
)
from ledgerlake.streaming.balances import AccountBalances
from ledgerlake.streaming.landing import Drain
from ledgerlake.streaming.monitors import (
    CustomerTotals,
    HeavyCustomers,
    HourlyVolume,
    LatenessReport,
)
from ledgerlake.streaming.records import BoundedDeduplication
from ledgerlake.streaming.sessions import CustomerSessions
from ledgerlake.streaming.topic import Publisher, Sink

_EVENT_TOTAL_EXPRS = f"""count(*) AS event_count, {total("amount")} AS event_amount,
       count(*) FILTER (fraud_flag = 'Yes') AS flagged_count"""


def stream_publish_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to a topic, consume and deduplicate them, land them as JSON, and return the record counts.

    Events without a customer have no partition key and are excluded, so ``stream_puts`` may be less than ``events``.
    """
    base_dir = new_scratch_path(spark, "events")
    return run_events(
        _read_event_stream(spark, data_dir),
        f"{base_dir}/job",
        topic=f"{base_dir}/topic",
        landing=f"{base_dir}/landing",
    )


STREAM_PUBLISH_AND_LAND_SQL = """
SELECT count(*) AS events, count(*) FILTER (customer_id != '') AS stream_puts,
       count(DISTINCT event_id) FILTER (customer_id != '') AS landed_from_stream, 0::BIGINT AS landed_direct
FROM payment_events"""


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events as JSON keyed by customer ID and return the topic's records.

    Events without a customer are excluded. Deduplication is left to the consumer.
    """
    records_df = (
        Publisher(spark, new_scratch_path(spark, "topic"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )
    return with_decoded_event(records_df, ["event_id"]).select(
        "partition_key", "event_id", "payload"
    )


def stream_publish_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to two custom sinks, gzipped JSON Lines and ORC, and read them back.

    Both sinks must contain the same records, preserving case, whitespace and null versus empty strings.
    """

    def publish_and_read(sink: Sink) -> DataFrame:
        records_df = (
            Publisher(spark, new_scratch_path(spark, "publisher"), sink=sink)
            .run(_read_event_stream(spark, data_dir))
            .read()
        )
        return with_decoded_event(records_df).select(
            F.lit(sink.format).alias("sink"), "partition_key", *EVENTS.names
        )

    sinks = Sink(
        "json", new_scratch_path(spark, "json"), {"compression": "gzip"}
    ), Sink("orc", new_scratch_path(spark, "orc"))
    json_df, orc_df = for_each(publish_and_read, sinks)
    return json_df.unionByName(orc_df)


STREAM_PUBLISH_TO_SINK_SQL = """
SELECT unnest(['json', 'orc']) AS sink, customer_id AS partition_key,
       * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
FROM payment_events WHERE customer_id != ''
"""


def stream_direct_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landing zone by event time, bypassing the topic, and return totals per hourly partition.

    Resent events are deduplicated. Events without a valid timestamp fall back to the run time.
    """
    landing_zone = LandingZone.scratch(spark)
    job_dir = new_scratch_path(spark, "events")
    run_events(
        _read_event_stream(spark, data_dir),
        job_dir,
        landing=landing_zone.path,
        folder_time=backfill_time(RUN_TIME),
    )
    return landing_zone.folder_totals()


STREAM_DIRECT_LANDING_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT strftime(coalesce(event_time, TIMESTAMP '2026-03-19'), '%Y/%m/%d/%H') AS landing_hour,
       count(*) AS event_count, {total("amount")} AS event_amount
FROM distinct_events GROUP BY landing_hour"""


def stream_drain_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all shards into the landing zone and return the first record of each event.

    Duplicates are dropped regardless of how late they arrive, and records that cannot be decoded are quarantined.
    """
    return _drain_backlog(spark, data_dir).read()


STREAM_DRAIN_TO_LANDING_SQL = f"""
WITH {LANDED_CTES} SELECT event_id, event_ts, type, amount, customer_id, fraud_flag, landing_hour FROM landed"""


def stream_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved landing zone query for event count and amount per type, ranked by descending count."""
    catalog = Catalog.scratch(spark)
    catalog.register_landing_zone(_drain_backlog(spark, data_dir))
    return run_saved_query(catalog, "stream_volume")


STREAM_PAYMENT_VOLUME_SQL = f"WITH {LANDED_CTES} " + ranked_sql(
    f"SELECT type, count(*) AS event_count, {total('amount')} AS event_amount FROM landed GROUP BY type",
    "event_count",
)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing zone's small files into a silver table and return totals per event date.

    The landing zone is partitioned by arrival time, but analysts query by event date and need fewer, typed files.
    """
    return summarize_events_by_date(
        compact_landing(_drain_backlog(spark, data_dir), Lake.scratch(spark))
    )


LANDING_COMPACTION_SQL = f"""
WITH {LANDED_CTES}
SELECT ({EVENT_TIME_EXPR})::DATE AS event_date, {_EVENT_TOTAL_EXPRS}, count(DISTINCT landing_hour) AS landing_hours
FROM landed GROUP BY event_date"""


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping event IDs in state only for the stream's retention period.

    State stays bounded on an unbounded stream. No event is lost, but duplicates arriving after 24 hours may be emitted.
    """
    job = (
        BoundedDeduplication(spark, new_scratch_path(spark, "deduplication"))
        .in_order()
        .run(_read_backlog_stream(spark, data_dir))
    )
    return job.read().select("sequence_number", "event_id", "arrival_ts")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and flagged event counts by event-time hour and type.

    Late events update their original hourly window, with no limit on lateness.
    """
    return (
        HourlyVolume(spark, new_scratch_path(spark, "hourly_volume"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, type, {_EVENT_TOTAL_EXPRS}
FROM distinct_events WHERE event_time IS NOT NULL GROUP BY hour_start, type"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with five or more payments in a ten-minute sliding window.

    The window slides every five minutes, so a short burst that crosses one window's boundary falls within the next.
    """
    return (
        VelocityAlerts(spark, new_scratch_path(spark, "velocity"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


STREAM_VELOCITY_ALERTS_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT customer_id, window_start, count(*) AS event_count, {total("amount")} AS event_amount
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5])) AS window_start
      FROM distinct_events WHERE event_time IS NOT NULL AND customer_id IS NOT NULL)
GROUP BY customer_id, window_start HAVING count(*) >= 5"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, splitting on inactivity gaps longer than 30 minutes.

    A late event can extend a session or merge two adjacent sessions.
    """
    return (
        CustomerSessions(spark, new_scratch_path(spark, "sessions"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH {DISTINCT_EVENTS_CTE},
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS gap
    FROM distinct_events WHERE event_time IS NOT NULL AND customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY customer_id ORDER BY event_time) AS number
    FROM gaps)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, {_EVENT_TOTAL_EXPRS}
FROM numbered GROUP BY customer_id, number"""


def stream_transfer_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers followed within an hour by a cash-out with the same customer and amount.

    A transfer followed by an immediate withdrawal is a common fraud pattern for emptying an account.
    """
    return (
        TransferCashOuts(spark, new_scratch_path(spark, "cash_outs"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


STREAM_TRANSFER_CASH_OUT_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT t.event_id AS transfer_event_id, c.event_id AS cash_out_event_id, customer_id, amount,
       (epoch_us(c.event_time) - epoch_us(t.event_time)) // 1000000 AS delay_seconds
FROM distinct_events t JOIN distinct_events c USING (customer_id, amount)
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND amount > 0
  AND c.event_time BETWEEN t.event_time AND t.event_time + INTERVAL 1 HOUR"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running totals and latest event.

    The output is a serving table with one row per customer for point lookups.
    """
    return (
        CustomerTotals(spark, new_scratch_path(spark, "customer_totals"))
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


STREAM_CUSTOMER_TOTALS_SQL = f"""
WITH {DISTINCT_EVENTS_CTE}
SELECT customer_id, {_EVENT_TOTAL_EXPRS}, max(event_time) AS last_event_ts,
       last(event_id ORDER BY event_time, event_id) FILTER (event_time IS NOT NULL) AS last_event_id
FROM distinct_events WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def stream_alert_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flagged event with the customer's batch payment history.

    ``amount_ratio`` compares the amount with the customer's historical average to help analysts spot outliers.
    """
    job = AlertEnrichment(
        spark,
        new_scratch_path(spark, "enrichment"),
        read_table(spark, data_dir, "payments"),
    )
    return job.run(_read_event_stream(spark, data_dir)).read()


STREAM_ALERT_ENRICHMENT_SQL = f"""
WITH {SILVER_CTE}, {DISTINCT_EVENTS_CTE},
history AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (fraud_flag = 'Yes') AS alerts,
           avg(amount) FILTER (amount > 0) AS usual_amount
    FROM silver GROUP BY customer_id)
SELECT event_id, customer_id, amount, coalesce(n, 0) AS history_count, coalesce(alerts, 0) AS history_alerts,
       usual_amount, amount / usual_amount AS amount_ratio
FROM distinct_events LEFT JOIN history USING (customer_id) WHERE fraud_flag = 'Yes'"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's fraud probability with a model trained on the batch payments.

    The only features are type and amount, since events do not include balances.
    """
    base_dir = new_scratch_path(spark, "scoring")
    train_event_model(read_table(spark, data_dir, "payments"), f"{base_dir}/model")
    return (
        FraudScoring(spark, f"{base_dir}/job", f"{base_dir}/model")
        .run(_read_event_stream(spark, data_dir))
        .read()
    )


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event lateness per arrival hour.

    Useful for detecting producer lag and choosing a watermark delay.
    """
    records_df = stream_table(spark, data_dir, "stream_records")
    return (
        LatenessReport(spark, new_scratch_path(spark, "lateness"))
        .run(records_df)
        .read()
    )


STREAM_LATENESS_REPORT_SQL = f"""
WITH {LANDED_CTES}
SELECT date_trunc('hour', arrival) AS arrival_hour, count(*) AS records,
       count(*) FILTER (delay IS NULL) AS unreadable, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 60) AS within_minute,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS within_hour,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day, count(*) FILTER (delay > 86400) AS over_day
FROM (SELECT *, (epoch_us(arrival) - epoch_us({EVENT_TIME_EXPR})) / 1e6 AS delay FROM decoded WHERE event_id IS NOT NULL)
GROUP BY arrival_hour"""


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers are hot keys in each shard, using bounded memory.

    Keys with at least 2% of their shard's records are always reported; keys below 1% never are.
    """
    records_df = stream_table(spark, data_dir, "stream_records")
    return (
        HeavyCustomers(spark, new_scratch_path(spark, "heavy_customers"))
        .run(records_df)
        .read()
    )


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account CDC stream and return gold balances per account type.

    An account that changes type moves to its new group, and empty groups are removed.
    """
    job = AccountBalances(
        spark,
        new_scratch_path(spark, "balances"),
        read_table(spark, data_dir, "accounts"),
    )
    return job.run(stream_table(spark, data_dir, "account_changes")).read()


STREAM_ACCOUNT_BALANCES_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTES}
SELECT account_type, count(*) AS account_count, {total("balance")} AS total_balance
FROM current_accounts GROUP BY account_type"""


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "payment_events")


def _read_backlog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_records", batch_bytes=None)


def _drain_backlog(spark: SparkSession, data_dir: str) -> LandingZone:
    landing_zone = LandingZone.scratch(spark)
    Drain(spark, new_scratch_path(spark, "drain"), landing_zone).in_order().run(
        _read_backlog_stream(spark, data_dir)
    )
    return landing_zone
