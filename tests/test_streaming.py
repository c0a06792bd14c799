"""Streaming jobs produce the same tables regardless of input batching and restarts."""

from __future__ import annotations

import json
import time
from collections import Counter
from datetime import timedelta
from itertools import batched
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.models.fraud import train_event_model
from ledgerlake.operators.events import deduplicate_within_batches
from ledgerlake.plans.events import compact_landing, run_events
from ledgerlake.queries import streams
from ledgerlake.queries.lake import RUN_TIME
from ledgerlake.queries.sql_parts import EVENT_TIME_EXPR, LANDED_CTES, finite_or_null
from ledgerlake.schemas import EVENTS
from ledgerlake.sources import files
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
from ledgerlake.streaming.job import StreamJob
from ledgerlake.streaming.landing import DirectLanding, Drain
from ledgerlake.streaming.monitors import (
    CustomerTotals,
    HeavyCustomers,
    HourlyVolume,
    LatenessReport,
)
from ledgerlake.streaming.records import BoundedDeduplication
from ledgerlake.streaming.sessions import CustomerSessions
from ledgerlake.streaming.table_copy import TableCopy
from ledgerlake.streaming.topic import Publisher, Sink
from tests.compare import assert_matches_sql, assert_rows, to_row_tuples, run_sql
from tests.odd_tables import START, deliver, make_edge_case_tables

EDGE_CASE_TABLES = make_edge_case_tables()


def delete_last_commits(job: StreamJob) -> None:
    """Simulate a crash between writing a batch's output and committing its checkpoint."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to an input table and return that table as a stream."""

    def append_rows(table_name: str, rows):
        deliver(tmp_path, table_name, rows)
        return stream_table(spark, str(tmp_path), table_name)

    return append_rows


@pytest.fixture
def run_in_pieces(feed):
    """Run a job once for each third of an edge-case table. The third run replays the second run's batch."""

    def run(job: StreamJob, table_name: str = "payment_events", rows=None) -> StreamJob:
        rows = rows or EDGE_CASE_TABLES[table_name]
        for index, chunk in enumerate(batched(rows, len(rows) // 3 + 1)):
            job.run(feed(table_name, chunk))
            if index == 1:
                delete_last_commits(job)
        return job

    return run


def make_record(sequence_number: int, hours: float, event_id: str, **fields) -> dict:
    payload = json.dumps({"event_id": event_id, **fields})
    arrival_ts = START + timedelta(hours=hours)
    return {
        "sequence_number": sequence_number,
        "shard_id": "s",
        "partition_key": "k",
        "arrival_ts": arrival_ts,
        "payload": payload,
    }


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (HourlyVolume, "payment_events", streams.STREAM_HOURLY_VOLUME_SQL),
        (CustomerTotals, "payment_events", streams.STREAM_CUSTOMER_TOTALS_SQL),
        (VelocityAlerts, "payment_events", streams.STREAM_VELOCITY_ALERTS_SQL),
        (CustomerSessions, "payment_events", streams.STREAM_CUSTOMER_SESSIONS_SQL),
        (TransferCashOuts, "payment_events", streams.STREAM_TRANSFER_CASH_OUT_SQL),
        (LatenessReport, "stream_records", streams.STREAM_LATENESS_REPORT_SQL),
    ],
    ids=["hourly", "totals", "velocity", "sessions", "cash-outs", "lateness"],
)
def test_restarts_and_replays_are_idempotent(
    spark, folder, run_in_pieces, odd_dir, job, source, statement
):
    assert_matches_sql(
        run_in_pieces(job(spark, folder), source).read(), statement, odd_dir
    )


def test_retries_are_deduplicated_before_shuffle(table):
    deduplicated_df = deduplicate_within_batches(
        table(EVENTS, *[("stuck",)] * 5000, ("other",), (None,)).coalesce(1)
    )
    assert_rows(deduplicated_df.select("event_id"), [("stuck",), ("other",), (None,)])


def test_skewed_cash_out_key_is_spread_across_state_partitions(spark, folder, feed):
    shared_fields = {
        "event_ts": "2026-03-02T00:30:00Z",
        "amount": 5.0,
        "customer_id": "C1",
    }
    events = [
        {"event_id": f"e{n}", "type": "CASH_OUT" if n else "TRANSFER", **shared_fields}
        for n in range(401)
    ]
    assert (
        TransferCashOuts(spark, folder, lanes=32)
        .run(feed("payment_events", events))
        .read()
        .count()
        == 400
    )
    state_df = spark.read.load(
        f"{folder}/progress/pairs", "statestore", joinSide="right"
    )
    assert (
        max(
            row_count
            for _, row_count in state_df.groupBy("partition_id").count().collect()
        )
        < 240
    )


def test_events_without_event_time_are_quarantined(spark, folder, odd_dir):
    job = HourlyVolume(spark, folder).run(
        stream_table(spark, odd_dir, "payment_events", batch_bytes=1)
    )
    assert_matches_sql(
        job.set_aside(), f"FROM payment_events WHERE {EVENT_TIME_EXPR} IS NULL", odd_dir
    )
    assert len(job.table.loads()) == 2


def test_late_event_merges_two_sessions(spark, folder, feed):
    job = CustomerSessions(spark, folder)
    for minutes, expected_counts in [
        ((10, 70, 200), [1, 1, 1]),
        ((40,), [3, 1]),
        ((0, 231), [4, 1, 1]),
    ]:
        timestamps = (START + timedelta(minutes=minute) for minute in minutes)
        events = [
            {"event_id": str(ts), "event_ts": ts.isoformat(), "customer_id": "C1"}
            for ts in timestamps
        ]
        sessions_df = (
            job.run(feed("payment_events", events)).read().orderBy("session_start")
        )
        assert [
            session.event_count for session in sessions_df.collect()
        ] == expected_counts


def test_enriched_alerts_are_written_exactly_once(
    spark, folder, run_in_pieces, odd_dir
):
    job = run_in_pieces(
        AlertEnrichment(spark, folder, read_table(spark, odd_dir, "payments"))
    )
    assert_matches_sql(job.read(), streams.STREAM_ALERT_ENRICHMENT_SQL, odd_dir)


def test_events_are_scored_once_and_match_batch_scores(
    spark, folder, tmp_path, run_in_pieces, odd_dir
):
    model = train_event_model(
        read_table(spark, odd_dir, "payments"), str(tmp_path / "model")
    )
    job = run_in_pieces(FraudScoring(spark, folder, str(tmp_path / "model")))
    events_df = (
        read_table(spark, odd_dir, "payment_events")
        .select("event_id", "type", "amount")
        .distinct()
    )
    assert_rows(job.read(), to_row_tuples(model.score(events_df)))
    assert all(0 < row.score < 1 for row in job.read().collect())


def test_balances_handle_out_of_order_changes(spark, folder, run_in_pieces, odd_dir):
    job = run_in_pieces(
        AccountBalances(spark, folder, read_table(spark, odd_dir, "accounts")),
        "account_changes",
    )
    assert_matches_sql(job.read(), streams.STREAM_ACCOUNT_BALANCES_SQL, odd_dir)
    unknown_op_ids = [
        (change["change_id"],)
        for change in EDGE_CASE_TABLES["account_changes"]
        if change["cdc_op"] not in "cud"
    ]
    assert_rows(job.accounts.quarantine.read().select("change_id"), unknown_op_ids)


def test_every_event_is_published_or_quarantined(spark, folder, run_in_pieces, odd_dir):
    job = run_in_pieces(Publisher(spark, folder))
    records = [
        (row.partition_key, json.loads(row.payload)) for row in job.read().collect()
    ]
    assert all(
        list(event) == EVENTS.names and event["customer_id"] == key
        for key, event in records
    )
    keyed_events_sql = f"SELECT * REPLACE ({finite_or_null('amount')} AS amount) FROM payment_events WHERE customer_id != ''"
    assert Counter(tuple(event.values()) for _, event in records) == Counter(
        to_row_tuples(run_sql(keyed_events_sql, odd_dir))
    )
    assert job.set_aside().count() == len(EDGE_CASE_TABLES["payment_events"]) - len(
        records
    )
    published_df = streams.stream_publish(spark, odd_dir).select(
        "partition_key", "event_id"
    )
    assert_rows(published_df, [(key, event["event_id"]) for key, event in records])


def test_direct_landing_writes_each_event_once(
    spark, folder, zone, run_in_pieces, odd_dir
):
    job = run_in_pieces(
        DirectLanding(spark, folder, zone, folder_time=backfill_time(RUN_TIME))
    )
    assert_matches_sql(zone.folder_totals(), streams.STREAM_DIRECT_LANDING_SQL, odd_dir)
    assert tuple(job.counts()) == (
        len(EDGE_CASE_TABLES["payment_events"]),
        zone.read().count(),
    )


def test_ingestion_accounts_for_every_record(
    spark, folder, zone, tmp_path, run_in_pieces, odd_dir
):
    job = run_in_pieces(Drain(spark, folder, zone), "stream_records")
    assert_matches_sql(zone.read(), streams.STREAM_DRAIN_TO_LANDING_SQL, odd_dir)
    invalid_records_sql = f"""WITH {LANDED_CTES} SELECT sequence_number, payload
              FROM stream_records NATURAL JOIN decoded WHERE event_id IS NULL"""
    assert_matches_sql(
        job.quarantine.read().select("sequence_number", "payload"),
        invalid_records_sql,
        odd_dir,
    )
    totals_df = job.shard_report().groupBy().sum("records", "landed", "rejected")
    assert_rows(
        totals_df,
        [
            (
                len(EDGE_CASE_TABLES["stream_records"]),
                zone.read().count(),
                job.quarantine.read().count(),
            )
        ],
    )

    files_before = set(tmp_path.rglob("part-*"))
    job.run(stream_table(spark, str(tmp_path), "stream_records"))
    assert set(tmp_path.rglob("part-*")) == files_before

    silver_df = [
        compact_landing(zone, Lake(spark, str(tmp_path / "lake"))) for _ in range(2)
    ][-1]
    assert_rows(silver_df.select(zone.read().columns), to_row_tuples(zone.read()))
    assert (
        len(silver_df.inputFiles()) == silver_df.select("event_date").distinct().count()
    )


def test_ingestion_recovers_from_failure_between_writes(
    spark, folder, zone, feed, monkeypatch
):
    source = feed(
        "stream_records",
        [
            make_record(3, 2, "a", amount=3),
            make_record(1, 0, "a", amount=1),
            make_record(2, 1, ""),
        ],
    )

    original_create_marker = files.create_marker

    def fail_on_load_marker(session, path: str) -> None:
        if "_loads" in path:
            raise OSError("the store is down")
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the store is down"
    ):
        patch.setattr(files, "create_marker", fail_on_load_marker)
        Drain(spark, folder, zone).run(source)
    job = Drain(spark, folder, zone).run(source)
    assert_rows(
        zone.read().select("event_id", "amount", "landing_hour"),
        [("a", 1.0, "2026/03/02/00")],
    )
    assert_rows(job.shard_report(), [("s", 3, 1, 1, 1, 3)])


def write_reversed_backlog(spark, input_dir: Path, records: list[dict], per_file: int):
    """Write a backlog whose older files hold the later records, and return it as a stream."""
    for chunk in batched(records[::-1], per_file):
        deliver(input_dir, "stream_records", chunk)
    return stream_table(spark, str(input_dir), "stream_records", batch_bytes=None)


def test_backlog_is_ingested_in_ordered_bounded_batches_and_resumes(
    spark, folder, zone, tmp_path, monkeypatch
):
    source = write_reversed_backlog(
        spark,
        tmp_path,
        [make_record(n, n, f"e{n % 5}", amount=n) for n in range(12)],
        per_file=3,
    )
    batch_sizes = []
    original_append = LandingZone.append

    def fail_once(self, events_df, *args, **kwargs) -> None:
        original_append(self, events_df, *args, **kwargs)
        batch_sizes.append(events_df.count())
        if len(batch_sizes) == 2:
            raise OSError("the store is down")

    monkeypatch.setattr(LandingZone, "append", fail_once)
    with pytest.raises(StreamingQueryException, match="the store is down"):
        Drain(spark, folder, zone).in_order(batch_records=4).run(source)
    backlog_job = Drain(spark, folder, zone).in_order(batch_records=4).run(source)
    assert batch_sizes == [4, 1, 1, 0]
    assert_rows(
        zone.read().select("event_id", "amount"),
        [(f"e{n}", float(n)) for n in range(5)],
    )
    assert_rows(backlog_job.consumer.shard_report(), [("s", 12, 5, 7, 0, 11)])


def test_ingestion_fails_on_out_of_order_record_for_landed_event(
    spark, folder, zone, feed
):
    Drain(spark, folder, zone).run(feed("stream_records", [make_record(9, 0, "a")]))
    source = feed("stream_records", [make_record(1, 0, "a"), make_record(2, 0, "b")])
    with pytest.raises(
        StreamingQueryException, match="Record 1 of a landed event came after record 9"
    ):
        Drain(spark, folder, zone).run(source)
    assert_rows(
        Drain(spark, folder, zone, strict_order=False)
        .run(source)
        .read()
        .select("event_id"),
        zip("ab"),
    )


def test_clean_restart_does_not_read_landed_files(spark, folder, zone, feed):
    job = Drain(spark, folder, zone).run(
        feed("stream_records", [make_record(1, 0, "a")])
    )
    (landed_file,) = Path(zone.path).rglob("part-*")
    landed_file.write_text("damaged on purpose, so that reading it would fail")
    assert job.run(feed("stream_records", [make_record(2, 0, "b")])).landed_count() == 2


def test_bounded_deduplication_evicts_state_while_processing_backlog(
    spark, folder, tmp_path, monkeypatch
):
    hours = [0, 1, 2, 3, 4, 5, 6, 200, 201, 202, 203, 400]
    ids = ["a", "b", "c", "d", "a", "e", "f", "g", "g", "h", "i", "j"]
    source = write_reversed_backlog(
        spark,
        tmp_path,
        [make_record(n, *pair) for n, pair in enumerate(zip(hours, ids))],
        per_file=3,
    )
    queries = []
    original_start = BoundedDeduplication.start
    monkeypatch.setattr(
        BoundedDeduplication,
        "start",
        lambda *args: queries.extend(original_start(*args)) or queries[-1:],
    )
    deduplicated_df = (
        BoundedDeduplication(spark, folder).in_order(batch_records=4).run(source).read()
    )
    assert_rows(
        deduplicated_df.select("sequence_number", "event_id"),
        [(ids.index(event_id), event_id) for event_id in set(ids)],
    )
    assert [query.lastProgress.stateOperators[0].numRowsTotal for query in queries] == [
        4,
        1,
        1,
    ]


def test_bounded_deduplication_keeps_new_events_older_than_watermark(
    spark, folder, feed
):
    job = BoundedDeduplication(spark, folder).run(
        feed("stream_records", [make_record(1, 0, "a"), make_record(9, 100, "b")])
    )
    job.run(
        feed(
            "stream_records",
            [
                make_record(2, 1, "a"),
                make_record(3, 2, "c"),
                make_record(4, 3, "c"),
                make_record(5, 76, "d"),
            ],
        )
    )
    assert_rows(job.read().select("sequence_number"), zip([1, 9, 3, 5]))


def test_custom_sink_applies_options_and_writes_each_record_once(
    spark, folder, tmp_path, run_in_pieces
):
    sink = Sink("json", str(tmp_path / "sink"), {"compression": "gzip"})
    records_df = run_in_pieces(Publisher(spark, folder, sink=sink)).read()
    assert all(file.endswith(".json.gz") for file in records_df.inputFiles())
    expected_keys = [
        event["customer_id"]
        for event in EDGE_CASE_TABLES["payment_events"]
        if event["customer_id"]
    ]
    assert_rows(records_df.select("partition_key"), zip(expected_keys))


def test_bounded_deduplication_keeps_first_record_per_event(
    spark, folder, run_in_pieces, odd_dir
):
    job = run_in_pieces(BoundedDeduplication(spark, folder), "stream_records")
    first_records_sql = f"WITH {LANDED_CTES} SELECT sequence_number, event_id, arrival AS arrival_ts FROM landed"
    assert_matches_sql(
        job.read().select("sequence_number", "event_id", "arrival_ts"),
        first_records_sql,
        odd_dir,
    )
    assert_matches_sql(
        streams.stream_dedup_bounded(spark, odd_dir), first_records_sql, odd_dir
    )


def test_bounded_deduplication_evicts_expired_ids(spark, folder, feed):
    job = BoundedDeduplication(spark, folder)
    job.run(feed("stream_records", [make_record(1, 0, "a"), make_record(2, 1, "b")]))
    (query,) = job.start(
        feed("stream_records", [make_record(3, 23.9, "a"), make_record(4, 100, "c")])
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    job.run(
        feed("stream_records", [make_record(5, 101, "a"), make_record(6, 101, "c")])
    )
    assert_rows(job.read().select("sequence_number"), zip([1, 2, 4, 5]))


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, folder, run_in_pieces
):
    hot_key_counts = {"third": 20_000, "two percent": 1200}
    keys = [
        key
        for key, count in (hot_key_counts | {"under one percent": 599}).items()
        for _ in range(count)
    ]
    keys += [f"C{n}" for n in range(60_000 - len(keys))]
    Random(2).shuffle(keys)
    rows = [{"shard_id": "busy", "partition_key": key} for key in keys] + [
        {"shard_id": "quiet", "partition_key": ""}
    ]
    hot_key_rows = (
        run_in_pieces(HeavyCustomers(spark, folder), "stream_records", rows)
        .read()
        .collect()
    )
    assert {row.shard_id: row.shard_records for row in hot_key_rows} == {
        "busy": 60_000,
        "quiet": 1,
    }
    assert {
        row.partition_key: row.estimated_records for row in hot_key_rows
    } == pytest.approx(hot_key_counts | {"": 1}, abs=120)


def test_table_copy_appends_only_new_rows(spark, folder, table):
    catalog = Catalog.scratch(spark)
    events = EDGE_CASE_TABLES["payment_events"]
    job = TableCopy(spark, folder, catalog, "silver_events")
    for batch in (events[:100], [], events[100:]):
        catalog.append("bronze_events", table(EVENTS, *batch))
        assert_rows(
            job.run(catalog.stream("bronze_events")).read(),
            to_row_tuples(catalog.table("bronze_events")),
        )
    assert job.read().count() == len(events)


def test_job_keeps_running_with_processing_time_trigger(spark, folder, feed):
    job = CustomerTotals(spark, folder, every="100 milliseconds")
    (query,) = job.start(
        feed("payment_events", [{"event_id": "e1", "customer_id": "C1"}])
    )
    try:
        query.processAllAvailable()
        feed("payment_events", [{"event_id": "e2", "customer_id": "C1"}])
        time.sleep(0.5)
        query.processAllAvailable()
        assert job.read().first().event_count == 2
    finally:
        query.stop()


class TestEventJob:
    EVENTS = [
        {"event_id": event_id, "customer_id": customer_id}
        for event_id, customer_id in [("a", "C1"), ("a", "C1"), ("b", None)]
    ]

    @pytest.mark.parametrize(
        ("topic", "summaries"),
        [("topic", [(3, 2, 1, 0), (5, 4, 2, 0)]), (None, [(3, 0, 0, 2), (5, 0, 0, 3)])],
    )
    def test_both_routes_resume_from_checkpoint(
        self, folder, zone, tmp_path, feed, topic, summaries
    ):
        second_batch = [self.EVENTS[0], {"event_id": "c", "customer_id": "C2"}]
        for events, summary in zip([self.EVENTS, second_batch], summaries):
            source = feed("payment_events", events)
            assert_rows(
                run_events(source, folder, topic and str(tmp_path / topic), zone.path),
                [summary],
            )
            assert zone.read().count() == sum(summary[2:])

    def test_is_noop_without_landing_zone(self, folder, tmp_path, feed):
        assert_rows(
            run_events(
                feed("payment_events", self.EVENTS), folder, str(tmp_path / "topic")
            ),
            [(0, 0, 0, 0)],
        )
        assert not (tmp_path / "topic").exists()
