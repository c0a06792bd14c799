from __future__ import annotations

import json
import math
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlake.functions.draws import DeterministicRandom, row_hash
from ledgerlake.functions.money import money_sum, money_sum_sql
from ledgerlake.functions.payloads import encode_event, with_decoded_event
from ledgerlake.functions.text import mask_string, count_sorted_terms, terms
from ledgerlake.functions.times import (
    day_of_step,
    hour_of_step,
    parse_event_time,
    step_of_time,
)
from ledgerlake.runtime import temporary_settings
from ledgerlake.schemas import DOUBLE, EVENTS, LONG, TEXT, TIMESTAMP, columns
from tests.compare import assert_rows, to_row_tuples
from tests.odd_tables import BAD_TIMES

AMOUNTS_SCHEMA = columns(amount=DOUBLE)


def test_money_sum_is_exact_regardless_of_partitioning(table):
    rng = Random(3)
    cents = [rng.randrange(-(10**11), 10**11) for _ in range(5000)]
    amounts = table(AMOUNTS_SCHEMA, *((value / 100,) for value in cents))
    totals = {
        amounts.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([], None),
        ([None, math.nan, math.inf, -math.inf], None),
        ([0.1, 0.2, math.nan], 0.3),
        ([0.001, 0.002, 0.004], 0.007),
        ([1e300, 1e300], 2e300),
        ([1e20, 0.25, -1e20], 0.25),
    ],
)
def test_money_sum_handles_fractional_cents_and_extreme_values(table, amounts, total):
    df = table(AMOUNTS_SCHEMA, *((amount,) for amount in amounts))
    assert_rows(
        df.agg(money_sum("amount"), F.expr(money_sum_sql("amount")).alias("sql")),
        [(total, total)],
        1e-15,
    )


def test_converts_step_to_day_and_hour(table):
    large_step = 24 * 2**55
    expected = [
        (-24, -1, 23),
        (-1, 0, 22),
        (0, 0, 23),
        (1, 1, 0),
        (24, 1, 23),
        (25, 2, 0),
        (large_step + 1, 2**55 + 1, 0),
    ]
    steps = table(columns(step=LONG), *expected, ())
    assert_rows(
        steps.select("step", day_of_step(), hour_of_step()),
        [*expected, (None, None, None)],
    )


def test_step_of_time_floors_before_and_after_origin(table):
    timestamps = [
        datetime(2026, 3, 1, 23, 59, 59, tzinfo=UTC),
        *(datetime(2026, 3, 2, h, tzinfo=UTC) for h in (0, 1)),
    ]
    assert_rows(
        table(columns(time=TIMESTAMP), *zip(timestamps)).select(step_of_time("time")),
        [(0,), (1,), (2,)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_event_time_accepts_only_valid_timestamps(spark, table, ansi):
    valid = [
        "2026-03-02T10:00:00Z",
        "2026-03-02T10:00:00.5+05:30",
        "2024-02-29T23:59:59.999999-00:30",
    ]
    valid += ["2026-03-02T10:00:00+23:59", "1969-12-31T23:59:59.25Z"]
    invalid = [
        *BAD_TIMES,
        "2026-03-02T10:00:00+24:00",
        "2026-03-02T10:00:00+0530",
        "２026-03-02T10:00:00Z",
    ]
    expected = [
        (text, datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None))
        for text in valid
    ]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = table(columns(event_ts=TEXT), *zip(valid + invalid)).select(
            "event_ts", parse_event_time()
        )
        assert_rows(parsed, expected + [(text, None) for text in invalid])


def test_terms_extracts_tokens_of_letters_numbers_and_underscores(table):
    text = "Don't re-use Café cafe\u0301 a_b x 42 ВКЛАД 帳簿💳ok"
    expected = ["don", "re", "use", "café", "cafe", "a_b", "42", "вклад", "帳簿", "ok"]
    assert (
        table(columns(text=TEXT), (text,)).select(terms("text")).first()[0] == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_sorted_terms_returns_term_frequencies(spark, table, ansi):
    df = table(
        columns(items=ArrayType(TEXT)),
        *zip([None, [], ["a"], ["a", "a", "b", "c", "c", "c"]]),
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            df.select(F.inline(count_sorted_terms("items"))),
            [("a", 1), ("a", 2), ("b", 1), ("c", 3)],
        )


def test_masking_counts_code_points(table):
    expected = [
        ("", ""),
        ("abcd", "****"),
        ("abcde", "*bcde"),
        ("💳💳1234", "**1234"),
        (None, None),
    ]
    assert_rows(
        table(columns(id=TEXT), *expected).select("id", mask_string("id")), expected
    )


def test_row_hash_distinguishes_null_positions(table):
    hashes = table(columns(a=LONG, b=LONG), (None, 5), (5, None)).select(
        row_hash(["a", "b"])
    )
    assert hashes.distinct().count() == 2


def test_random_values_match_distributions_and_are_uncorrelated(spark):
    rng = DeterministicRandom(1, ["id"])
    log_size = F.ln(rng.lognormal("size", 2.0, 0.5))
    stats = spark.range(100_000).agg(
        F.avg(rng.uniform("a")),
        F.corr(rng.uniform("a"), rng.uniform("b")),
        F.corr(rng.uniform("a"), DeterministicRandom(2, ["id"]).uniform("a")),
        F.avg(log_size),
        F.stddev(log_size),
        F.avg((rng.choice("pick", {"x": 1, "y": 3}) == "y").cast("int")),
        F.min(rng.integer("die", 1, 6)),
        F.max(rng.integer("die", 1, 6)),
    )
    assert tuple(stats.first()) == pytest.approx(
        (0.5, 0, 0, 2.0, 0.5, 0.75, 1, 6), abs=0.012
    )


def test_event_payload_round_trip(table):
    events = [
        ("e1", None, 'a"\\\n💳', 1e-7, "", "No"),
        ("e2", "later", None, None, "C1", None),
    ]
    payloads = table(EVENTS, *events).select(encode_event().alias("payload"))
    assert [json.loads(payload) for payload, in to_row_tuples(payloads)] == [
        dict(zip(EVENTS.names, e)) for e in events
    ]
    assert_rows(with_decoded_event(payloads).select(EVENTS.names), events)


def test_decoding_requires_single_valid_json_object(table):
    # Synthetic payloads, deliberately malformed for this test.
    valid = '{"event_id":"a","amount":1}'
    malformed = [
        valid + suffix
        for suffix in ("x", "]", ",", ",{}", valid, ',{"end_of_payload":1}]')
    ]
    malformed += [
        valid[:-1],
        valid[:-1] + ",}",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("1", "NaN"),
        "",
    ]
    expected = [
        (f" {valid}\r\n", "a", 1.0),
        ('{"event_id":"a","event_id":"b","amount":"1"}', "b", None),
        ('{"event_id":1,"amount":1.5e3}', None, 1500.0),
        ('{"EVENT_ID":"a","amount":1e999}', None, None),
        ('{"event_id":"null","amount":true,"end_of_payload":"mine"}', "null", None),
        *((payload, None, None) for payload in malformed),
    ]
    decoded = with_decoded_event(table(columns(payload=TEXT), *expected))
    assert_rows(decoded.select("payload", "event_id", "amount"), expected)
