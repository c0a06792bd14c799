"""Small input tables dominated by edge cases: boundary values, ties, nulls, duplicates and one hot key each.

All names, texts and malformed payloads in this module are synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.schemas import INPUT_TABLES, PAYMENT_TYPES

START = datetime(2026, 3, 2, tzinfo=UTC)
TYPES = [
    *PAYMENT_TYPES,
    *["TRANSFER", "CASH_OUT"] * 6,
    None,
    "",
    "transfer",
    "TRANSFER ",
    "💳" * 64,
    "x" * 65,
    "ｚ",
]
CUSTOMERS = [*["C1"] * 6, "C2", "C3", "C4", "c1", " C1", "C1\n", "", None, None]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
AMOUNTS = [
    *NULL_AND_NON_FINITE_VALUES,
    0.0,
    -0.0,
    -12.5,
    50.0,
    100.0,
    100.0,
    6000.0,
    7500.0,
    8000.0,
    8000.01,
    64000.0,
    2.5e9,
]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "c\rd",
    "#1",
    "Zoë 💳",
]
ACCOUNT_IDS = [
    "a",
    "abcd",
    "ABCDE",
    "ü💳ü💳ü💳",
    "pool",
    *(f"acct-{i:02d}" for i in range(25)),
]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "2026-02-30T10:00:00Z",
    "2026-03-02T24:00:00Z",
    "2026-03-02T10:00:00",
    "2026-03-02",
]
BAD_TIMES += [
    "2026-03-02 10:00:00Z",
    "2026-03-02T10:00:00.1234567Z",
    "2026-03-02T10:00:00Z\n",
    "2026-03-02T10:00:60Z",
]
WORDS = [
    "fraud",
    "Fraud",
    "alert",
    "review",
    "member",
    "limit",
    "wire",
    "café",
    "cafe\u0301",
    "ВКЛАД",
    "a_b",
    "42",
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = [_make_event(rng, f"e{i}") for i in range(260)]
    return {
        "payments": _with_duplicates(rng, [_make_payment(rng) for _ in range(700)]),
        "payment_events": _with_duplicates(
            rng, [*events, _make_event(rng, ""), _make_event(rng, "E1")]
        ),
        "stream_records": _make_records(rng, events),
        "accounts": [
            {"account_id": account_id, **_make_account_attributes(rng)}
            for account_id in ACCOUNT_IDS
        ],
        "account_changes": _with_duplicates(rng, _changes(rng)),
        "bank_transactions": _with_duplicates(rng, _make_transactions(rng)),
        "policy_files": (policy_files := _make_policy_files(rng)),
        "policy_questions": [
            {"question_id": 3 * i, "question": question}
            for i, question in enumerate(
                [
                    None,
                    "",
                    "42",
                    "   ",
                    "💳💳",
                    "the and",
                    "zebra",
                    "zebra fraud",
                    "FRAUD fraud alert",
                ]
                + [_make_text(rng, 4) for _ in range(12)]
            )
        ],
        "stop_words": [{"word": "the"}, {"word": "and"}],
        "policy_revisions": _with_duplicates(rng, _make_revisions(rng, policy_files)),
    }


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each table as a directory of two Parquet files, with the second half of the rows written first."""
    for table_name, rows in tables.items():
        deliver(data_dir, table_name, rows[len(rows) // 2 :])
        deliver(data_dir, table_name, rows[: len(rows) // 2])
    return str(data_dir)


def deliver(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLES[table_name])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 12
    rng.shuffle(rows)
    return rows


def _make_payment(rng: Random) -> dict:
    amount = (
        rng.choice(AMOUNTS) if rng.random() < 0.5 else rng.randrange(1, 20_000) / 100
    )
    return {
        "step": rng.choice(
            [None, -24, -1, 0, 1, 1, 2, 2, 3, 24, 25, 26, 48, 168, 169, 200, 289, 340]
        ),
        "type": rng.choice(TYPES),
        "amount": amount,
        "customer_id": rng.choice(CUSTOMERS),
        "old_balance": rng.choice([amount, 100.0, *NULL_AND_NON_FINITE_VALUES[:2]]),
        "new_balance": rng.choice(
            [0.0, 0.0, -0.0, 0.01, 50.0, *NULL_AND_NON_FINITE_VALUES[:3]]
        ),
        "is_fraud": rng.choice([0, 0, 0, 0, 1, 9, None]),
    }


def _make_event(rng: Random, event_id: str) -> dict:
    """Generate a payment event timed on or near a five-minute mark to exercise window and gap boundaries."""
    event_time = START + timedelta(
        minutes=5 * rng.randrange(-6, 40), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -300])))
    iso_timestamp = (
        event_time.astimezone(tz)
        .isoformat()
        .replace("+00:00", rng.choice(["Z", "+00:00"]))
    )
    return {
        "event_id": event_id,
        "event_ts": (
            rng.choice([*BAD_TIMES, "1969-12-31T23:59:59.5Z"])
            if rng.random() < 0.15
            else iso_timestamp
        ),
        "type": rng.choice(TYPES),
        "amount": rng.choice([100.0] * 8 + AMOUNTS),
        "customer_id": rng.choice(CUSTOMERS),
        "fraud_flag": rng.choice(["Yes", "No", "No", "yes", None]),
    }


def _make_records(rng: Random, events: list[dict]) -> list[dict]:
    def make_payload() -> str:
        event = rng.choice([events[0]] * 30 + events[:120])
        event = event | {"amount": rng.choice([1, 2.5, 1e3, "7", None, True])}
        text = json.dumps(
            event, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        malformed_payloads = [
            *(
                "",
                "null",
                "17",
                text[:-1],
                text + " x",
                text + text,
                f"{text},{text}",
                f"[{text}]",
                text + "]",
            ),
            text.replace('"', "'"),
            text.replace("event_id", "Event_Id"),
            json.dumps({"inner": event}),
            *(
                json.dumps(event | {"event_id": invalid_id})
                for invalid_id in (None, "", 5, ["e1"])
            ),
            json.dumps(
                {"extra": {"type": "inner"}}
                | event
                | {"type": {"a": 1}, "customer_id": 7, "event_ts": 0}
            ),
        ]
        return rng.choice(malformed_payloads) if rng.random() < 0.3 else f" {text}\n"

    return [
        {
            "sequence_number": 10 * i,
            "shard_id": f"shard-{rng.randrange(3)}",
            "partition_key": rng.choice(["C1", f"C{i}"]),
            "arrival_ts": START
            + timedelta(minutes=i if i < 270 else 24 * 60 + 30 * (i - 270)),
            "payload": make_payload(),
        }
        for i in range(300)
    ]


def _make_account_attributes(rng: Random) -> dict:
    return {
        "member_name": rng.choice(TEXTS),
        "account_type": rng.choice(["checking", "savings", "Savings", "", None]),
        "balance": rng.choice(
            [*NULL_AND_NON_FINITE_VALUES, 0.0, -20.0, 0.1, 0.2, 1200.55, 1200.55]
        ),
        "bank": rng.choice(TEXTS),
        "city": None,
        "state": rng.choice(["VA", "va", "", None]),
    }


def _changes(rng: Random) -> list[dict]:
    states = [
        _make_account_attributes(rng),
        _make_account_attributes(rng) | {"balance": math.nan},
        {"account_type": "fleeting"},
        {},
    ]
    return [
        {
            "change_id": change_id,
            "cdc_op": rng.choice(["c", "u", "u", "u", "d", "d", "U", "t"]),
            "cdc_ts": datetime(2026, 1, 20, tzinfo=UTC)
            + timedelta(
                hours=12 * rng.randrange(20), microseconds=rng.choice([0, 0, 1, 2])
            ),
            "account_id": rng.choice(
                ["acct-00"] * 10 + ["new-1", "new-2", *ACCOUNT_IDS[:15]]
            ),
            **rng.choice(states),
        }
        for change_id in rng.sample(range(-5, 500), 220)
    ]


def _make_transactions(rng: Random) -> list[dict]:
    senders = ["acct-00"] * 12 + ["new-1", "nobody", *ACCOUNT_IDS[:-3]]
    dates = [
        None,
        *(date(2026, 1, 18) + timedelta(day) for day in (-9, *range(12), 28, 29, 60)),
    ]
    rows = [
        {
            "account_id": rng.choice(senders),
            "date": rng.choice(dates),
            "description": rng.choice(
                [*TEXTS, "RENT x", " 7 Gas", "transfer to a", "Transfer to nobody"]
            ),
            "amount": rng.choice(AMOUNTS),
        }
        for _ in range(300)
    ]
    for row in rows[:70]:
        row["description"] = f"Transfer to {rng.choice(['acct-01'] * 10 + ACCOUNT_IDS)}"
    for series_id, days in enumerate(
        [(0, 7, 14), (0, 5, 13), (0, 5, 14), (0, 4, 8), (0, 7), (0, 7, 7, 15)]
    ):
        series = {
            "account_id": "acct-02",
            "description": f"Rent {series_id}",
            "amount": -900.0,
        }
        rows += [series | {"date": date(2026, 2, 1) + timedelta(day)} for day in days]
    return [{"transaction_id": f"t{i}", **row} for i, row in enumerate(rows)]


def _make_text(rng: Random, num_words: int) -> str:
    words = rng.choices(
        [*WORDS, "the", "x", *(f"w{i}" for i in range(40))], k=num_words
    )
    return "".join(
        word + rng.choice([" ", " ", "-", "'", "\r\n", ". "]) for word in words
    )


def _make_policy_files(rng: Random) -> list[dict]:
    base = _make_text(rng, 60)
    texts = [_make_text(rng, rng.randrange(1, 30)) for _ in range(20)]
    texts += [
        "",
        " \u00a0\r\n\u3000",
        "the and",
        "\t lone\rreturn \u2003",
        _make_text(rng, 400),
        "only_here",
    ]
    texts += (
        [base] * 5
        + [base.upper(), base * 2]
        + [base + _make_text(rng, num_words) for num_words in (1, 3, 10, 30)]
    )
    texts += [f"{base} {f'serial{i} ' * (1 + i % 2)}" for i in range(5)]
    files = [
        {"file": f"policy_{rng.random():.4f} v.{i}.md", "text": text}
        for i, text in enumerate(texts)
    ]
    edge_case_names = ("z.MD", "z.txt", "z.md.bak", ".md", "💳.md", "ｚ.md")
    return files + [{"file": name, "text": "fraud alert"} for name in edge_case_names]


def _make_revisions(rng: Random, policy_files: list[dict]) -> list[dict]:
    file_names = [
        *(row["file"] for row in rng.sample(policy_files, 12)),
        "_new.md",
        ".new.md",
        "new.txt",
    ]
    return [
        {
            "revision_id": 7 * i,
            "file": rng.choice(file_names),
            "text": rng.choice([None, "", _make_text(rng, 9)]),
        }
        for i in rng.sample(range(50), 50)
    ]
