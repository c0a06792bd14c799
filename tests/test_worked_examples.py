"""Boundary-case tests that check queries on small inputs against hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import inf, log, nan

import pytest

from ledgerlake.queries import accounts, fraud, quality, streams
from tests.compare import assert_rows
from tests.odd_tables import START, write_tables

DAY = date(2026, 3, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on input tables given as lists of rows."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path / query.__name__, tables)
    )


def at(**offset: float) -> datetime:
    """Return START plus the offset as a naive datetime, matching query results."""
    return (START + timedelta(**offset)).replace(tzinfo=None)


def make_payment(step, amount, customer="C", kind="TRANSFER", **fields) -> dict:
    return {
        "step": step,
        "amount": amount,
        "customer_id": customer,
        "type": kind,
        **fields,
    }


def make_event(
    event_id: str, seconds: float, amount=1.0, customer="C", kind="TRANSFER"
) -> dict:
    event_ts = (START + timedelta(seconds=seconds)).isoformat()
    return {
        "event_id": event_id,
        "event_ts": event_ts,
        "amount": amount,
        "customer_id": customer,
        "type": kind,
    }


def make_record(sequence_number: int, payload: dict | str) -> dict:
    payload_text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "sequence_number": sequence_number,
        "shard_id": "s",
        "partition_key": "k",
        "arrival_ts": START,
        "payload": payload_text,
    }


def change(
    change_id: int, operation: str, hours: float, account_id: str, **fields
) -> dict:
    cdc_ts = START + timedelta(hours=hours)
    return {
        "change_id": change_id,
        "cdc_op": operation,
        "cdc_ts": cdc_ts,
        "account_id": account_id,
        **fields,
    }


def make_transaction(
    transaction_id: str, account_id: str, days, amount=1.0, description=None
) -> dict:
    day = None if days is None else DAY + timedelta(days)
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "date": day,
        "amount": amount,
        "description": description,
    }


def test_drift_assigns_boundary_value_to_lower_bin(run):
    payments = [
        make_payment(168, 50.0),
        make_payment(169, 1.0),
        make_payment(193, 50.01),
        make_payment(169, 5.0, kind=None),
    ]
    payments += [make_payment(0, 9000.0), make_payment(169, nan)]
    # One row moves between two bins, whose proportions go from 0.3 to 0.1 and from 0.1 to 0.3.
    expected = [
        (8, "TRANSFER", 1, 0.0),
        (9, "TRANSFER", 1, 0.4 * log(3)),
        (8, None, 1, None),
    ]
    assert_rows(run(quality.amount_drift, payments=payments), expected)


def test_outlier_requires_ten_payments_nonzero_spread_and_score_above_twenty(run):
    baseline = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    amounts_by_customer = {
        "over": [*baseline, 58.0],
        "on": [*baseline, 55.5],
        "few": [*baseline[1:], 9e3],
        "flat": [*[5.0] * 9, 9e3],
    }
    payments = [
        make_payment(1, amount, customer)
        for customer, amounts in amounts_by_customer.items()
        for amount in amounts
    ]
    assert_rows(
        run(fraud.amount_outliers, payments=payments),
        [("over", 1, "TRANSFER", 58.0, 5.5, 21.0)],
    )


def test_column_profile_treats_nan_as_null_and_signed_zeros_as_equal(run):
    payments = [
        make_payment(1, 0.0, ""),
        make_payment(1, -0.0, "💳é"),
        make_payment(3, nan, None),
        make_payment(None, inf, ""),
    ]
    profile_df = run(quality.payments_column_profile, payments=payments)
    expected = [
        ("step", 4, 1, 2, 2, 1.0, 3.0),
        ("type", 4, 0, 1, 4, 8.0, 8.0),
        ("amount", 4, 2, 1, 2, 0.0, 0.0),
    ]
    expected += [("customer_id", 4, 1, 2, 2, 0.0, 2.0)]
    expected += [
        (column, 4, 4, 0, 0, None, None)
        for column in ("old_balance", "new_balance", "is_fraud")
    ]
    assert_rows(profile_df, expected)


def test_reconciliation_matches_one_to_one_and_never_on_null_keys(run):
    payments = [
        make_payment(24, 5.0),
        make_payment(24, 5.0),
        make_payment(25, 7.0, None),
    ]
    events = [
        make_event("a", 86_399, 5.0),
        make_event("a", 86_399, 5.0),
        make_event("b", 86_400, 7.0, None),
    ]
    expected = [
        (1, "TRANSFER", 2, 1, 1, 1, 0, 10.0, 5.0),
        (2, "TRANSFER", 1, 1, 0, 1, 1, 7.0, 7.0),
    ]
    assert_rows(
        run(
            quality.batch_stream_reconciliation,
            payments=payments,
            payment_events=events,
        ),
        expected,
    )


def test_settlement_differences_cover_all_unmatched_events_with_unmatched_payments(run):
    payment_amounts = {
        "one": [5.0, 9.0],
        "many": [1.0, 1.0, 2.0],
        "no event": [3.0],
        "no payment": [],
    }
    event_amounts = {
        "one": [5.0, 8.5],
        "many": [3.0, 4.0],
        "no event": [],
        "no payment": [6.0],
    }
    payments = [
        make_payment(1, amount, customer)
        for customer, amounts in payment_amounts.items()
        for amount in amounts
    ]
    events = [
        make_event(f"{customer}{amount}", 0, amount, customer)
        for customer, amounts in event_amounts.items()
        for amount in amounts
    ]
    expected = [
        (1, "one", "TRANSFER", 1, 1, 8.5, 9.0, 0.5, "paired"),
        (1, "many", "TRANSFER", 2, 3, 7.0, 4.0, -3.0, "ambiguous"),
    ]
    assert_rows(
        run(quality.settlement_differences, payments=payments, payment_events=events),
        expected,
    )


def test_resends_conflict_only_when_values_differ(run):
    events_by_seq = {
        7: ("a", 3),
        2: ("a", 1),
        4: ("a", 1.0),
        5: ("b", 1),
        6: ("b", 1),
        8: ("", 1),
        9: ("", 2),
    }
    records = [
        make_record(seq, {"event_id": event_id, "amount": amount})
        for seq, (event_id, amount) in events_by_seq.items()
    ]
    assert_rows(
        run(quality.stream_resend_conflicts, stream_records=records),
        [("a", 3, 2, 2, 1.0, 3.0)],
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(run):
    payload = '{"event_id": "a", "amount": 1, "\\u0061mount": "1", "type": null, "Type": [1], "event_ts": {"a": 1e30}}'
    drift_df = run(
        quality.payload_schema_drift,
        stream_records=[
            make_record(1, payload),
            make_record(2, "[]"),
            make_record(3, "{} x"),
        ],
    )
    expected_fields = [
        ("event_id", "string", "ok"),
        ("amount", "string", "wrong_type"),
        ("type", "null", "missing"),
    ]
    expected_fields += [
        ("Type", "array", "undeclared"),
        ("event_ts", "object", "wrong_type"),
    ]
    expected_fields += [
        ("customer_id", "absent", "missing"),
        ("fraud_flag", "absent", "missing"),
    ]
    assert_rows(
        drift_df,
        [
            *((DAY, *field, 1, 1) for field in expected_fields),
            (DAY, None, "unreadable", "unreadable", 2, 2),
        ],
    )


def test_fraud_rule_fires_strictly_above_threshold(run):
    labelled_amounts = [(2000.0, 1), (4000.01, 0), (nan, 1), (9e4, None), (9e4, 9)]
    payments = [
        make_payment(1, amount, new_balance=0.0, is_fraud=label)
        for amount, label in labelled_amounts
    ]
    expected = [
        (1000, 1, 1, 1, 0, 0.5, 0.5, 0.0),
        *((threshold, 0, 1, 2, 0, 0.0, 0.0, 2000.0) for threshold in (2000, 4000)),
    ]
    expected += [
        (threshold, 0, 0, 2, 1, None, 0.0, 2000.0)
        for threshold in (8000, 16_000, 32_000, 64_000)
    ]
    assert_rows(run(fraud.fraud_rule_scorecard, payments=payments), expected)


def test_review_queue_keeps_daily_top_twenty_with_ties_by_id_and_nulls_last(run):
    alerts = [
        *((24, 5.0, f"C{n:02d}") for n in range(21)),
        (25, None, "A"),
        (26, -1.0, "B"),
        (48, -1.0, "B"),
    ]
    payments = [
        make_payment(*alert, is_fraud=1)
        for alert in [*alerts, (None, 9.0, "C"), (1, 9.0, None)]
    ]
    expected = [(1, n + 1, f"C{n:02d}", 1, 5.0, 24) for n in range(20)]
    expected += [(2, 1, "B", 2, -2.0, 26), (2, 2, "A", 1, None, 25)]
    assert_rows(run(fraud.alert_review_queue, payments=payments), expected)


def test_split_payments_require_three_distinct_same_day_rows_in_amount_range(run):
    payments_by_customer = {
        "split": [(1, 6000.0), (2, 7000.0), (24, 8000.0)],
        "resent": [(1, 7000.0), (1, 7000.0), (2, 7000.0)],
        "next day": [(23, 7000.0), (24, 7000.0), (25, 7000.0)],
        "outside": [(1, 5999.99), (2, 7000.0), (3, 7000.0), (4, 8000.01)],
    }
    payments = [
        make_payment(*row, customer)
        for customer, rows in payments_by_customer.items()
        for row in rows
    ]
    assert_rows(
        run(fraud.split_payments, payments=payments), [("split", 1, 3, 21_000.0, 1, 24)]
    )


def test_velocity_looks_back_twenty_three_steps(run):
    payments = [
        make_payment(1, 1.0),
        make_payment(1, 1.0),
        make_payment(10, 0.0),
        make_payment(24, 10.0),
        make_payment(25, 100.0),
    ]
    expected = [
        ("C", 1, 2, 2, 2.0, None),
        ("C", 24, 1, 3, 12.0, 23),
        ("C", 25, 1, 2, 110.0, 1),
    ]
    assert_rows(run(fraud.customer_velocity, payments=payments), expected)


def test_risk_profile_skips_nulls_and_breaks_type_ties_by_code_point(run):
    payments = [
        make_payment(24, 1.0, kind="a", is_fraud=1),
        make_payment(25, 4.0, kind="B"),
        make_payment(None, nan, kind=None),
    ]
    payments += [make_payment(None, None, "blank", None), make_payment(1, 1.0, None)]
    expected = [
        ("C", 3, 5.0, 2.5, 2, "B", 1, 24),
        ("blank", 1, None, None, 0, None, 0, None),
    ]
    assert_rows(run(fraud.customer_risk_profile, payments=payments), expected)


def test_history_skips_noop_and_superseded_changes_and_resumes_after_delete(run):
    changes = [
        change(1, "u", 1, "a", city="x"),
        change(2, "u", 2, "a", city="lost"),
        change(3, "u", 2, "a", city="y"),
    ]
    changes += [
        change(4, "d", 3, "a"),
        change(5, "D", 5, "a"),
        change(6, "u", 4, "a", city="y"),
    ]
    history_df = run(
        accounts.account_history,
        accounts=[{"account_id": "a", "city": "x"}],
        account_changes=changes,
    )
    expected = [
        (1, "x", None, at(hours=2)),
        (2, "y", at(hours=2), at(hours=3)),
        (3, "y", at(hours=4), None),
    ]
    assert_rows(
        history_df.select("version", "city", "valid_from", "valid_to"), expected
    )


def test_net_changes_exclude_changes_that_cancel_out(run):
    snapshot = [
        {"account_id": account_id, "balance": 1.0}
        for account_id in ("back", "moved", "gone")
    ]
    changes = [
        change(1, "d", 1, "back"),
        change(2, "c", 2, "back", balance=1.0),
        change(3, "d", 1, "gone"),
    ]
    changes += [
        change(4, "u", 1, "moved", city="x"),
        change(5, "u", 1, "new", balance=2.0),
        change(6, "d", 1, "never"),
    ]
    expected = [
        ("gone", "d", None, 1.0, None),
        ("moved", "u", "balance,city", 1.0, None),
    ]
    expected += [("new", "c", None, None, 2.0)]
    assert_rows(
        run(accounts.accounts_net_changes, accounts=snapshot, account_changes=changes),
        expected,
    )


def test_daily_balances_include_prior_transactions_and_inactive_days(run):
    transactions = [
        ("before", -100, 10.0),
        ("twice", 0, 2.5),
        ("twice", 0, 2.5),
        ("blank", 0, None),
        ("undated", None, 99.0),
    ]
    balances_df = run(
        accounts.account_daily_balances,
        accounts=[{"account_id": "a", "balance": 11.0}, {"account_id": "b"}],
        bank_transactions=[
            make_transaction(transaction_id, "a", days, amount)
            for transaction_id, days, amount in transactions
        ],
    )
    days = [DAY + timedelta(offset) for offset in range(-43, 17)]
    expected = [
        ("a", day, 0, 0.0, 1.0 if day < DAY else -1.5) for day in days if day != DAY
    ]
    assert_rows(
        balances_df,
        [
            *expected,
            ("a", DAY, 2, 2.5, -1.5),
            *(("b", day, 0, 0.0, None) for day in days),
        ],
    )


def test_rollup_level_distinguishes_null_keys_from_subtotals(run):
    rows = [
        make_transaction("t1", "a", 0, 1.0, " GAS 7"),
        make_transaction("t2", "a", 1, 2.0, "gas,x"),
    ]
    rows += [
        rows[0],
        make_transaction("t3", "unknown", None, 4.0, "42"),
        make_transaction("t4", "a", 0, -8.0, "gas"),
    ]
    rollup_df = run(
        accounts.spend_rollup,
        accounts=[{"account_id": "a", "state": "VA"}],
        bank_transactions=rows,
    )
    expected = [
        (3, "2026-03", "VA", "gas", 2, 1, 3.0),
        (2, "2026-03", "VA", None, 2, 1, 3.0),
    ]
    expected += [
        (1, "2026-03", None, None, 2, 1, 3.0),
        (0, None, None, None, 3, 2, 7.0),
    ]
    assert_rows(
        rollup_df,
        [*expected, *((level, None, None, None, 1, 1, 4.0) for level in (1, 2, 3))],
    )


def test_recurrence_requires_gaps_of_at_least_five_days_varying_by_at_most_three(run):
    days_by_series = {
        "steady": [0, 0, 5, 13],
        "uneven": [0, 5, 14],
        "hasty": [0, 4, 8],
        "short": [0, 7],
    }
    rows = [
        make_transaction(f"{series}{day}", "a", day, 9.0, series)
        for series, days in days_by_series.items()
        for day in days
    ]
    expected = [
        ("a", "steady", 9.0, 3, DAY, DAY + timedelta(13), 7, DAY + timedelta(20))
    ]
    assert_rows(run(accounts.recurring_transactions, bank_transactions=rows), expected)


def test_transaction_joins_account_version_as_of_midnight(run):
    transactions = {
        "eve": ("a", -1),
        "day": ("a", 0),
        "after": ("a", 1),
        "undated": ("a", None),
        "stranger": ("A", 0),
    }
    result_df = run(
        accounts.transactions_as_of_account,
        accounts=[{"account_id": "a", "state": "VA"}],
        account_changes=[
            change(1, "u", 0, "a", state="TX"),
            change(2, "d", 0.001, "a"),
        ],
        bank_transactions=[
            make_transaction(transaction_id, *row)
            for transaction_id, row in transactions.items()
        ],
    )
    expected = [("eve", "open", "VA"), ("day", "open", "TX"), ("after", "closed", None)]
    expected += [("undated", "undated", None), ("stranger", "unknown", None)]
    assert_rows(result_df.select("transaction_id", "status", "state"), expected)


def test_velocity_window_is_end_exclusive_and_deduplicates_retries(run):
    seconds_by_customer = {
        "fast": [0, 1, 2, 3, 599.999],
        "slow": [0, 1, 2, 3, 600],
        "retried": [0, 1, 2, 3, 3],
    }
    events = [
        make_event(f"{customer}{offset}", offset, customer=customer)
        for customer, offsets in seconds_by_customer.items()
        for offset in offsets
    ]
    assert_rows(
        run(streams.stream_velocity_alerts, payment_events=events),
        [("fast", at(hours=0), 5, 5.0)],
    )


def test_cash_out_matches_transfer_within_preceding_hour(run):
    cash_outs = {
        "early": 1799.999,
        "at once": 1800,
        "soon": 1801.9,
        "last moment": 5400,
        "late": 5400.001,
    }
    events = [
        make_event("t", 1800),
        *(
            make_event(event_id, seconds, kind="CASH_OUT")
            for event_id, seconds in cash_outs.items()
        ),
    ]
    events += [
        make_event("more", 1900, 1.01, kind="CASH_OUT"),
        make_event("other", 1900, customer="D", kind="CASH_OUT"),
    ]
    expected = [
        ("t", event_id, "C", 1.0, delay)
        for event_id, delay in [("at once", 0), ("soon", 1), ("last moment", 3600)]
    ]
    assert_rows(run(streams.stream_transfer_cash_out, payment_events=events), expected)


def test_lateness_bucket_upper_bounds_are_inclusive(run):
    delays = [-0.001, 0, 60, 60.001, 3600, 86_400, 86_400.001]
    records = [
        make_record(seq, make_event("e", -delay)) for seq, delay in enumerate(delays)
    ]
    records += [
        make_record(10, {"event_id": "e", "event_ts": "soon"}),
        make_record(11, "no JSON"),
    ]
    assert_rows(
        run(streams.stream_lateness_report, stream_records=records),
        [(at(hours=0), 8, 1, 1, 2, 2, 1, 1)],
    )
