"""Tests for the fraud rule, and for sampling and approximate aggregates, which have no exact SQL reference."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import fraud, reports, sampling
from ledgerlake.queries import fraud as queries
from ledgerlake.queries.lake import FLAG_FRAUD_SQL
from ledgerlake.schemas import EVENTS, PAYMENTS
from ledgerlake.sources.inputs import read_table
from tests.compare import assert_rows, to_row_tuples, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fraud_rule_edge_cases(table):
    cases = [
        ("TRANSFER", 8000.0, 0.0, 0, "No"),
        ("TRANSFER", 8000.01, 0.0, 0, "Yes"),
        ("CASH_OUT", 9000.0, 0.01, 0, "No"),
        ("CASH_OUT", 9000.0, -0.0, None, "Yes"),
        ("CASH_OUT", 9000.0, None, 9, "No"),
        ("PAYMENT", 9000.0, 0.0, 0, "No"),
        ("transfer", 9000.0, 0.0, 0, "No"),
        ("TRANSFER", math.nan, 0.0, 0, "No"),
        ("TRANSFER", math.inf, 0.0, 0, "No"),
        (None, None, None, 1, "Yes"),
    ]
    payments = table(
        PAYMENTS,
        *((step, *case[:2], None, None, *case[2:4]) for step, case in enumerate(cases)),
    )
    assert_rows(
        fraud.flag_payments(payments).select("step", "fraud_flag"),
        enumerate(case[-1] for case in cases),
    )
    assert_rows(fraud.find_alerts(payments, limit=8500).select("step"), [(3,), (9,)])


@pytest.mark.parametrize("n", [0, 201])
def test_preview_rejects_out_of_range_row_limit(table, n):
    with pytest.raises(ValueError, match="1 to 200"):
        reports.preview(table(PAYMENTS), n)


def test_inject_fraud_modifies_only_sampled_rows(spark, any_dir):
    result = queries.inject_fraud(spark, any_dir).collect()
    original_rows = [row[:7] for row in to_row_tuples(run_sql(FLAG_FRAUD_SQL, any_dir))]
    injected_rows = [row for row in result if row.injected]

    assert (
        len(injected_rows) == 250 and len({row.amount for row in injected_rows}) > 240
    )
    for row in injected_rows:
        assert (
            row.type in fraud.RISKY_TYPES
            and 5000 <= row.amount <= 250_000
            and round(row.amount, 2) == row.amount
        )
        assert (row.old_balance, row.new_balance, row.is_fraud) == (row.amount, 0, 1)
    assert Counter(row[:7] for row in result if not row.injected) <= Counter(
        original_rows
    )
    preserved_values = Counter(
        (row.step, row.type, row.original_amount, row.customer_id) for row in result
    )
    assert preserved_values == Counter(row[:4] for row in original_rows)


def test_inject_fraud_treats_duplicates_as_separate_candidates(table):
    payments = table(
        PAYMENTS,
        *[(0, "TRANSFER")] * 1000,
        *((step, "CASH_OUT") for step in range(1, 1001)),
    )
    assert (
        95
        < sampling.inject_fraud(payments).filter("injected AND step = 0").count()
        < 155
    )


def test_inject_fraud_uses_all_eligible_rows_when_below_sample_size(table):
    result = sampling.inject_fraud(
        table(PAYMENTS, (1, "TRANSFER"), (1, "TRANSFER"), (2, "DEBIT"), (3, None))
    )
    assert_rows(
        result.select("step", "injected"),
        [(1, True), (1, True), (2, False), (3, False)],
    )


@pytest.mark.parametrize("draw", [sampling.inject_fraud, sampling.audit_sample])
def test_sampling_depends_on_seed_but_not_row_order(spark, small_dir, draw):
    payments = read_table(spark, small_dir, "payments")
    baseline = Counter(to_row_tuples(draw(payments)))
    assert (
        Counter(
            to_row_tuples(
                draw(payments.repartition(5).sortWithinPartitions(F.desc("amount")))
            )
        )
        == baseline
    )
    assert Counter(to_row_tuples(draw(payments, seed=7))) != baseline


def test_audit_sample_includes_all_alerts_and_one_percent_of_unflagged_rows(
    spark, any_dir
):
    sample = to_row_tuples(queries.audit_sample(spark, any_dir))
    silver = to_row_tuples(run_sql(FLAG_FRAUD_SQL, any_dir))
    assert Counter(row[:8] for row in sample) <= Counter(silver)
    assert Counter(row for row in sample if row[7] == "Yes") == Counter(
        (*row, 1) for row in silver if row[7] == "Yes"
    )
    sampled_counts = Counter(row[1] for row in sample if row[7:] == ("No", 100))
    for payment_type, n in Counter(row[1] for row in silver if row[7] == "No").items():
        assert (
            abs(sampled_counts[payment_type] - 0.01 * n)
            <= 5 * math.sqrt(0.0099 * n) + 2
        )


def test_audit_sample_selects_duplicates_independently(table):
    assert (
        140
        < sampling.audit_sample(table(PAYMENTS, *[(1, "DEBIT", 5.0)] * 20_000)).count()
        < 260
    )


def test_event_rule_flags_fraction_of_eligible_events(spark, table, any_dir):
    eligible_predicate = "coalesce(type IN ('TRANSFER', 'CASH_OUT') AND isfinite(amount) AND amount > 8000, false)"
    flags = queries.flag_events(spark, any_dir)
    expected = run_sql(
        f"SELECT DISTINCT event_id, {eligible_predicate} FROM payment_events", any_dir
    )
    assert_rows(flags.select("event_id", "eligible"), to_row_tuples(expected))
    assert flags.filter("fraud_flag != 'No' AND NOT eligible").isEmpty()

    eligible_events = table(
        EVENTS, *((f"e{i}", None, "TRANSFER", 9000.0) for i in range(10_000))
    )
    assert abs(
        fraud.flag_events(eligible_events).filter(fraud.is_flagged()).count() - 1500
    ) <= 4 * math.sqrt(1275)


def test_approx_active_customers_error_is_within_five_percent(spark, any_dir):
    daily_sql = """SELECT ceil(step / 24)::BIGINT, count(*), list(DISTINCT customer_id) FROM payments
               WHERE step IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""
    daily_stats = {
        day: (count, set(customers))
        for day, count, customers in to_row_tuples(run_sql(daily_sql, any_dir))
    }
    estimates = queries.approx_active_customers(spark, any_dir).collect()
    assert {row.day: row.txn_count for row in estimates} == {
        day: count for day, (count, _) in daily_stats.items()
    }
    for row in estimates:
        weekly_customers = set().union(
            *(
                daily_stats[day][1]
                for day in daily_stats
                if row.day - 6 <= day <= row.day
            )
        )
        assert row[2:] == pytest.approx(
            (len(daily_stats[row.day][1]), len(weekly_customers)), rel=0.05
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_dir):
    amounts_sql = "SELECT type, list(amount ORDER BY amount) FROM payments WHERE isfinite(amount) GROUP BY type"
    amounts = dict(to_row_tuples(run_sql(amounts_sql, any_dir)))
    estimates = to_row_tuples(queries.approx_amount_quantiles(spark, any_dir))
    assert {payment_type: n for payment_type, n, *_ in estimates} == {
        payment_type: len(values) for payment_type, values in amounts.items()
    }
    for payment_type, n, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99, 0.999), values):
            min_rank = bisect_left(amounts[payment_type], value) + 1
            max_rank = bisect_right(amounts[payment_type], value)
            tolerance = n / 2000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
