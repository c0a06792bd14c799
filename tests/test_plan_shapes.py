"""Tests for physical plan properties that affect scalability but are not visible in results on small tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from ledgerlake.operators.fraud import find_alerts
from ledgerlake.queries import accounts, fraud, quality, reports, search
from ledgerlake.runtime import default_settings
from ledgerlake.sources.inputs import read_table


@pytest.fixture
def plan(spark, capsys):
    def explain(df: DataFrame) -> str:
        with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_fraud_rule_predicates_are_pushed_down(spark, small_dir, plan):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        plan(find_alerts(read_table(spark, small_dir, "payments"))),
    )
    assert (
        "EqualTo(is_fraud,1)" in pushed_filters[1]
        and "GreaterThan(amount,8000.0)" in pushed_filters[1]
    )


def test_unused_columns_are_pruned(spark, small_dir, plan):
    assert "ReadSchema: struct<type:string,amount:double>" in plan(
        reports.amount_by_type(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (reports.payments_preview, 1, 0),
        (search.search_term_counts, 2, 0),
        (quality.quality_report, 1, 2),
        (quality.payments_column_profile, 1, 2),
        (fraud.fraud_rule_scorecard, 1, 2),
        (fraud.customer_velocity, 1, 2),
        (fraud.amount_outliers, 1, 1),
        (accounts.account_daily_balances, 2, 3),
    ],
)
def test_scan_and_shuffle_counts(spark, small_dir, plan, query, scans, shuffles):
    plan_text = plan(query(spark, small_dir))
    assert (
        plan_text.count("FileScan"),
        len(re.findall(r"\bExchange ", plan_text)),
    ) == (scans, shuffles)
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan_text)


@pytest.mark.parametrize("query", [fraud.alert_review_queue, search.search_top_k])
def test_top_k_per_group_applies_partial_limit_before_shuffle(
    spark, small_dir, plan, query
):
    assert re.search(r"WindowGroupLimit .*Partial", plan(query(spark, small_dir)))
