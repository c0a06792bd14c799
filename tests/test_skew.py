"""Test that skew-aware operators match the standard Spark operators and distribute hot keys across partitions."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import skew
from ledgerlake.operators.medians import exact_medians
from ledgerlake.operators.sampling import with_duplicate_index
from ledgerlake.operators.skew import HotKeys
from ledgerlake.operators.timeline import with_window_columns
from ledgerlake.runtime import default_settings
from ledgerlake.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns
from tests.compare import assert_rows, to_row_tuples

FACTS_SCHEMA = columns(key=TEXT, number=LONG)


@pytest.fixture
def facts(table):
    return table(
        FACTS_SCHEMA,
        *(
            (key, i)
            for i, key in enumerate(["hot"] * 90 + [None] * 9 + ["a", "a", "b"])
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(table, facts, as_if_large, how):
    lookup_df = table(
        columns(key=TEXT, name=TEXT),
        ("hot", "H"),
        ("a", "A"),
        ("unused", "U"),
        (None, "N"),
    )
    hot_keys = HotKeys.find(facts, "key")
    assert len(hot_keys.hashes) == 2
    assert_rows(
        hot_keys.lookup(facts, lookup_df, how),
        to_row_tuples(facts.join(lookup_df, "key", how)),
    )


def test_salted_join_matches_standard_join_and_splits_hot_key_across_partitions(
    spark, table, facts, as_if_large
):
    tags = table(columns(key=TEXT, tag=TEXT), ("hot", "x"), ("hot", "y"), ("a", "z"))
    joined = HotKeys.find(facts, "key").salted_join(facts, tags, spread_by="number")
    assert_rows(joined, to_row_tuples(facts.join(tags, "key")))
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                set(
                    to_row_tuples(
                        joined.filter("key = 'hot'").select(F.spark_partition_id())
                    )
                )
            )
            > 1
        )


def test_small_tables_have_no_hot_keys(facts):
    assert not HotKeys.find(facts, "key")


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_medians_are_exact(table, as_if_large, monkeypatch, max_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    rng = Random(5)
    groups = {
        "wide": [
            rng.lognormvariate(5, 3) * rng.choice([1, 1, -1]) for _ in range(2000)
        ],
        "one band": [100 + rng.randrange(50) / 100 for _ in range(501)],
        "two bands": [1.0] * 10 + [1e6] * 10,
        "all equal": [7.5] * 30,
        "zeros": [0.0, -0.0, 0.0, -0.0, 1.0, -1.0],
        "huge": [1.7e308] * 6,
        "pair": [1.0, 2.0],
        "single": [3.0],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    df = table(
        columns(key=TEXT, value=DOUBLE), *rows, ("no numbers", math.inf), (None, 1.0)
    )
    expected = [
        (key, 2 * statistics.median(v / 2 for v in group), len(group))
        for key, group in groups.items()
    ]
    assert_rows(
        exact_medians(df, "key", "value", HotKeys.find(df, "key")),
        expected,
        tolerance=0,
    )


def test_window_columns_match_standard_window_functions(table):
    rng = Random(6)
    start = datetime(1969, 12, 31, 20, tzinfo=UTC)
    timestamps = [
        None,
        *(start + timedelta(minutes=minute) for minute in rng.sample(range(600), 40)),
    ]
    rows = [
        (key, ts, rng.choice([None, 1, 2, 3]))
        for key in "ab"
        for ts in rng.sample(timestamps, 38)
    ]
    events = table(
        columns(key=TEXT, time=TIMESTAMP, value=LONG), *rows, ("c", start, 1)
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time")

    actual_df = with_window_columns(
        events,
        "key",
        "time",
        previous={"before": value},
        following={"after": value},
        running_sum={"total": F.zeroifnull(value)},
    )
    expected_cols = [
        expr.over(window)
        for expr in (F.lag(value), F.lead(value), F.sum(F.zeroifnull(value)))
    ]
    assert_rows(actual_df, to_row_tuples(events.select("*", *expected_cols)))


def test_duplicate_index_is_consecutive_from_one(table, as_if_large):
    counts = {("a", 1): 1, ("a", None): 4, (None, None): 5, ("b", 1): 23}
    indices = defaultdict(list)
    for *row, index in to_row_tuples(
        with_duplicate_index(
            table(
                FACTS_SCHEMA,
                *(row for row, count in counts.items() for _ in range(count)),
            )
        )
    ):
        indices[tuple(row)].append(index)
    assert {row: sorted(actual) for row, actual in indices.items()} == {
        r: [*range(1, n + 1)] for r, n in counts.items()
    }
