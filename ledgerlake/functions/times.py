"""Helpers for payment steps and UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS_PER_DAY = 24
DAYS_PER_WEEK = 7
FIRST_STEP_START = datetime(2026, 3, 2, tzinfo=UTC)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. ``/`` would cast to double and lose precision."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) + (
        dividend % divisor > 0
    ).cast("long")


def day_of_step(step_col: str = "step") -> Column:
    """Return the day number of an hourly step: steps 1 to 24 are day 1."""
    return ceil_div(F.col(step_col), STEPS_PER_DAY)


def hour_of_step(step_col: str = "step") -> Column:
    """Return the hour of day (0 to 23) at which a step starts."""
    return F.pmod(F.col(step_col) % STEPS_PER_DAY - 1, F.lit(STEPS_PER_DAY))


def step_of_time(
    timestamp: Column | str, origin: datetime = FIRST_STEP_START
) -> Column:
    """Return the step containing ``timestamp``; step 1 starts at ``origin``."""
    return floor_div(F.unix_micros(timestamp) - F.unix_micros(F.lit(origin)), HOUR) + 1


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` between the Unix epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def parse_event_time(col_name: str = "event_ts") -> Column:
    """Parse an ISO 8601 timestamp with seconds, up to six fractional digits and ``Z`` or an offset; null if invalid.

    The format is validated by regex because Spark's cast also accepts bare dates and timestamps without a time zone.
    """
    text = F.col(col_name)
    # Spark's cast only supports offsets up to 18 hours, so apply the offset manually.
    local_time = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = (
        F.substring(text, -5, 2).try_cast("long") * HOUR
        + F.right(text, F.lit(2)).try_cast("long") * MINUTE
    )
    signed_offset = F.when(F.substring(text, -6, 1) == "-", -offset).otherwise(offset)
    timestamp = F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(
        F.timestamp_micros(F.unix_micros(local_time) - signed_offset)
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp)
