"""Helpers for operators implemented as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def interleave(segments: Column, separators: Column) -> Column:
    """Rejoin the ``segments`` of a split string, inserting ``separators`` at the split points."""
    return F.array_join(
        F.zip_with(
            segments, separators, lambda segment, sep: F.concat_ws("", segment, sep)
        ),
        "",
    )


def is_bottom_k_candidate(hash_value: Column, k: int, total: Column) -> Column:
    """Return whether one of ``total`` distinct 64-bit hashes could plausibly be among the ``k`` smallest.

    About ``2 * k + 100`` hashes pass, so the cost of ranking them is independent of the number of tasks and rows.
    """
    return (hash_value / 2.0**64 + 0.5) * total <= 2 * k + 100
