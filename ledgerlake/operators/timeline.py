"""Time-ordered window functions per key that avoid sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import HOUR, floor_div

_NULL_TIME_SENTINEL = -(2**63)


def with_window_columns(
    df: DataFrame,
    key: str,
    time_col: str,
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
    block_length: int = HOUR,
) -> DataFrame:
    """Add ``lag``, ``lead`` or running sum columns, partitioned by ``key`` and ordered by ``time_col``.

    Each key must have at most one row per timestamp, and null timestamps sort first. Windows are evaluated
    within blocks of ``block_length`` microseconds. Values that cross block boundaries come from a second
    window over one summary row per block.
    """
    df = df.withColumn(
        "_order", F.coalesce(F.unix_micros(time_col), F.lit(_NULL_TIME_SENTINEL))
    )
    df = df.withColumn("_block", floor_div(F.col("_order"), block_length))
    row_window = Window.partitionBy(key, "_block").orderBy("_order")
    block_window = Window.partitionBy(key).orderBy("_block")

    block_aggs = []
    boundary_cols = {}
    output_cols = {}
    for name, value in (previous or {}).items():
        block_aggs.append(F.max_by(value, "_order").alias(name))
        boundary_cols[name] = F.lag(name).over(block_window)
        is_first_in_block = F.isnull(F.lag("_order").over(row_window))
        output_cols[name] = F.when(is_first_in_block, F.col(name)).otherwise(
            F.lag(value).over(row_window)
        )
    for name, value in (following or {}).items():
        block_aggs.append(F.min_by(value, "_order").alias(name))
        boundary_cols[name] = F.lead(name).over(block_window)
        is_last_in_block = F.isnull(F.lead("_order").over(row_window))
        output_cols[name] = F.when(is_last_in_block, F.col(name)).otherwise(
            F.lead(value).over(row_window)
        )
    for name, value in (running_sum or {}).items():
        block_aggs.append(F.sum(value).alias(name))
        boundary_cols[name] = F.sum(name).over(block_window) - F.col(name)
        output_cols[name] = F.col(name) + F.sum(value).over(row_window)

    blocks = df.groupBy(key, "_block").agg(*block_aggs).withColumns(boundary_cols)
    return (
        df.join(blocks, [key, "_block"])
        .withColumns(output_cols)
        .drop("_order", "_block")
    )
