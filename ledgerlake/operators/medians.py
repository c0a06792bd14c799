"""Exact per-group medians, computed without collecting a large group in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize

# Log-scale buckets (bands) are about 3% wide. Fewer than 50,000 of them cover all finite doubles.
_BANDS_PER_LOG_UNIT = 32


def exact_medians(df: DataFrame, key: str, value: str, hot_keys: HotKeys) -> DataFrame:
    """Compute the ``median`` and ``size`` of the finite values per ``key``. Even sizes average the two middle values."""
    df = df.filter(F.isnotnull(key) & (F.abs(value) < float("inf")))
    skewed, non_skewed = split_by_hot_keys(df, hot_keys)
    sorted_values = non_skewed.groupBy(key).agg(
        F.sort_array(F.collect_list(value)).alias("values")
    )
    lower, upper = (
        F.element_at("values", rank.cast("int"))
        for rank in _middle_ranks(F.size("values"))
    )
    medians = sorted_values.select(
        key, (lower / 2 + upper / 2).alias("median"), F.size("values").alias("size")
    )
    return (
        medians.unionByName(
            large_group_medians(count_values(skewed, key, value), key, value)
        )
        if hot_keys
        else medians
    )


def split_by_hot_keys(df: DataFrame, hot_keys: HotKeys) -> tuple[DataFrame, DataFrame]:
    """Split rows into potentially skewed groups and groups known to fit in a single task."""
    return hot_keys.split(df) if hot_keys.lists_all else (df, df.limit(0))


def count_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count the rows per ``key`` and ``value`` as ``copies``, and materialize the result."""
    return materialize(df.groupBy(key, value).agg(F.count("*").alias("copies")))


def large_group_medians(value_counts: DataFrame, key: str, value: str) -> DataFrame:
    """Compute ``median`` and ``size`` per ``key`` from finite values and their counts (``copies``).

    To scale to groups of any size, a log-scale histogram locates the one or two buckets that contain the
    middle ranks. Only the distinct values in those buckets are then sorted.
    """
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    bucketed = value_counts.select(key, value, "copies", bucket.alias("band"))

    histogram = bucketed.groupBy(key, "band").agg(F.sum("copies").alias("in_band"))
    key_window = Window.partitionBy(key)
    histogram = histogram.withColumns(
        {
            "size": F.sum("in_band").over(key_window),
            "below": F.sum("in_band").over(key_window.orderBy("band"))
            - F.col("in_band"),
        }
    )
    lower_rank, upper_rank = _middle_ranks(F.col("size"))
    median_buckets = histogram.filter(
        (F.col("below") < upper_rank)
        & (F.col("below") + F.col("in_band") >= lower_rank)
    )

    last_rank = F.col("below") + F.sum("copies").over(
        Window.partitionBy(key, "band").orderBy(value)
    )
    ranked = bucketed.join(median_buckets, [key, "band"]).withColumn(
        "last_rank", last_rank
    )
    lower, upper = (
        F.min(F.when(F.col("last_rank") >= rank, F.col(value)))
        for rank in (lower_rank, upper_rank)
    )
    return ranked.groupBy(key).agg(
        (lower / 2 + upper / 2).alias("median"), F.max("size").alias("size")
    )


def _middle_ranks(size: Column) -> tuple[Column, Column]:
    """Return the two 1-based middle ranks, which are equal when ``size`` is odd."""
    return F.shiftright(size + 1, 1), F.shiftright(size, 1) + 1
