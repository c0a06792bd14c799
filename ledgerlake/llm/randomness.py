"""Test strings for randomness, using only DataFrame functions.

A generated key draws every character uniformly and independently from its encoding's alphabet. Words, identifiers,
paths and counters don't. Three statistical tests detect the difference, each giving a p-value under the null
hypothesis that the string is random.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.expressions import let

_LEVELS_PER_DECADE = 50
_MIN_LEVEL = -30 * _LEVELS_PER_DECADE


@dataclass(frozen=True)
class Encoding:
    """A named ``alphabet``. The runs test counts transitions between its first ``low`` symbols and the rest."""

    name: str
    alphabet: str
    low: int


_BASE62 = string.ascii_lowercase + string.ascii_uppercase + string.digits
# Order matters: a string gets the first encoding whose alphabet contains all its characters.
ENCODINGS = (
    Encoding("hex", "0123456789abcdef", 8),
    Encoding("upper_hex", "0123456789ABCDEF", 8),
    Encoding("base32", string.ascii_uppercase + "234567", 26),
    Encoding("base36", string.ascii_lowercase + string.digits, 26),
    Encoding("upper_base36", string.ascii_uppercase + string.digits, 26),
    Encoding("base62", _BASE62, 26),
    Encoding("base64", _BASE62 + "+/", 26),
    Encoding("base64url", _BASE62 + "-_", 26),
)


def with_randomness_tests(df: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``value``, the three tests' p-values, and the combined ``p_value``.

    All are null if the value matches no encoding or has fewer than four characters, excluding padding.
    """
    unpadded = F.rtrim("value", F.lit("="))
    inferred_encoding = F.coalesce(
        *(
            F.when(
                unpadded.rlike(rf"\A[{re.escape(encoding.alphabet)}]{{4,}}+\z"),
                F.struct(
                    *(
                        F.lit(value).alias(name)
                        for name, value in vars(encoding).items()
                    )
                ),
            )
            for encoding in ENCODINGS
        )
    )
    alphabet = F.col("inferred.alphabet")
    codes = F.col("codes")
    symbol_indices = F.transform(
        F.split(unpadded, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )
    encoded_df = df.withColumn("inferred", inferred_encoding).withColumn(
        "codes", F.when(alphabet.isNotNull(), symbol_indices)
    )
    p_values = {
        "p_uniform": _uniformity_p_value(codes, F.length(alphabet)),
        "p_runs": _runs_p_value(codes, F.length(alphabet), F.col("inferred.low")),
        "p_serial": _serial_correlation_p_value(codes, F.length(alphabet)),
    }
    tested_df = encoded_df.withColumns(
        {name: F.when(codes.isNotNull(), p_value) for name, p_value in p_values.items()}
    )
    summary_columns = {
        "encoding": F.col("inferred.name"),
        "p_value": _fisher_combined_p_value(*map(F.col, p_values)),
    }
    return tested_df.withColumns(summary_columns).drop("inferred", "codes")


def with_randomness_rejection(
    tested_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Add an ``orderly`` flag that is true where the randomness hypothesis is rejected for ``value``.

    The Benjamini-Hochberg procedure keeps the expected fraction of truly random strings among the rejected ones below
    ``false_discovery_rate``. It is stratified by power-of-two length range, since the tests have far more power on
    long strings, which would otherwise set the threshold for short ones. Duplicate values count once.

    Rounding p-values up to a fixed grid replaces the procedure's sort with a histogram of at most 32 by 1,501 bins.
    """
    level = F.ceil(F.log10(F.col("p_value") + 1e-300) * _LEVELS_PER_DECADE)
    binned_df = tested_df.withColumns(
        {
            "stratum": F.floor(F.log2(F.length("value"))),
            "level": F.when(level < _MIN_LEVEL, _MIN_LEVEL).otherwise(level),
        }
    )
    histogram = binned_df.filter("level IS NOT NULL").groupBy("stratum", "level")
    histogram = histogram.agg(F.count_distinct(F.xxhash64("value")).alias("values"))
    stratum_window = Window.partitionBy("stratum")
    cumulative_share = F.sum("values").over(stratum_window.orderBy("level")) / F.sum(
        "values"
    ).over(stratum_window)
    thresholds = (
        histogram.withColumn("share", cumulative_share)
        .filter(
            F.pow(10.0, F.col("level") / _LEVELS_PER_DECADE)
            <= false_discovery_rate * F.col("share")
        )
        .groupBy("stratum")
        .agg(F.max("level").alias("bar"))
    )
    is_rejected = F.col("level") <= F.coalesce("bar", F.lit(_MIN_LEVEL - 1))
    flagged_df = binned_df.join(F.broadcast(thresholds), "stratum", "left").withColumn(
        "orderly", is_rejected
    )
    return flagged_df.drop("stratum", "level", "bar")


def _uniformity_p_value(codes: Column, alphabet_size: Column) -> Column:
    """Run Pearson's chi-squared test on symbol frequencies, using the Wilson-Hilferty tail approximation."""
    length, dof = F.size(codes), alphabet_size - 1
    counts = F.transform(
        F.array_distinct(codes),
        lambda code: length - F.size(F.array_remove(codes, code)),
    )
    statistic = (
        _total(F.transform(counts, lambda count: F.pow(count, 2)))
        * alphabet_size
        / length
        - length
    )
    return _normal_upper_tail(
        (F.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))
    )


def _runs_p_value(codes: Column, alphabet_size: Column, split_index: Column) -> Column:
    """Test for too few or too many transitions between the alphabet's two parts, given their known proportions."""
    num_pairs = F.size(codes) - 1
    transitions = _sum_adjacent_pairs(
        codes,
        lambda left, right: ((left < split_index) != (right < split_index)).cast(
            "double"
        ),
    )
    p_transition = 2 * (split_index / alphabet_size) * (1 - split_index / alphabet_size)
    variance = num_pairs * p_transition * (1 - p_transition) + (
        num_pairs - 1
    ) * p_transition * (1 - 2 * p_transition)
    return 2 * _normal_upper_tail(
        F.abs(transitions - num_pairs * p_transition) / F.sqrt(variance)
    )


def _serial_correlation_p_value(codes: Column, alphabet_size: Column) -> Column:
    """Test for lag-1 autocorrelation, using the mean and variance of uniformly distributed symbols."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = _sum_adjacent_pairs(
        codes, lambda left, right: (left - mean) * (right - mean)
    )
    return 2 * _normal_upper_tail(
        F.abs(product_sum) / (variance * F.sqrt(F.size(codes) - 1))
    )


def _fisher_combined_p_value(*p_values: Column) -> Column:
    """Combine p-values with Fisher's method. The chi-squared tail has a closed form for even degrees of freedom."""
    neg_log_sum = -sum(F.log(p_value + 1e-300) for p_value in p_values)
    return F.exp(-neg_log_sum) * sum(
        F.pow(neg_log_sum, k) / math.factorial(k) for k in range(len(p_values))
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.0002, using the logistic formula of Page (1977)."""
    return let(z_score, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z)))


def _sum_adjacent_pairs(
    codes: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = F.size(codes) - 1
    return _total(
        F.zip_with(F.slice(codes, 1, num_pairs), F.slice(codes, 2, num_pairs), pair_fn)
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
