"""Monetary arithmetic that is independent of row order and partitioning.

Amounts are stored as doubles, and floating-point sums depend on addition order. Each amount is
therefore split into whole cents, summed exactly as integers, and a remainder, summed as a double.
The remainder is 0 for typical amounts. It only holds fractional cents and amounts too large for
cent precision, so that they are not lost and do not overflow the sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Spark orders NaN above infinity, so one comparison rules out both.
_IS_FINITE = "abs({0}) < double('inf')"
_FITS_IN_CENTS = "abs({0}) < 1e13"
_CENTS = f"CASE WHEN {_FITS_IN_CENTS} THEN bigint(rint({{0}} * 100)) END"
# Decimal sums are several times slower than integer sums, but a single integer sum could overflow. Sum the high
# and low bits of the cents separately and combine them once per group. This is safe for billions of maximal amounts.
_LOW_BITS = 20
_CENTS_PARTS = (
    f"shiftright({_CENTS}, {_LOW_BITS})",
    f"({_CENTS} & {2**_LOW_BITS - 1})",
)
_REMAINDER = f"CASE WHEN {_FITS_IN_CENTS} THEN {{0}} - rint({{0}} * 100) / 100 WHEN {_IS_FINITE} THEN {{0}} END"


def finite_or_null(col_name: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return F.expr(f"CASE WHEN {_IS_FINITE.format(col_name)} THEN {col_name} END")


def is_above(col_name: str, threshold: float) -> Column:
    """Check whether the column is finite and above ``threshold``. Supports Parquet predicate pushdown."""
    return (F.col(col_name) > threshold) & (F.col(col_name) < float("inf"))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {col_name: finite_or_null(col_name) for col_name in double_cols}
    )


def cents(col_name: str) -> Column:
    """Return the amount in whole cents, which can be summed exactly."""
    return F.expr(_CENTS.format(col_name)).cast("decimal(18)")


def remainder(col_name: str) -> Column:
    """Return the part of the amount not represented by ``cents``, or null if the amount is not finite."""
    return F.expr(_REMAINDER.format(col_name))


def amount_from_parts(total_cents: Column, total_remainder: Column) -> Column:
    """Combine the sums of ``cents`` and ``remainder`` into a total amount."""
    return F.coalesce(total_cents.cast("double"), F.lit(0.0)) / 100 + total_remainder


def money_sum(col_name: str, over: WindowSpec | None = None) -> Column:
    """Sum the finite amounts in a column, returning null if there are none."""
    sums = [
        F.sum(F.expr(template.format(col_name)))
        for template in (*_CENTS_PARTS, _REMAINDER)
    ]
    high_sum, low_sum, remainder_sum = (
        total.over(over) if over else total for total in sums
    )
    return amount_from_parts(
        high_sum.cast("decimal(20)") * 2**_LOW_BITS + low_sum, remainder_sum
    )


def money_sum_sql(col_name: str) -> str:
    """Return ``money_sum`` as a Spark SQL expression string for model definitions and saved queries."""
    high_sum, low_sum, remainder_sum = (
        f"sum({template.format(col_name)})" for template in (*_CENTS_PARTS, _REMAINDER)
    )
    return f"(coalesce(double(CAST({high_sum} AS DECIMAL(20)) * {2**_LOW_BITS} + {low_sum}), 0) / 100 + {remainder_sum})"
