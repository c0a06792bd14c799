"""Payment data quality: table-level checks, row-level validation, column profiling and drift detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from ledgerlake.functions.money import finite_or_null, nullify_non_finite
from ledgerlake.functions.times import day_of_step
from ledgerlake.operators.fraud import is_flagged
from ledgerlake.runtime import from_records
from ledgerlake.schemas import LONG, PAYMENT_TYPES, TEXT, columns

BALANCE_TOLERANCE = 0.005
DRIFT_BIN_EDGES = (50, 100, 250, 500, 1000, 2500, 8000)


def payment_count_aggregates() -> list[Column]:
    """Return the aggregate expressions over silver payments used by the quality checks."""
    return [
        F.count("*").alias("payments"),
        F.count_if(finite_or_null("amount") <= 0).alias("not_positive"),
        F.count_if(is_flagged()).alias("alerts"),
    ]


def quality_report(
    silver: DataFrame,
    volume: DataFrame | None = None,
    min_alerts: int = 0,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the four load quality checks in a single pass over silver payments. Failures are reported, not raised.

    The last check uses the stored gold ``volume`` if provided, and otherwise derives its row count from ``silver``.
    The scan is skipped if both ``volume`` and ``counts`` (silver's ``payment_count_aggregates`` values) are provided.
    """
    if counts is not None and volume is not None:
        counts_df = from_records(
            silver.sparkSession,
            [counts],
            silver.agg(*payment_count_aggregates()).schema,
        )
        return quality_report_from_counts(counts_df, volume, min_alerts)
    return quality_report_from_counts(
        silver.groupBy("type").agg(*payment_count_aggregates()).drop("type"),
        volume,
        min_alerts,
    )


def quality_report_from_counts(
    counts_df: DataFrame, volume: DataFrame | None, min_alerts: int = 0
) -> DataFrame:
    """Build the ``quality_report`` from the results of ``payment_count_aggregates``.

    Without a gold ``volume``, ``counts_df`` must have one row per payment type.
    """
    if volume is None:
        counts = counts_df.withColumn("volume_rows", F.lit(1))
    else:
        counts = counts_df.unionByName(
            volume.select(F.lit(1).alias("volume_rows")), allowMissingColumns=True
        )
    payment_count, non_positive_count, alert_count, volume_rows = (
        F.zeroifnull(F.sum(name)) for name in counts.columns
    )

    def build_check(name: str, table: str, passed: Column, value: Column) -> Column:
        labels = F.lit(name).alias("check_name"), F.lit(table).alias("table_name")
        return F.struct(*labels, passed.alias("passed"), value.alias("value"))

    checks = F.array(
        build_check("row_count", "payments", payment_count > 0, payment_count),
        build_check(
            "amount_positive", "payments", non_positive_count == 0, non_positive_count
        ),
        build_check(
            "fraud_alerts_present",
            "fraud_alerts",
            alert_count >= min_alerts,
            alert_count,
        ),
        build_check(
            "gold_daily_volume", "gold_daily_volume", volume_rows > 0, volume_rows
        ),
    )
    return counts.agg(checks.alias("checks")).select(F.inline("checks"))


def has_balance_mismatch() -> Column:
    """Check whether the new balance differs from the expected one. Cash-ins add; other types subtract, floored at 0."""
    balance = F.col("old_balance")
    amount = F.col("amount")
    expected = (
        F.when(F.col("type") == "CASH_IN", balance + amount)
        .when(balance < amount, 0.0)
        .otherwise(balance - amount)
    )
    return F.abs(F.col("new_balance") - expected) > BALANCE_TOLERANCE


def with_rule_violations(payments: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a payment violates, empty if it is valid."""

    def violates(constraint: Column) -> Column:
        return ~constraint.eqNullSafe(True)

    violations = {
        "step": violates(F.col("step") >= 1),
        "type": violates(F.col("type").isin(*PAYMENT_TYPES)),
        "amount": violates(F.col("amount") > 0),
        "customer": violates(F.col("customer_id").rlike(r"\AC\d+\z")),
        "balance": has_balance_mismatch(),
        "label": ~F.col("is_fraud").isin(0, 1),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )
    return nullify_non_finite(payments).withColumn("reasons", reasons)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency, min and max in a single scan.

    For non-numeric columns, the min and max are string lengths.
    """
    unpivoted = nullify_non_finite(df).select(
        F.inline(F.array(*map(_typed_value_struct, df.schema)))
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("copies")
    )
    placeholders = from_records(
        df.sparkSession,
        [{"column_name": name, "copies": 0} for name in df.columns],
        columns(column_name=TEXT, copies=LONG),
    )
    value_or_length = F.coalesce(
        F.col("whole").cast("double"), "fraction", F.length("text").cast("double")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(value_or_length.isNull(), F.col("copies"))).alias(
                "null_count"
            ),
            F.count(value_or_length).alias("distinct_count"),
            F.max(
                F.when(value_or_length.isNotNull(), F.col("copies")).otherwise(0)
            ).alias("top_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def _typed_value_struct(field: StructField) -> Column:
    """Build a struct of the column's name and value, using the long, double or string field that stores it losslessly."""
    dtypes = {"whole": "long", "fraction": "double", "text": "string"}
    if isinstance(field.dataType, IntegralType):
        target = "whole"
    else:
        target = "fraction" if isinstance(field.dataType, FractionalType) else "text"
    values = [
        (F.col(field.name) if name == target else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *values)


def compute_amount_drift(
    payments: DataFrame,
    baseline_days: int = 7,
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute the population stability index (PSI) of amounts per day and payment type.

    The first ``baseline_days`` days form each type's baseline. Only later days are reported.
    """
    bins = range(len(bin_edges) + 1)
    bin_index = sum((F.col("amount") > edge).cast("int") for edge in bin_edges)
    daily = (
        payments.filter((F.col("step") >= 1) & finite_or_null("amount").isNotNull())
        .select(day_of_step().alias("day"), "type", bin_index.alias("band"))
        .groupBy("day", "type")
        .agg(
            F.count("*").alias("txn_count"),
            *(F.count_if(F.col("band") == i).alias(f"band_{i}") for i in bins),
        )
    )

    def sum_baseline(name: str) -> Column:
        return F.sum(F.when(F.col("day") <= baseline_days, F.col(name))).over(
            Window.partitionBy("type")
        )

    def proportion(bin_count: Column, total: Column) -> Column:
        # Additive smoothing (0.5 per bin) keeps the logarithm defined for empty bins.
        return (bin_count + 0.5) / (total + len(bins) / 2)

    def psi_term(name: str) -> Column:
        actual = proportion(F.col(name), F.col("txn_count"))
        expected = proportion(sum_baseline(name), sum_baseline("txn_count"))
        return (actual - expected) * F.ln(actual / expected)

    psi = sum(psi_term(f"band_{i}") for i in bins)
    return daily.select("day", "type", "txn_count", psi.alias("psi")).filter(
        F.col("day") > baseline_days
    )
