"""Unsupervised anomaly scoring for payments.

Each payment is binned on four features, and its score is the sum of the per-feature surprisals, which keeps it
explainable. The amount and the amount relative to the customer's history are scored by upper-tail probability
(Li et al., "ECOD", 2022), because a rare small amount does not indicate fraud. The balance pattern and the hour
are scored by their bin's frequency relative to the most frequent bin for that payment type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import nullify_non_finite
from ledgerlake.functions.times import hour_of_step
from ledgerlake.operators.fraud import matches_fraud_rule
from ledgerlake.operators.quality import has_balance_mismatch
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize, materialize_measured
from ledgerlake.schemas import PAYMENT_TYPES, PAYMENTS

ASPECTS = ("amount", "balance", "hour", "history")
_UPPER_TAILS = ("amount_cell", "history_cell")

# Weight of the prior, in payments, when shrinking a customer's mean log amount toward the global mean.
_PRIOR_PAYMENTS = 3
_CELLS_PER_LOG_UNIT = 20
_MAX_CELL = 400


def compute_anomaly_scores(payments: DataFrame) -> DataFrame:
    """Return each payment with its four surprisals, their sum as ``score`` and the top feature as ``main_reason``.

    ``caught_by_rule`` flags payments that match the fixed fraud rule, so analysts can review what it misses.
    """
    binned = materialize(
        _with_bins(nullify_non_finite(payments.select(PAYMENTS.names)))
    )

    # Features, payment types and bins all have bounded cardinality, so the histogram has at most 10,000 rows.
    bins = binned.unpivot(
        "kind", [f"{feature}_cell" for feature in ASPECTS], "aspect", "cell"
    )
    bin_counts = (
        bins.filter(F.isnotnull("cell")).groupBy("aspect", "kind", "cell").count()
    )
    max_count = F.max("count").over(Window.partitionBy("aspect", "kind"))
    feature_window = Window.partitionBy("aspect")
    tail_rarity = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(F.desc("cell"))
    )
    rarity = F.when(F.col("aspect").isin(*_UPPER_TAILS), tail_rarity).otherwise(
        max_count / F.col("count")
    )
    surprisals = materialize(bin_counts.withColumn("surprise", F.ln(rarity)))

    for feature in ASPECTS:
        lookup = surprisals.filter(F.col("aspect") == f"{feature}_cell").select(
            "kind",
            F.col("cell").alias(f"{feature}_cell"),
            F.col("surprise").alias(f"{feature}_surprise"),
        )
        binned = binned.join(F.broadcast(lookup), ["kind", f"{feature}_cell"], "left")
    # Missing values contribute nothing to the score and are left to the data quality checks.
    scores = {feature: F.zeroifnull(f"{feature}_surprise") for feature in ASPECTS}
    top_feature = F.greatest(
        *(
            F.struct(score.alias("surprise"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return binned.select(
        *PAYMENTS.names,
        *(score.alias(f"{feature}_surprise") for feature, score in scores.items()),
        sum(scores.values()).alias("score"),
        top_feature["name"].alias("main_reason"),
        matches_fraud_rule().eqNullSafe(True).alias("caught_by_rule"),
    )


def _with_bins(payments: DataFrame) -> DataFrame:
    """Add ``kind`` (the payment type, or "other" if unknown) and a bin index per feature."""
    amount = F.col("amount")
    old_balance = F.col("old_balance")
    log_amount = F.ln(amount)
    customer_stats, (global_mean, max_rows) = materialize_measured(
        payments.groupBy("customer_id").agg(
            F.count("*").alias("rows"),
            F.count(log_amount).alias("sized"),
            F.sum(log_amount).alias("size_sum"),
        ),
        F.struct(F.try_divide(F.sum("size_sum"), F.sum("sized")), F.max("rows")),
    )
    hot_keys = HotKeys.from_counts(
        customer_stats, "rows", "customer_id", at_most=max_rows or 0
    )
    # Use a leave-one-out mean so that a single large payment cannot inflate its own baseline.
    baseline = (
        F.col("size_sum") - log_amount + _PRIOR_PAYMENTS * (global_mean or 0)
    ) / (F.col("sized") - 1 + _PRIOR_PAYMENTS)

    # In priority order: balance mismatch, full balance withdrawn, nearly full balance withdrawn, anything else.
    balance_patterns = [
        has_balance_mismatch(),
        amount == old_balance,
        amount.between(old_balance * 0.9, old_balance),
        F.isnotnull(amount - old_balance),
    ]
    return hot_keys.lookup(payments, customer_stats, "left").select(
        *PAYMENTS.names,
        F.when(F.col("type").isin(*PAYMENT_TYPES), F.col("type"))
        .otherwise("other")
        .alias("kind"),
        F.when(amount <= 0, -_MAX_CELL)
        .otherwise(_cell(log_amount))
        .alias("amount_cell"),
        F.coalesce(
            *(F.when(pattern, index) for index, pattern in enumerate(balance_patterns))
        ).alias("balance_cell"),
        hour_of_step().alias("hour_cell"),
        _cell(log_amount - baseline).alias("history_cell"),
    )


def _cell(log_value: Column) -> Column:
    bin_index = F.rint(log_value * _CELLS_PER_LOG_UNIT).cast("int")
    return (
        F.when(bin_index > _MAX_CELL, _MAX_CELL)
        .when(bin_index < -_MAX_CELL, -_MAX_CELL)
        .otherwise(bin_index)
    )
