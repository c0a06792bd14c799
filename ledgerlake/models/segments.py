"""Customer segmentation using k-means on payment frequency, amount and type mix.

A single k-means run can converge to a poor local optimum, and restarts over all customers are expensive.
Customers are therefore summarised as a few dozen microclusters, restarts run on those, and only the best
result is refined over all customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerlake.operators.customers import filter_valid_customer_payments
from ledgerlake.runtime import (
    for_each,
    from_records,
    materialize_measured,
    overwrite_parquet,
)
from ledgerlake.schemas import DOUBLE, TEXT, columns

_SHARE_FEATURE_TYPES = ("CASH_IN", "CASH_OUT", "TRANSFER")
_SCALING_SCHEMA = columns(feature=TEXT, mean=DOUBLE, deviation=DOUBLE)
_CENTROIDS_SCHEMA = columns(segment=IntegerType(), centre=ArrayType(DOUBLE))
# A standard deviation below this is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12
_MICROCLUSTERS_PER_SEGMENT = 16
_NUM_RESTARTS = 100
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def _build_features() -> dict[str, Column]:
    shares = {
        f"{name.lower()}_share": F.count_if(F.col("type") == name) / F.count("*")
        for name in _SHARE_FEATURE_TYPES
    }
    # Round so that the mean does not depend on floating-point summation order.
    mean_log_amount = F.round(F.avg(F.ln("amount")), 11)
    return {
        "log_count": F.ln(F.count("*")),
        "mean_log_amount": mean_log_amount,
        **shares,
    }


def segment_customers(
    payments: DataFrame, output_dir: str, k: int = 4, seed: int = 42
) -> DataFrame:
    """Return each customer's ``segment`` and ``distance`` from the segment mean, in standard deviations.

    The feature ``scaling`` and segment ``centres`` are saved as tables in ``output_dir``.
    """
    spark = payments.sparkSession
    features = _build_features()
    per_customer = (
        filter_valid_customer_payments(payments)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("txn_count"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    moments = F.array(*(F.array(F.avg(name), F.stddev_pop(name)) for name in features))
    customers, (customer_count, moments) = materialize_measured(
        per_customer, F.struct(F.count("*"), moments)
    )
    scaling = [
        dict(zip(_SCALING_SCHEMA.names, (name, *values)))
        for name, values in zip(features, moments)
    ]
    points = customers.select(
        "customer_id",
        "txn_count",
        F.array(*(_standardise(**row) for row in scaling)).alias("point"),
    )

    if customer_count > 1:
        centroids, means = _refine_centroids(
            points, _initialise_centroids(points, k, seed)
        )
    else:
        centroids = means = np.zeros((1, len(features)))

    tables = {
        "scaling": from_records(spark, scaling, _SCALING_SCHEMA),
        "centres": from_records(
            spark,
            [
                dict(zip(_CENTROIDS_SCHEMA.names, row))
                for row in enumerate(means[:customer_count])
            ],
            _CENTROIDS_SCHEMA,
        ),
    }
    for_each(
        lambda name: overwrite_parquet(
            tables[name].coalesce(1), f"{output_dir}/{name}"
        ),
        tables,
    )
    distance = F.sqrt(F.get(_squared_distances(means), "segment"))
    return (
        points.withColumn("segment", _nearest_centroid(centroids))
        .withColumn("distance", distance)
        .drop("point")
    )


def _standardise(feature: str, mean: float | None, deviation: float | None) -> Column:
    return (
        (F.col(feature) - mean) / deviation
        if (deviation or 0) > _MIN_STDDEV
        else F.lit(0.0)
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    exprs = (
        " + ".join(f"pow(point[{i}] - {x!r}D, 2)" for i, x in enumerate(centroid))
        for centroid in centroids.tolist()
    )
    return F.array(*map(F.expr, exprs))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialise_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Return the centroids of the lowest-cost k-means restart on the customer microclusters."""
    microcluster_model = KMeans(
        k=k * _MICROCLUSTERS_PER_SEGMENT, maxIter=2, seed=seed
    ).fit(points.select(array_to_vector("point").alias("features")))
    means = np.array(microcluster_model.clusterCenters())
    sizes = np.array(microcluster_model.summary.clusterSizes[: len(means)])
    means, sizes, rng = means[sizes > 0], sizes[sizes > 0], np.random.default_rng(seed)

    def run_weighted_kmeans() -> tuple[float, np.ndarray]:
        centroids = rng.permutation(means)[:k]
        cost = np.inf
        while True:
            distances = ((means[:, None] - centroids) ** 2).sum(axis=2)
            if sizes @ distances.min(axis=1) >= cost:
                return cost, centroids
            cost, nearest = sizes @ distances.min(axis=1), distances.argmin(axis=1)
            centroids = np.array(
                [
                    np.average(means, axis=0, weights=sizes * (nearest == i))
                    for i in set(nearest)
                ]
            )

    return min(
        (run_weighted_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda result: result[0],
    )[1]


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm over all customers until the fraction reassigned is within tolerance.

    Returns the centroids used to assign segments, and the means of those segments.
    """
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else F.col("segment") != _nearest_centroid(prev_centroids)
        )
        mean = F.array(
            *(F.avg(F.get("point", index)) for index in range(centroids.shape[1]))
        )
        segments = sorted(
            points.withColumn("segment", _nearest_centroid(centroids))
            .groupBy("segment")
            .agg(
                F.count("*").alias("customers"),
                F.count_if(is_reassigned).alias("moved"),
                mean.alias("mean"),
            )
            .collect()
        )
        if sum(row.moved for row in segments) <= _CONVERGENCE_TOLERANCE * sum(
            row.customers for row in segments
        ):
            break
        prev_centroids, centroids = centroids[
            [row.segment for row in segments]
        ], np.array([row.mean for row in segments])
    return prev_centroids, centroids
