"""Logistic regression on distinct examples weighted by their counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS = 20
# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_NEWTON_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise the mean log loss plus ``penalty`` times the squared weights, excluding the intercept.

    Each example has a ``label`` and is weighted by ``count``. Features are not standardised.
    """

    examples: DataFrame
    features: Sequence[str]
    penalty: float

    def solve(self, tolerance: float = 1e-4) -> list[float]:
        """Return the intercept and weights, fitted accurately enough for scoring."""
        solver = LogisticRegression(
            weightCol="count",
            regParam=2 * self.penalty,
            standardization=False,
            tol=tolerance,
        )
        model = solver.fit(
            self.examples.withColumn(
                "features", array_to_vector(F.array(*self.features))
            )
        )
        return [model.intercept, *model.coefficients.toArray().tolist()]

    def solve_exactly(self) -> list[float]:
        """Solve to about ten decimal places. MLlib's solver stalls near six, so refine with Newton's method."""
        weights = np.array(self.solve(tolerance=1e-9))
        for _ in range(_MAX_NEWTON_STEPS):
            step = self._newton_step(weights)
            weights -= step
            if np.abs(step).max() < _NEWTON_TOLERANCE:
                return weights.tolist()
        raise RuntimeError("The logistic regression did not converge.")

    def _newton_step(self, weights: np.ndarray) -> np.ndarray:
        """Return the Newton step, computing each feature's gradient entry and Hessian row in one aggregation."""
        feature_cols = [F.lit(1.0), *map(F.col, self.features)]
        log_odds = sum(
            value * weight for value, weight in zip(feature_cols, weights.tolist())
        )
        x_i, predicted = F.col("own"), F.col("predicted")
        terms = [
            x_i * (predicted - F.col("label")),
            *(x_i * x_j * predicted * (1 - predicted) for x_j in feature_cols),
        ]
        per_feature = (
            self.examples.withColumn("predicted", 1 / (1 + F.exp(-log_odds)))
            .select("*", F.posexplode(F.array(*feature_cols)).alias("position", "own"))
            .groupBy("position")
            .agg(*(F.sum(F.col("count") * term) / F.sum("count") for term in terms))
        )
        derivatives = np.array(sorted(per_feature.collect()))
        ridge = np.diag([0.0] + [2 * self.penalty] * len(self.features))
        return np.linalg.solve(
            derivatives[:, 2:] + ridge, derivatives[:, 1] + ridge @ weights
        )
