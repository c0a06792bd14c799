"""Deterministic pseudorandom column expressions.

``rand(seed)`` depends on partitioning, so its output can change when a task is retried.
These values are derived by hashing a seed, a label and the row's key columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def row_hash(col_names: Sequence[str], salt: str = "") -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(
        F.lit(salt), *col_names, *(F.isnull(col_name) for col_name in col_names)
    )


@dataclass(frozen=True)
class DeterministicRandom:
    """Per-row random value generator keyed on the ``identity`` columns. Different labels give independent values."""

    seed: int
    identity: Sequence[str]

    def bits(self, label: str) -> Column:
        return row_hash(self.identity, f"{self.seed}:{label}")

    def uniform(self, label: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            F.shiftrightunsigned(self.bits(label), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def lognormal(self, label: str, mu: float, sigma: float) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.ln(self.uniform(f"{label}:radius")))
        angle = math.tau * self.uniform(f"{label}:angle")
        return F.exp(mu + sigma * radius * F.cos(angle))

    def choice(self, label: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(label) * sum(weights.values())
        *values, last_value = weights
        cases = [
            F.when(sample < bound, value)
            for value, bound in zip(values, accumulate(weights.values()))
        ]
        return F.coalesce(*cases, F.lit(last_value))
