"""Skew-aware joins for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That doesn't
apply when one side is an aggregate on the join key, or inside a stateful stream, so this module detects and
handles hot keys explicitly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.draws import row_hash
from ledgerlake.runtime import materialize_measured, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.ledgerlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 5_000
# Salt buckets (lanes) are hash-partitioned, so an even distribution needs several per partition.
_LANES_PER_PARTITION = 4
_MIN_DOMINANT_ROWS = 200


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of the ``keys`` columns, and the number of salt buckets (``lanes``) per key.

    At most ``MAX_HOT_KEYS`` are tracked, so an untracked key has less than 1 / ``MAX_HOT_KEYS`` of the rows.
    The set of tracked keys affects only performance, never results.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    lanes: int = 1

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        *keys: str,
        at_most: float = math.inf,
        min_rows: int | None = None,
    ) -> HotKeys:
        """Detect hot keys in ``rows``. Only the key columns are read, and only partial counts are shuffled.

        ``at_most`` is a known upper bound on rows per key. No job is run if it doesn't exceed the hot key threshold.
        """
        return cls._busiest(
            rows.groupBy(row_hash(keys).alias("hash")).count(), keys, at_most, min_rows
        )

    @classmethod
    def dominant(cls, rows: DataFrame, *keys: str) -> HotKeys:
        """Like ``find``, for wide rows: a key is also hot if it would fill half of an average shuffle partition."""
        spark = rows.sparkSession
        counts, total = materialize_measured(
            rows.groupBy(row_hash(keys).alias("hash")).count(), F.sum("count")
        )
        half_partition = max(
            (total or 0) // (2 * shuffle_partitions(spark)), _MIN_DOMINANT_ROWS
        )
        return cls._busiest(
            counts, keys, total or 0, min(half_partition, hot_key_threshold(spark))
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, count: str, *keys: str, at_most: float = math.inf
    ) -> HotKeys:
        """Like ``find``, for a pre-aggregated table with one row per key and its row count in the ``count`` column."""
        return cls._busiest(
            counts.select(row_hash(keys).alias("hash"), F.col(count).alias("count")),
            keys,
            at_most,
        )

    @classmethod
    def _busiest(
        cls,
        counts: DataFrame,
        keys: tuple[str, ...],
        at_most: float,
        min_rows: int | None = None,
    ) -> HotKeys:
        spark = counts.sparkSession
        min_rows = min_rows or hot_key_threshold(spark)
        if at_most <= min_rows:
            return cls(keys)
        top_keys = (
            counts.filter(F.col("count") > min_rows)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        if not top_keys:
            return cls(keys)
        num_salts = min(
            math.ceil(top_keys[0]["count"] / min_rows),
            _LANES_PER_PARTITION * shuffle_partitions(spark),
        )
        return cls(keys, tuple(row["hash"] for row in top_keys), num_salts)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def lists_all(self) -> bool:
        """Whether all hot keys are known to be tracked."""
        return len(self.hashes) < MAX_HOT_KEYS

    def named(self, *keys: str) -> HotKeys:
        """Return a copy with the same hot key values and different key column names."""
        return replace(self, keys=keys)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return row_hash(self.keys).isin(*self.hashes) if self else F.lit(False)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and the rest."""
        is_hot = self.matches()
        return rows.filter(is_hot), rows.filter(~is_hot)

    def lookup(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a lookup ``table`` that has at most one row per key.

        Hot key rows avoid the shuffle: the matching part of ``table``, at most ``MAX_HOT_KEYS`` rows, is broadcast.
        This reads both inputs twice, so materialize expensive ones first. For a table of wide rows use ``salted_join``.
        """
        join_keys = list(self.keys)
        if not self:
            return rows.join(table, join_keys, how)
        hot_rows, other_rows = self.split(rows)
        hot_lookup = F.broadcast(table.filter(self.matches()))
        return other_rows.join(table, join_keys, how).unionByName(
            hot_rows.join(hot_lookup, join_keys, how)
        )

    def salted_join(
        self, left: DataFrame, right: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join that splits each hot key into salt buckets.

        Rows of ``left`` are salted with a hash of their ``spread_by`` column, and the key's rows in ``right``
        are replicated to every bucket.
        """
        if not self:
            return left.join(right, list(self.keys), how)
        num_salts = F.when(self.matches(), self.lanes).otherwise(1)
        left = left.withColumn("_lane", F.pmod(F.hash(spread_by), num_salts))
        right = right.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return left.join(right, [*self.keys, "_lane"], how).drop("_lane")
