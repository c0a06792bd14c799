"""Parquet tables updated through atomic, idempotent, named loads.

Each load is written to its own directory and is committed only once its marker file exists. An interrupted
load therefore leaves the table unchanged, a replayed load is recognised by name and skipped, and the cost of
writing a load is independent of table size. Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.runtime import from_records
from ledgerlake.schemas import BOOLEAN, LONG, cast_to_schema, columns
from ledgerlake.sources import files

DELETED_COLUMN = "deleted"
_LOAD_NUMBER_COLUMN = "load_number"
_SNAPSHOT_PREFIX = "snapshot after "


class Load(NamedTuple):
    number: int
    name: str


class AppendTable:
    """An append-only table containing the rows of all committed loads.

    If ``merge_after`` is set, that many loads are compacted into a bundle, and that many bundles into a larger one.
    This tiered compaction keeps the number of directories in a full scan logarithmic in the number of loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        merge_after: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.merge_after = merge_after
        self._known: list[Load] = []

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        # Streams produce many loads, so refresh the cached marker listing only if a new load has been started.
        if not self._known or files.exists(self.spark, self._folder(len(self._known))):
            markers = (
                marker.split("-", 1)
                for marker in files.list_entry_names(self.spark, f"{self.path}/_loads")
            )
            self._known = [Load(int(number), unquote(name)) for number, name in markers]
        return list(self._known)

    def has(self, load_name: str) -> bool:
        return any(load.name == load_name for load in self.loads())

    def append(self, rows: DataFrame, load_name: str) -> bool:
        """Append a load unless one with the same name is already committed. Return whether it was written."""
        committed = self.loads()
        if any(load.name == load_name for load in committed):
            return False
        load_number = len(committed)
        rows = cast_to_schema(rows, self.schema)
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        # A static overwrite also clears partial output from an interrupted attempt with this load number.
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(load_number), "overwrite", self.partition_by)
        files.create_marker(
            self.spark,
            f"{self.path}/_loads/{load_number:012d}-{quote(load_name, safe='')}",
        )
        self._known = [*committed, Load(load_number, load_name)]
        self._bundle(end=load_number + 1)
        return True

    def folder_of(self, load_name: str) -> str:
        """Return the directory of a committed load."""
        return next(
            self._folder(load.number) for load in self.loads() if load.name == load_name
        )

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        if loads is None:
            return self._read_range(0, len(self.loads()))
        return self.read_numbered(loads).select(self.schema.names)

    def read_numbered(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads, including the ``load_number`` partition column."""
        schema = columns(self.schema, **{_LOAD_NUMBER_COLUMN: LONG})
        if not loads:
            return from_records(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder(load.number) for load in loads))

    def _bundle(self, end: int) -> None:
        """Compact loads into the largest bundle ending at ``end``, if any. A missing bundle only slows down reads."""
        bundle_size = 1
        while self.merge_after > 1 and end % (bundle_size * self.merge_after) == 0:
            bundle_size *= self.merge_after
        if bundle_size > 1:
            bundle_name = f"{end - bundle_size}-{end}"
            rows = self._read_range(end - bundle_size, end)
            rows.hint("rebalance").write.parquet(
                f"{self.path}/bundles/{bundle_name}", "overwrite"
            )
            files.create_marker(self.spark, f"{self.path}/_bundles/{bundle_name}")

    def _read_range(self, start: int, end: int) -> DataFrame:
        """Read the loads in ``[start, end)``, using the largest available bundles."""
        names = (
            files.list_entry_names(self.spark, f"{self.path}/_bundles")
            if 1 < self.merge_after <= end
            else []
        )
        bundle_ranges = sorted(tuple(map(int, name.split("-"))) for name in names)
        end_by_start = {lower: upper for lower, upper in bundle_ranges if upper <= end}
        committed = self.loads()
        bundle_paths = []
        uncompacted_loads = []
        while start < end:
            if start in end_by_start:
                bundle_paths.append(
                    f"{self.path}/bundles/{start}-{end_by_start[start]}"
                )
            else:
                uncompacted_loads.append(committed[start])
            start = end_by_start.get(start, start + 1)
        rows = self.read(uncompacted_loads)
        return (
            rows.unionByName(self.spark.read.schema(self.schema).parquet(*bundle_paths))
            if bundle_paths
            else rows
        )

    def _folder(self, load_number: int) -> str:
        return f"{self.path}/{_LOAD_NUMBER_COLUMN}={load_number}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each load upserts or deletes rows.

    Reads return the latest version of each key. After ``compact_after`` loads, the current rows are
    compacted into a snapshot, so a read never scans more loads than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 24,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._changes = AppendTable(
            spark, path, columns(schema, **{DELETED_COLUMN: BOOLEAN})
        )

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first, excluding snapshots."""
        return [
            load
            for load in self._changes.loads()
            if not load.name.startswith(_SNAPSHOT_PREFIX)
        ]

    def has(self, load_name: str) -> bool:
        return self._changes.has(load_name)

    def lacks(self, upstream_loads: Sequence[Load]) -> list[Load]:
        """Return the upstream loads not yet applied to this table, matched by name."""
        applied_names = {load.name for load in self.loads()}
        return [load for load in upstream_loads if load.name not in applied_names]

    def upsert(self, rows: DataFrame, load_name: str) -> bool:
        """Upsert a load with at most one row per key, unless already applied. Return whether it was written.

        A row with ``deleted`` set to true is a tombstone that deletes its key.
        """
        if load_name.startswith(_SNAPSHOT_PREFIX):
            raise ValueError(
                f"Load names that start with {_SNAPSHOT_PREFIX!r} are reserved."
            )
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, F.lit(False))
        written = self._changes.append(rows, load_name)
        if written and len(self._live_loads()) > self.compact_after:
            self._changes.append(
                self.read().withColumn(DELETED_COLUMN, F.lit(False)),
                _SNAPSHOT_PREFIX + load_name,
            )
        return written

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``key_filter`` is applied before deduplication, so only the selected keys are shuffled.
        If it keeps a version of a key, it must also keep all later versions.
        """
        active_loads = self._live_loads()
        read_loads = self._changes.read_numbered
        if len(active_loads) < 2:
            current = (
                key_filter(read_loads(active_loads))
                if key_filter
                else read_loads(active_loads)
            )
        elif key_filter:
            current = self._newest(key_filter(read_loads(active_loads)))
        else:
            # The oldest load holds most of the data. It isn't shuffled as long as the deltas can be broadcast.
            base = read_loads(active_loads[:1])
            deltas = read_loads(active_loads[1:])
            unchanged = base.join(
                deltas,
                [base[key].eqNullSafe(deltas[key]) for key in self.keys],
                "left_anti",
            )
            current = unchanged.unionByName(self._newest(deltas))
        return current.filter(~F.col(DELETED_COLUMN)).select(self.schema.names)

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load, including the ``deleted`` column."""
        return self._changes.read([load])

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_LOAD_NUMBER_COLUMN))
        )
        return versions.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _live_loads(self) -> list[Load]:
        loads = self._changes.loads()
        start = max(
            (load.number for load in loads if load.name.startswith(_SNAPSHOT_PREFIX)),
            default=0,
        )
        return loads[start:]
