"""Base classes for streaming jobs: checkpointing, disk-backed state and idempotent sinks."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.runtime import (
    default_settings,
    is_local,
    shuffle_partitions,
    temporary_settings,
)
from ledgerlake.sources import files
from ledgerlake.sources.loads import AppendTable, KeyedTable

# Deduplication state outgrows the heap, so use RocksDB. Changelog checkpointing uploads only the state changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1
_BATCHES_PER_BUNDLE = 32
# A query copies the session config on startup, so query starts must be serialized across threads.
_START_LOCK = threading.Lock()


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables in ``folder`` and resumes from them on restart.

    By default, the job processes all available data and stops. Set ``every`` to a trigger interval, such as
    ``"10 seconds"``, to keep it running.
    """

    spark: SparkSession
    folder: str
    every: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def start(self, source: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on a streaming DataFrame."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def run(self, source: DataFrame) -> Self:
        """Start the job and await termination. If any query fails, stop the others."""
        queries = active_queries = self.start(source)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self

    def _launch(
        self, writer: DataStreamWriter, name: str, table: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/progress/{name}"
        )
        with (
            _START_LOCK,
            default_settings(self.spark, _STATE_SETTINGS),
            temporary_settings(self.spark, self._local_limits()),
        ):
            return writer.toTable(table) if table else writer.start()

    def _local_limits(self) -> dict[str, str]:
        """Return settings that cap local shuffle partitions at the core count, as each opens its own state stores."""
        cores = self.spark.sparkContext.defaultParallelism
        has_excess_partitions = (
            is_local(self.spark) and shuffle_partitions(self.spark) > cores
        )
        return (
            {"spark.sql.shuffle.partitions": str(cores)}
            if has_excess_partitions
            else {}
        )

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append to the Parquet table ``name``. Spark's file sink guarantees exactly-once writes."""
        return self._launch(
            df.writeStream.format("parquet").option("path", f"{self.folder}/{name}"),
            name,
        )

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        return files.read_or_empty(self.spark, f"{self.folder}/{name}", schema)

    def _batch_table(self, name: str, schema: StructType) -> AppendTable:
        """Return an append-only table that receives one load per micro-batch."""
        return AppendTable(
            self.spark, f"{self.folder}/{name}", schema, merge_after=_BATCHES_PER_BUNDLE
        )

    def _each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a load name that is stable across replays.

        Each batch is staged first, overwriting the previous one. It can then be read repeatedly without
        recomputing the stateful operators, and the optimizer has size statistics for planning joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(self._staged(batch_df, name), _load_name(batch_id))

        return self._launch(df.writeStream.foreachBatch(process_batch), name)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to staging, overwriting the previous micro-batch, and read it back."""
        staging_path = f"{self.folder}/staging/{name}"
        df.write.parquet(staging_path, "overwrite")
        return self.spark.read.schema(df.schema).parquet(staging_path)


class AggregateJob(StreamJob):
    """Materializes a streaming aggregation by upserting the rows changed in each micro-batch."""

    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def aggregate(self, source: DataFrame) -> DataFrame:
        """Build the aggregation over a streaming or batch source."""

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", self.schema, self.keys)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if not self.table.upsert(updates_df, _load_name(batch_id)):
                # A replayed batch must still be evaluated so that the state store is updated.
                updates_df.write.save(format="noop", mode="append")

        return [
            self._launch(
                self.aggregate(source)
                .writeStream.outputMode("update")
                .foreachBatch(upsert_batch),
                "table",
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read()


def _load_name(batch_id: int) -> str:
    return f"batch {batch_id}"
