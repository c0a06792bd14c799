"""Incrementally copy one catalog table to another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.catalog import Catalog
from ledgerlake.streaming.job import StreamJob


@dataclass
class TableCopy(StreamJob):
    """Appends a stream to the managed table ``target`` unchanged. The source table must be append-only."""

    catalog: Catalog
    target: str

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        writer = source.writeStream.format("parquet").queryName(
            f"copy_to_{self.catalog.database}_{self.target}"
        )
        return [
            self._launch(writer, self.target, table=self.catalog.full_name(self.target))
        ]

    def read(self) -> DataFrame:
        # Refresh the session's cached file listing to pick up files written by the stream.
        self.spark.catalog.refreshTable(self.catalog.full_name(self.target))
        return self.catalog.table(self.target)
