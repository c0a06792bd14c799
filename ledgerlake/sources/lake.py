"""Parquet tables addressed by layer and name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerlake.runtime import new_scratch_path
from ledgerlake.schemas import LAKE_TABLES, cast_to_schema, columns, conform
from ledgerlake.sources import files


def declared_schema(layer: str, name: str) -> StructType:
    if (layer, name) not in LAKE_TABLES:
        raise ValueError(f"The lake declares no table {layer}/{name}.")
    return LAKE_TABLES[layer, name]


@dataclass(frozen=True)
class Lake:
    """The working data lake under ``root``. A table keeps its existing data until an overwrite commits."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def location(self, layer: str, name: str) -> str:
        """Return the directory containing a table's data files."""
        return f"{self.root}/{layer}/{name}/contents=current"

    def read(self, layer: str, name: str, only: Sequence[str] = ()) -> DataFrame:
        """Read a table, selecting the columns in ``only`` if given. A table that was never written is empty."""
        df = files.read_or_empty(
            self.spark, self.location(layer, name), declared_schema(layer, name)
        )
        return df.select(*only) if only else df

    def replace(
        self, layer: str, name: str, df: DataFrame, **extra_columns: DataType
    ) -> DataFrame:
        """Overwrite a table with the declared columns of ``df`` plus ``extra_columns``, and return the stored table."""
        schema = columns(declared_schema(layer, name), **extra_columns)
        self._write(df, schema, f"{self.root}/{layer}/{name}")
        return files.read_or_empty(self.spark, self.location(layer, name), schema)

    def _write(self, df: DataFrame, schema: StructType, table_dir: str) -> None:
        # A static overwrite clears the directory before writing. A dynamic overwrite of the table's single
        # partition stages the new files and swaps them in only when the job commits.
        observation = Observation()
        df = cast_to_schema(df, schema)
        observed_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
            "contents", F.lit("current")
        )
        observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            table_dir, "overwrite", "contents"
        )
        if not observation.get["rows"]:
            # A dynamic overwrite with no rows leaves the old partition in place, so clear it explicitly.
            df.limit(0).write.parquet(f"{table_dir}/contents=current", "overwrite")


class PublishedLake(Lake):
    """An export for other engines, with conformed rows in unpartitioned ``<root>/<layer>/<name>`` directories."""

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _write(self, df: DataFrame, schema: StructType, table_dir: str) -> None:
        conform(df, schema).write.parquet(table_dir, "overwrite")
