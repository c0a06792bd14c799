"""Readers for raw input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import INPUT_TABLES
from ledgerlake.sources import files

# Approximate micro-batch size when processing a backlog. Each micro-batch is checkpointed separately.
MICRO_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later.

    Files are processed oldest first. Pass ``batch_bytes=None`` if record order matters and the existing files
    were written out of order: they are then read as a single micro-batch, which the job can sort.
    """
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)
