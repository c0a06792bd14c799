"""File utilities built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.runtime import for_each, from_records, new_scratch_path
from ledgerlake.schemas import TEXT, columns

VISIBLE_PREFIX = "visible-"
# Spark and Hadoop internal files: commit markers, staging directories, checksums and incomplete uploads.
_BOOKKEEPING = re.compile(
    r"_(SUCCESS|temporary|spark_metadata|metadata|common_metadata|(started|committed)_\d+)"
    r"|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
)
_COPIES = columns(source=TEXT, target=TEXT)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of zero-byte files in a directory that match a glob pattern."""
    file_system, glob_path = _resolve_path(spark, f"{folder}/{pattern}")
    statuses = file_system.globStatus(glob_path) or []
    return [
        status.getPath().getName()
        for status in statuses
        if status.getLen() == 0 and status.isFile()
    ]


def stage_hidden_entries(
    spark: SparkSession, folder: str, suffix: str = ""
) -> str | None:
    """Copy hidden entries to a staging directory and return its path, or None if there is nothing to copy.

    Spark readers skip names starting with a dot or an underscore, even when given the full path, so each copy is
    prefixed with ``VISIBLE_PREFIX``. Only names ending in ``suffix`` are copied; Spark's internal files are excluded.

    The driver lists the files and executors copy them. Files that Arrow can't access, such as those on a store
    configured only for Hadoop, are copied on the driver instead, with a warning.
    """
    file_system, pattern = _resolve_path(spark, f"{folder}/[._]*")
    entries = {
        status.getPath().getName(): status
        for status in file_system.globStatus(pattern) or []
    }
    hidden = [
        status
        for name, status in entries.items()
        if name.endswith(suffix) and not _BOOKKEEPING.fullmatch(name)
    ]
    source_uris = dict(_walk_files(file_system, hidden, VISIBLE_PREFIX))
    if not source_uris:
        return None
    staging_dir = new_scratch_path(spark, "hidden_files")
    staging_fs, staging_path = _resolve_path(spark, staging_dir)
    staging_uri = _to_uri(staging_fs.makeQualified(staging_path))
    manifest = [
        {"source": source, "target": f"{staging_uri}/{quote(name)}"}
        for name, source in source_uris.items()
    ]

    def copy_on_driver(pair: tuple[str, str]) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs
        source, target = (hadoop.Path(spark._jvm.java.net.URI(uri)) for uri in pair)
        hadoop.FileUtil.copy(
            file_system, source, staging_fs, target, False, file_system.getConf()
        )

    num_partitions = min(len(manifest), spark.sparkContext.defaultParallelism)
    if failed := _copy_in_tasks(
        from_records(spark, manifest, _COPIES).repartition(num_partitions)
    ):
        logging.getLogger(__name__).warning(
            "Tasks can't copy %d files of %s, so Hadoop does.", len(failed), folder
        )
        for_each(copy_on_driver, failed)
    return staging_dir


def _walk_files(file_system, statuses, prefix: str) -> Iterator[tuple[str, str]]:
    """Walk ``statuses`` recursively, yielding each file's relative path (with ``prefix`` prepended) and URI."""
    for status in statuses:
        path = status.getPath()
        if status.isDirectory():
            yield from _walk_files(
                file_system, file_system.listStatus(path), f"{prefix}{path.getName()}/"
            )
        else:
            yield prefix + path.getName(), _to_uri(path)


def _to_uri(path) -> str:
    uri = path.toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def _copy_in_tasks(manifest: DataFrame) -> list[tuple[str, str]]:
    """Copy each ``source`` to its ``target`` on the executors and return the pairs that failed."""

    # Nested so that it is serialized by value and executors don't need the package installed.
    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, pair in enumerate(batch.to_pylist()):
                try:
                    target_fs, target = arrow_fs.FileSystem.from_uri(pair["target"])
                    target_fs.create_dir(target.rpartition("/")[0])
                    arrow_fs.copy_files(
                        pair["source"], target, destination_filesystem=target_fs
                    )
                except (OSError, ValueError, ImportError, pa.ArrowException):
                    yield batch.slice(row_index, 1)

    return manifest.mapInArrow(copy_partition, manifest.schema).collect()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def decode_file_name(encoded: Column) -> Column:
    """Decode a URL-encoded file name from ``_metadata``, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema, or return an empty DataFrame if it is missing. Fail on corrupt data."""
    if not exists(spark, path):
        return from_records(spark, [], schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", ignoreCorruptFiles=False)
    )
    return reader.load(path).select(schema.names)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
