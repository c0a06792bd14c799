"""Manage the tables of a catalog database and run SQL against them."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.runtime import scratch_root, unique_name, new_scratch_path
from ledgerlake.schemas import EVENTS
from ledgerlake.sources import files
from ledgerlake.sources.lake import Lake, declared_schema
from ledgerlake.sources.landing import LandingZone

DEFAULT_TIME_LIMIT_SECONDS = 90
LANDING_TABLE = "stream_payments"
_CANCEL_INTERVAL_SECONDS = 0.1
# The current database is session-wide state, so statements are resolved one at a time.
_CURRENT_DATABASE_LOCK = threading.Lock()


@dataclass(frozen=True)
class StatementResult:
    """The result of a SQL statement: ``ok`` with rows, or ``failed`` with a reason."""

    status: str
    rows: DataFrame | None = None
    reason: str | None = None

    def rows_or_raise(self) -> DataFrame:
        if self.rows is None:
            raise RuntimeError(f"The statement failed: {self.reason}")
        return self.rows


class Catalog:
    """A database in the session's catalog, created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name.")
        self.spark = spark
        self.database = database
        location_clause = (
            f" LOCATION {_quote_sql_string(files.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Catalog:
        """Create a new database in the shared scratch space."""
        return cls(
            spark, unique_name("ledgerlake"), new_scratch_path(spark, "database")
        )

    def full_name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream of its existing rows and any appended later."""
        return self.spark.readStream.table(self.full_name(table))

    def details(self, table: str) -> dict[str, str]:
        """Return a table's catalog metadata, such as its ``Provider`` and ``Location``."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def replace(
        self, table: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Create or overwrite a managed table, and return a DataFrame that reads from it."""
        rows.write.saveAsTable(
            self.full_name(table), format=file_format, mode="overwrite"
        )
        return self.table(table)

    def append(self, table: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to a managed table, creating it if it does not exist."""
        rows.write.saveAsTable(self.full_name(table), format=file_format, mode="append")

    def register_lake_table(self, lake: Lake, layer: str, name: str) -> str:
        """Register a lake folder as the external table ``<layer>_<name>``, and return that name."""
        return self._register(
            f"{layer}_{name}",
            lake.location(layer, name),
            "parquet",
            declared_schema(layer, name),
        )

    def register_landing_zone(self, zone: LandingZone) -> str:
        """Register all hourly folders as one external table, with no partition metadata to maintain."""
        return self._register(
            LANDING_TABLE, zone.path, "json", EVENTS, recursiveFileLookup="true"
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Plan a statement, resolving table names against this database. ``:name`` marks a named parameter."""
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(statement, dict(parameters or {}))
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def run(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        time_limit_seconds: float = DEFAULT_TIME_LIMIT_SECONDS,
        max_rows: int | None = None,
    ) -> StatementResult:
        """Run a statement to completion, or cancel it on timeout. The result is checkpointed to shared storage."""
        scratch_root(self.spark)
        with _time_limit(self.spark, time_limit_seconds) as timed_out:
            try:
                rows = self.sql(statement, parameters)
                return StatementResult(
                    "ok",
                    (rows if max_rows is None else rows.limit(max_rows)).checkpoint(),
                )
            except (PySparkException, Py4JJavaError) as error:
                timeout_message = (
                    f"The time limit of {time_limit_seconds:g} seconds ran out."
                )
                return StatementResult(
                    "failed",
                    reason=timeout_message if timed_out.is_set() else _reason(error),
                )

    def _register(
        self,
        table: str,
        location: str,
        file_format: str,
        schema: StructType,
        **options: str,
    ) -> str:
        # The catalog would resolve a relative path against the database location.
        name = self.full_name(table)
        location = files.qualify_path(self.spark, location)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name, location, file_format, schema, **options
            )
        elif (
            files.qualify_path(self.spark, self.details(table)["Location"]) == location
        ):
            self.spark.catalog.refreshTable(name)
        else:
            raise ValueError(f"The table {name} exists already, and not at {location}.")
        return table


@contextmanager
def _time_limit(spark: SparkSession, seconds: float) -> Iterator[threading.Event]:
    """Cancel the block's Spark jobs after ``seconds``. Yield an event that is set on timeout."""
    sc = spark.sparkContext
    tag = unique_name("statement")
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: a statement runs as several jobs, and a single cancellation could fall between two.
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield timed_out
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _reason(error: PySparkException | Py4JJavaError) -> str:
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().splitlines()[0]
