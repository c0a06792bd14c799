from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerlake.runtime import build_session, from_records, temporary_settings
from ledgerlake.search.ranking import BROADCAST_TERMS_SETTING
from tests.odd_tables import make_edge_case_tables, write_tables

LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "4",
    BROADCAST_TERMS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a large, fractional-hour UTC offset to expose any dependence on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-data code paths on small tables: hot-key handling, many Arrow batches and no auto-broadcast."""
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples or dicts. Omitted values default to null."""

    def create_df(schema: StructType, *rows: tuple | dict) -> DataFrame:
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return from_records(spark, records, schema)

    return create_df
