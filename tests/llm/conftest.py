from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import LONG, TEXT, columns

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "kept",
    "rows",
    "score",
    "length",
    "hash",
    "value",
    "host",
    "draw",
    "ids",
    "fingerprint",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("theirs")))


@pytest.fixture
def corpus(table) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from ``(doc_id, text[, lang])`` rows and adds ``CLASHING_COLUMNS``."""
    return lambda *rows: with_clashing_columns(
        table(columns(doc_id=LONG, text=TEXT, lang=TEXT), *rows)
    )


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def given(data_dir) -> Callable[[str], list[dict]]:
    """Return a function that reads a test table as a list of dicts."""
    return lambda name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
