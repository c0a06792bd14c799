"""Compare Spark results with expected rows, or with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with naive UTC timestamps regardless of the local time zone."""
    table = _normalize_table(table)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    actual_rows = sorted(to_row_tuples(actual), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(run_sql(query, data_dir))
    assert actual_table.schema.names == expected_table.schema.names
    assert (
        actual_table.schema.types == expected_table.schema.types
    ), f"got {actual_table.schema.types}, expected {expected_table.schema.types}"
    assert_rows(actual_table, to_row_tuples(expected_table))


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.Table.from_arrays(columns, table.schema.names)


def _order(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error doesn't reorder equivalent results."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return (
        exact_values,
        [float(f"{value:.7g}") for value in float_values],
        float_values,
        repr(row),
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
