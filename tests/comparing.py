"""Assertion helpers that compare a DataFrame with DuckDB query results or expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file or directory in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and float rounding."""
    _assert_tables_equal(
        actual_df.toArrow(), connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    )


def assert_has_rows(actual_df: DataFrame, rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly these rows, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    _assert_tables_equal(
        actual,
        pa.Table.from_pylist(
            [dict(zip(actual.column_names, row)) for row in rows], actual.schema
        ),
    )


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    min_rows = min(len(actual), len(expected))
    for name in actual.column_names:
        mismatch = np.flatnonzero(
            ~_values_match(actual[name][:min_rows], expected[name][:min_rows])
        )[:1]
        assert (
            not mismatch.size
        ), f"{name}:\n{actual.take(mismatch).to_pylist()}\n{expected.take(mismatch).to_pylist()}"
    assert len(actual) == len(expected)


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort rows by non-float columns first, so rounding can't change their order."""
    utc = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, names=table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        equal = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-11,
            equal_nan=True,
        )
    else:
        equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return equal & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
