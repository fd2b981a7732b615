"""Helpers for comparing query results with their SQL reference implementations."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storecast.sources.raw_tables import TABLE_COLUMNS

ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-10


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Execute ``sql`` and return the result as an Arrow table."""
    return connection.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"the length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            *values,
            RELATIVE_TOLERANCE,
            ABSOLUTE_TOLERANCE,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order.

    The non-double, non-list columns are used as sort keys and must uniquely identify each row.
    """
    actual_types, expected_types = (
        {f.name: _type_name(f.type) for f in table.schema}
        for table in (actual, expected)
    )
    assert actual_types == expected_types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name, data_type in actual_types.items()
        if data_type != "double" and "list" not in data_type
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual_types:
        _assert_same_values(name, actual[name], expected[name])
