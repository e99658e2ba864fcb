"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickcast.sources.tables import SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(expected.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        actual = actual.flatten()
        expected = expected.flatten()
    assert actual.type == expected.type, name
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    values = actual.to_numpy(zero_copy_only=False), expected.to_numpy(
        zero_copy_only=False
    )
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(*values, rtol=1e-8, atol=1e-10, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )
