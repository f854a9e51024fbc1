"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.definitions import inline_dependencies


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    """Run ``query`` in DuckDB and return its rows. It may reference the library's SQL definitions."""
    with connect(data_dir) as connection:
        return connection.sql(inline_dependencies(query)).fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert_same_table(actual_df.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats within a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        raise AssertionError(
            _format_diff(actual.select(exact_columns), expected.select(exact_columns))
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _format_diff(actual: pa.Table, expected: pa.Table) -> str:
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        extra = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        missing = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    return f"{len(extra)} extra rows {extra[:3]}; {len(missing)} missing rows {missing[:3]}"
