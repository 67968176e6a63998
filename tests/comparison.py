"""Helpers for comparing a DataFrame with a DuckDB query result and inspecting its query plan."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SORT_CONNECTION = duckdb.connect(config={"threads": 1})


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floating-point columns last, so that rounding cannot change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    connection = _SORT_CONNECTION.cursor()
    connection.register("result", table)
    order_by = ", ".join(f'"{field.name}"' for field in fields)
    return pa.table(connection.sql(f"FROM result ORDER BY {order_by}"))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the query's schema and rows, ignoring row order and floating-point rounding."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(pa.table(connect_duckdb(data_dir).sql(sql)))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"First difference in {name}: {actual_row} != {expected_row}"
            )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
