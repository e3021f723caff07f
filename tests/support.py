"""Helpers for comparing results and computing expected results with DuckDB."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewake import cross_check


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_cross_check_query(
    data_dir: str, query_name: str, select_sql: str = "SELECT * FROM stated"
) -> pa.Table:
    """Run ``select_sql`` against the named cross-check query, exposed as the ``stated`` CTE."""
    return run_duckdb_query(
        data_dir, f"WITH stated AS ({cross_check.statement(query_name)}) {select_sql}"
    )


def _normalize_value(column: str, value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    # Ignore JSON formatting and key order when comparing raw payloads.
    return sorted(json.loads(value).items()) if column == "payload" else value


def _sorted_rows(table: pa.Table) -> list[list[Any]]:
    def sort_key(row: list[Any]) -> tuple[str, list[float]]:
        float_values = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            float_values,
        )

    return sorted(
        (
            [_normalize_value(*cell) for cell in row.items()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(collect_sorted_tuples(df, key_column, value_column))
