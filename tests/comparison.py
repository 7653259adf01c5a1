"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.awkward_tables import SAMPLE_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> list[dict]:
    """Run ``sql`` against the tables in ``data_dir`` and return the rows."""
    return _execute(data_dir, sql)[1]


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that columns and rows match the SQL result, ignoring row order; return the row count."""
    columns, expected = _execute(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(collect_dicts(result), expected)
    return len(expected)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as nested dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared approximately."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _execute(data_dir: str | Path, sql: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        for table in SAMPLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{parquet_path}')"
            )
        result = connection.sql(sql)
        columns = list(result.columns)
        return columns, [
            dict(zip(columns, row, strict=True)) for row in result.fetchall()
        ]


def _sort_key(value) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return f"[{','.join(map(_sort_key, value))}]"
    return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_values_match, found.values(), wanted.values())
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
