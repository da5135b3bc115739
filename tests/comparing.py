"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from doorstep.sources.schemas import SCHEMAS

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed at `location`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(location, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(location: str, sql: str) -> list[tuple]:
    with connect_duckdb(location) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sort_rows(tuple(map(normalize, row)) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""
    return sorted(
        rows,
        key=lambda row: [
            () if v is None or isinstance(v, float) else (v,) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected) -> None:
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, location: str, sql: str) -> int:
    """Assert that `df` matches the SQL result's column names, types and rows, and return the row count."""
    with connect_duckdb(location) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, DUCKDB_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
        rows = collect_sorted_rows(df)
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
