"""Compare a job's result with its reference SQL query, run in DuckDB."""

import math
import re
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from patronmart.crosscheck import crosscheck_sql, inline_shared_tables
from patronmart.sources.schemas import SCHEMAS

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(inline_shared_tables(sql)).fetchall()


def with_as_of_date(sql: str, as_of: date) -> str:
    """Rewrite the date literals in a mart's SQL for a different as-of date."""
    year = timedelta(days=365)
    replacements = {
        "2020-03-15": as_of,
        "2020-03-01": as_of.replace(day=1),
        "2019-03-16": as_of - year,
        "2021-03-15": as_of + year,
        "2020 AS": f"{as_of.year} AS",
        "3 AS": f"{as_of.month} AS",
    }
    return re.sub(
        "|".join(replacements), lambda match: str(replacements[match[0]]), sql
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(job: Callable, result: DataFrame, data_dir: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(crosscheck_sql(job))
        types = [str(dtype).lower() for dtype in expected.types]
        columns = [
            (name, SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        rows = expected.fetchall()
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), rows)
    return len(rows)
