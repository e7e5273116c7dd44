"""Helpers that run SQL statements and compare results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error

from ratebook import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view of each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_statement(name: str, data_dir: str, columns: Sequence[str]) -> list[tuple]:
    """The rows of a job's SQL statement, which must have exactly the given columns."""
    with connect(data_dir) as connection:
        result = connection.sql(sql.statement(name))
        assert result.columns == list(columns)
        return result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact = [value for value in row if not isinstance(value, float | None)]
    return [value is None for value in row], exact


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """The same rows, equally often and in any order; only doubles may differ, by rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def values(result: DataFrame, *columns: str) -> list:
    """The sorted values of one column, or the sorted tuples of several."""
    rows = sorted(map(tuple, result.select(*columns).collect()), key=_sort_key)
    return rows if len(columns) > 1 else [value for (value,) in rows]


def with_task_failure(rows: DataFrame) -> DataFrame:
    """The rows, but the tasks that compute them fail."""
    return rows.filter(raise_error(lit("made to fail")).isNull())


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    assert_same_rows(result.collect(), run_statement(name, data_dir, result.columns))


def assert_columns(
    result: DataFrame, columns: str, expected: Iterable[Sequence]
) -> None:
    """The result has just these rows in the columns, which are named with blanks between them."""
    assert_same_rows(result.select(*columns.split()).collect(), expected)
