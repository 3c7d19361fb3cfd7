"""Helpers for comparing Spark results with each other and with the reference SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stallwise import definitions

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_reference_rows(
    name: str, data_dir: str, select: str = "*", clauses: str = ""
) -> list[tuple]:
    """Fetch the rows of a SQL definition, with an optional projection and trailing clauses."""
    return (
        connect(data_dir)
        .sql(f"SELECT {select} FROM ({definitions.sql(name)}) {clauses}")
        .fetchall()
    )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the query run in DuckDB."""
    expected = connect(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the named SQL definition run on ``data_dir``."""
    assert_matches_sql(result, definitions.sql(name), data_dir)


def assert_rows(result: DataFrame, columns: str, expected: Iterable[Sequence]) -> None:
    """Assert that the result's comma-separated ``columns`` match the expected rows, ignoring row order."""
    assert_same_rows(result.selectExpr(*columns.split(", ")).collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, comparing floats within a tolerance and all other values exactly."""
    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    float_indices = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def exact_columns_first(row: tuple) -> list:
        return [
            (row[index] is None, row[index])
            for index in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    for got, wanted in zip(
        sorted(actual, key=exact_columns_first),
        sorted(expected, key=exact_columns_first),
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-6 if got == 0 else 1e-9
        )
    return got == wanted
