"""Helpers for comparing query results, ignoring row order."""

from collections import Counter
from collections.abc import Callable, Iterable
from importlib import import_module

import duckdb
from pyspark.sql import DataFrame

from codeledger.sources.inputs import SCHEMAS


def statement_of(query: Callable) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it is not defined."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same_rows(df.collect(), expected)


def assert_same_rows(
    actual_rows: Iterable[tuple], expected_rows: Iterable[tuple]
) -> None:
    actual = Counter(map(tuple, actual_rows))
    expected = Counter(map(tuple, expected_rows))
    assert {"extra": actual - expected, "missing": expected - actual} == {
        "extra": {},
        "missing": {},
    }
