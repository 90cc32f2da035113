"""Helpers for comparing Spark and DuckDB query results on the same tables."""

from __future__ import annotations

import importlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.catalog import QUERIES

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``sql`` module, or None if undefined."""
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), query_name.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB's, with a float tolerance of 1e-9."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        ]
        assert result_df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    actual = list(zip(*(column.to_pylist() for column in result_df.toArrow().columns)))
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
