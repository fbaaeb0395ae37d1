"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.sources.tables import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_nulls_last(collect_rows(df))


def sort_nulls_last(rows: list[tuple]) -> list[tuple]:
    """Return the rows sorted in ascending order with nulls last."""
    return sorted(
        rows, key=lambda row: [(1, 0) if value is None else (0, value) for value in row]
    )


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result. If `ordered`, also check row order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types, strict=True)
        ]
        expected = relation.fetchall()
    assert df.dtypes == dtypes

    actual = collect_rows(df)
    if not ordered:
        actual = sort_nulls_last(actual)
        expected = sort_nulls_last(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
