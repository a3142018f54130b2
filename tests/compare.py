"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from farelane.plans.definitions import load_sql_definition
from farelane.sources.tables import SCHEMAS, table_path


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: Iterable,
    tolerance: float = 1e-9,
    slack: float = 1e-9,
) -> None:
    """Assert that rows are equal in any order. Floats may differ by relative ``tolerance`` or absolute ``slack``."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=slack) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(
    actual: DataFrame, name: str, data_dir: str, slack: float = 1e-9
) -> None:
    expected = run_sql(load_sql_definition(name), data_dir)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall(), slack=slack)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    return _get_connection(data_dir).cursor().sql(sql)


def fetch_sql_rows(name: str, data_dir: str) -> list[dict]:
    result = run_sql(load_sql_definition(name), data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"create table {name} as select * from read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=sort_key,
    )
