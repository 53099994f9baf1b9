"""Helpers for comparing query results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from orderwake.plans.sql import load_equivalent_sql, build_standalone_sql
from orderwake.schemas import ENTITIES

STATEMENTS = load_equivalent_sql()
TABLES = (
    *(entity.table for entity in ENTITIES),
    "staging_orders_raw",
    "change_log",
    "lake_lines",
)


def run_statement(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the shared relations and expressions."""
    return run_statement(data_dir, build_standalone_sql(sql))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [str(key) for key in non_float_keys], [
        value for value in row if isinstance(value, float)
    ]


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _rows_match(a, b)]
    assert (
        not mismatches
    ), f"{len(actual)} and {len(expected)} rows; first difference: {mismatches[0]}"
    assert len(actual) == len(expected)


def parametrize_queries(
    query_names: Iterable[str], dataset_names: Iterable[str]
) -> pytest.MarkDecorator:
    """Parametrize a test's `result` fixture over every combination of query and dataset."""
    return pytest.mark.parametrize(
        "name, shop", list(product(query_names, dataset_names))
    )


@dataclass(frozen=True)
class QueryResult:
    """The collected output of the query `name` on the tables in `data_dir`."""

    name: str
    data_dir: str
    columns: list[str]
    rows: list[Row]

    def sql(self, query: str) -> list[tuple]:
        return query_rows(self.data_dir, query)

    def assert_matches_its_sql(self) -> None:
        expected_columns, expected_rows = run_statement(
            self.data_dir, STATEMENTS[self.name]
        )
        assert self.columns == expected_columns
        assert_same_rows(self.rows, expected_rows)
