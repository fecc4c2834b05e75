"""Test helpers for comparing tables regardless of row order."""

import math
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from specimill.queries.sql import load_equivalent_sql
from specimill.sources.tables import SCHEMAS


def parametrize_queries(*queries, also: Iterable[str] = ()):
    """Run a test on each query's ``outcome`` for the edge-case dataset and those in ``also``."""
    return pytest.mark.checks(queries=queries, also=also)


def only_on(tables: str, *queries):
    """Run a test on each query's ``outcome`` for a single dataset."""
    cases = [(query, tables) for query in queries]
    return pytest.mark.parametrize(
        ("query", "tables"), cases, ids=[q.__name__ for q in queries]
    )


def read_table_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(" \t\r\n")


def run_reference_sql(data_dir: str | Path, name: str) -> list[dict]:
    """Run the DuckDB reference SQL for a query or step against ``data_dir`` and return the rows."""
    connection = duckdb.connect()
    connection.sql("SET threads = 2")
    connection.sql("SET enable_progress_bar = false")
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = connection.sql(load_equivalent_sql(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, including duplicates, with a tolerance for floats."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert all(map(_same, got.values(), wanted.values())), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_leading_columns(actual: list[dict], expected: list[tuple]) -> None:
    """Like ``assert_same_rows``, but compare only the leading columns that ``expected`` covers."""
    columns = list(actual[0])[: len(expected[0])]
    assert_same_rows(
        [{column: row[column] for column in columns} for row in actual],
        [dict(zip(columns, row, strict=True)) for row in expected],
    )


def _order(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
