"""Helpers for comparing Spark results with DuckDB results or Python rows, ignoring row order."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.jobs import sql
from tillhouse.schemas import TABLE_SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
            for k, v in row.items()
        }
        for row in table.to_pylist()
    ]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    left, right = (
        Counter(tuple(row.values()) for row in rows) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (left - right, right - left)
    )
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return [str(value) for value in row if not isinstance(value, float)], doubles


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


class DuckDBOracle:
    """DuckDB test oracle over a data directory. ``overrides`` replaces or adds tables."""

    def __init__(self, data_dir: str, overrides: Mapping[str, pa.Table] | None = None):
        self._connection = duckdb.connect()
        for name in {*TABLE_SCHEMAS, *(overrides or {})}:
            table = (overrides or {}).get(name)
            source = (
                pq.read_table(f"{data_dir}/{name}.parquet") if table is None else table
            )
            self._connection.register(name, source)

    def query(self, statement: str) -> list[dict]:
        relation = self._connection.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]

    def stated(self, name: str) -> list[dict]:
        """Run the library's SQL statement with the given name and return its rows."""
        return self.query(sql.build_statement(name))
