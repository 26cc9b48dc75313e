"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from reelmark.functions.times import EPOCH
from reelmark.queries.inputs import INPUT_SCHEMAS

at = datetime.fromisoformat


def to_epoch_seconds(timestamp: str) -> int:
    """Convert an ISO timestamp to Unix epoch seconds."""
    return int((at(timestamp) - EPOCH).total_seconds())


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls first, optionally selecting ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in selected.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first and NaNs last, ignoring floating-point rounding differences."""

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match within floating-point tolerance. ``actual`` must be sorted."""
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame's columns, types and rows match DuckDB's on the same tables."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }


def get_physical_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Return the formatted physical plan."""
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def broken(
    table_class: type, method_name: str, path_part: str = "", times: float = math.inf
) -> Iterator[None]:
    """Patch a method to fail its first ``times`` calls on tables with ``path_part`` in the path."""
    original_method = getattr(table_class, method_name)
    call_counter = count()

    def inject_failure(table, *args, **kwargs):
        if path_part in table.path and next(call_counter) < times:
            raise OSError("storage is down")
        return original_method(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_class, method_name, inject_failure)
        yield


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
