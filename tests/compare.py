"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, dtype in _column_types(actual):
        if pa.types.is_floating(dtype):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort rows by the non-float columns, then by the rounded float columns."""
    columns = {
        name: (
            table[name].cast(pa.timestamp("us"))
            if pa.types.is_timestamp(dtype)
            else table[name]
        )
        for name, dtype in _column_types(table)
    }
    float_keys = {
        name: pc.round(column, 7)
        for name, column in columns.items()
        if pa.types.is_floating(column.type)
    }
    sort_keys = {
        name: column for name, column in columns.items() if name not in float_keys
    } | float_keys
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
