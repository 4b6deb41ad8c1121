"""Helpers for comparing a job's output with the result of its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB, with a view for each input table in `data_dir`."""
    # Use one thread: DuckDB's parallel sort can fail with an internal error on a busy machine.
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _flatten_and_sort(table: pa.Table) -> pa.Table:
    """Flatten structs and sort rows, by non-float columns first so rounding errors cannot change the order."""
    table = table.flatten()
    exact_cols, float_cols = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(column.type):
            exact_cols[name] = pa.array(
                [repr(values) for values in column.to_pylist()], pa.string()
            )
        elif pa.types.is_floating(column.type):
            float_cols[name] = column
        else:
            exact_cols[name] = column
    keys = pa.table(
        exact_cols | {name: pc.round(column, 7) for name, column in float_cols.items()}
    )
    return pa.table(exact_cols | float_cols).take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual, expected = _flatten_and_sort(actual), _flatten_and_sort(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = (table[name].to_numpy() for table in (actual, expected))
        matches = pc.equal(actual[name].is_null(), expected[name].is_null()).to_numpy()
        if pa.types.is_floating(actual[name].type):
            matches = matches & np.isclose(
                left, right, rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            matches = (
                matches
                & pc.equal(actual[name], expected[name]).fill_null(True).to_numpy()
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            rows = [
                table.slice(first_mismatch, 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}, first {rows[0]} against {rows[1]}"
            )
