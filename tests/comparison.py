"""Helpers for running DuckDB reference queries on input tables and comparing results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.sources.schemas import INPUT_TABLES


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in `input_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(input_dir, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so that rounding cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance: 1e-9)."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{actual.schema}\n\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.cast(expected_col.type).equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{name} differs in {np.count_nonzero(~matches)} rows, first in\n"
                f"{actual.take(first_mismatch).to_pylist()}\nexpected\n{expected.take(first_mismatch).to_pylist()}"
            )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_tuples(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, optionally sorted by the given columns."""
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]
