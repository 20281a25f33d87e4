"""Helpers for comparing query results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from farehouse import plain_sql
from farehouse.models.registry import INPUTS


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(source_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(source_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query from `plain_sql` in DuckDB."""
    return run_sql(source_dir, plain_sql.build_query(query_name))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = _to_arrow(result.select(list(columns)) if columns else result)
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a rounding tolerance, so the other columns must identify each row.
    """
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    assert rows(actual, *exact_columns) == rows(expected, *exact_columns)
    for name in double_columns:
        actual_values = [row[-1] for row in rows(actual, *exact_columns, name)]
        expected_values = [row[-1] for row in rows(expected, *exact_columns, name)]
        assert_allclose(
            np.array(actual_values, float),
            np.array(expected_values, float),
            rtol=1e-9,
            atol=1e-12,
        )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result
