"""Helpers for comparing Spark results with each other and with reference SQL results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.plans.catalog import get_all_queries
from tickerloom.plans.statements import statement
from tickerloom.schemas import INPUT_SCHEMAS

QUERIES = get_all_queries()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the reference SQL for the named query."""
    return run_sql(statement(query_name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, dtype in _column_types(actual):
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(dtype):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        elif actual_col != expected_col:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {next((a, b) for a, b in pairs if a != b)}")


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns_floats_last = sorted(
        _column_types(table), key=lambda column: pa.types.is_floating(column[1])
    )
    return table.sort_by([(name, "ascending") for name, _ in columns_floats_last])
