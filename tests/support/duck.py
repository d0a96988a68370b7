"""Helpers for comparing Spark results with DuckDB reference queries over the same exports."""

import duckdb
import pytest

from balcao.sources.exports import SCHEMAS, export_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def query_exports(export_dir, sql):
    """Run `sql` in DuckDB and return its (column name, Spark type) pairs and result rows."""
    with duckdb.connect() as connection:
        for export in SCHEMAS:
            connection.read_parquet(export_path(str(export_dir), export)).create_view(
                export
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _non_float_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def _with_tolerance(row):
    return tuple(
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
        for value in row
    )


def assert_equals_sql(dtypes, rows, export_dir, sql):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order.

    Doubles are compared with a small tolerance; all other values must match exactly.
    """
    expected_dtypes, expected_rows = query_exports(export_dir, sql)
    assert dtypes == expected_dtypes
    actual_rows = sorted(map(tuple, rows), key=_non_float_sort_key)
    assert actual_rows == [
        _with_tolerance(row) for row in sorted(expected_rows, key=_non_float_sort_key)
    ]
