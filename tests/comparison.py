"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from passagework.sources.datasets import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str):
    """Run ``query`` over views of the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` matches the query's columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            assert _values_equal(
                actual_row[name], value
            ), f"{name} differs:\n{actual_row!r:.900}\n{expected_row!r:.900}"


def _normalize_type(arrow_type) -> str:
    element_type = getattr(arrow_type, "value_type", None)
    return f"list<{element_type}>" if element_type else str(arrow_type)


def _sorted_rows(table) -> list[dict]:
    def sort_key(row):
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [
            f"{value:.6f}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float) and math.isfinite(left):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right or repr(left) == repr(right)
