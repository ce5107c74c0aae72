"""Compare DataFrames with each other and with DuckDB results, ignoring row order."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Iterable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripwatch.session import run_in_parallel


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so this optimisation could produce incorrect results.
    connection.sql("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def get_query_sql_params(modules: Iterable[ModuleType]) -> list:
    """Return pytest parameters pairing each query with its module's ``<NAME>_SQL`` constant."""
    return [
        pytest.param(query, sql, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if (sql := getattr(module, f"{name.upper()}_SQL", None))
    ]


def assert_query_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Iterable[str],
) -> None:
    def compare_results(data_dir: str) -> None:
        try:
            assert_tables_equal(
                query(spark, data_dir).toArrow(), run_sql(sql, data_dir)
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_in_parallel(spark, compare_results, data_dirs)


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicate counts."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(_table_to_tuples(actual), _table_to_tuples(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match within floating-point tolerance, treating NaNs as equal."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given SQL expressions or all columns."""
    return sorted(
        _table_to_tuples((df.selectExpr(*columns) if columns else df).toArrow()),
        key=_sort_key,
    )


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if not (isinstance(found, float) and isinstance(wanted, int | float)):
        return False
    both_nan = math.isnan(found) and math.isnan(wanted)
    return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors are unlikely to affect row order."""
    exact_keys = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_keys, [
        (1, 0) if math.isnan(value) else (0, value) for value in float_values
    ]
