"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def create_duckdb_connection(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for table_path in Path(source_dir).glob("*.parquet"):
        file_glob = (
            table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        )
        connection.read_parquet(str(file_glob)).create_view(table_path.stem)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_columns])


def _get_type_family(data_type: pa.DataType) -> str:
    """Return the type name without integer width or decimal precision, which may vary by engine."""
    if pa.types.is_integer(data_type):
        return "integer"
    return (
        f"decimal to {data_type.scale}"
        if pa.types.is_decimal(data_type)
        else str(data_type)
    )


def _get_row_count_and_schema(table: pa.Table) -> tuple:
    return table.num_rows, [
        (field.name, _get_type_family(field.type)) for field in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match: floats to nine digits, all other values exactly."""
    assert _get_row_count_and_schema(actual) == _get_row_count_and_schema(
        expected
    ), f"got {_get_row_count_and_schema(actual)}, expected {_get_row_count_and_schema(expected)}"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(
        expected.cast(schema)
    )
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {np.count_nonzero(~matches)} of {len(matches)} rows:\n"
                f"  got      {actual.slice(first_mismatch, 1).to_pylist()}\n"
                f"  expected {expected.slice(first_mismatch, 1).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that ``df`` matches the result of ``sql`` in DuckDB on the tables in ``source_dir``."""
    with create_duckdb_connection(source_dir) as connection:
        assert_same_rows(df.toArrow(), pa.table(connection.sql(sql)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
