"""Helpers for order-insensitive comparison of results, with each other or with DuckDB SQL output."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripmill.sources.tables import INPUT_SCHEMAS, input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_rows_equal(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_equal, row, expected_row))
        )
        assert is_equal, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    result = actual.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        result.schema.names == expected.schema.names
    ), f"{result.schema.names} != {expected.schema.names}"
    assert (
        result.schema.types == expected.schema.types
    ), f"{result.schema.types} != {expected.schema.types}"
    assert_rows_equal(result, expected)


def count_scanned_files(df: DataFrame) -> int:
    """Return the number of files Spark reads after pruning. The query must be a single scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, including unreferenced files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
