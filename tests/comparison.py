"""Helpers for comparing DataFrames with each other and with DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            location = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(location)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def _normalize_type(column_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(column_type):
        return pa.timestamp("us")
    if pa.types.is_list(column_type):
        return pa.list_(column_type.value_type)
    return column_type


def collect_rows(source: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        return list(
            zip(
                *(
                    column.cast(_normalize_type(column.type)).to_pylist()
                    for column in source.columns
                )
            )
        )
    return [tuple(row) for row in source]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that have a key."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (True, 0.0) if math.isnan(x) else (False, x)
        for x in row
        if isinstance(x, float)
    ]
    return non_floats, [value is None for value in row], floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Null, NaN and zero all differ."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, allow_empty: bool = True
) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert (
        allow_empty or expected.num_rows > 0
    ), "the tables give this query nothing to find"
    assert_same_rows(actual, expected)


def assert_approx_quantile(estimate, values: Iterable, probability: float) -> None:
    """Assert that the estimate is one of the values and has a relative rank error of at most 0.001."""
    sorted_values = sorted(values)
    min_rank = math.floor((probability - 0.001) * len(sorted_values))
    max_rank = math.ceil((probability + 0.001) * len(sorted_values))
    assert (
        estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]
    ), f"{estimate} is not near quantile {probability}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
