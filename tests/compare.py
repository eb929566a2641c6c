"""Compare Spark results with DuckDB results or expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicate counts, within a floating-point tolerance."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert _values_match(got, want), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert expected_table.num_rows, "the tables do not exercise this statement"
    assert actual_table.column_names == expected_table.column_names
    for got, want in zip(actual_table.schema, expected_table.schema):
        assert got.type == want.type or pa.types.is_nested(
            want.type
        ), f"{got} is not {want}"
    assert_rows_equal(collect_rows(actual_table), collect_rows(expected_table))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, want) -> bool:
    if isinstance(got, tuple) and isinstance(want, tuple):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
