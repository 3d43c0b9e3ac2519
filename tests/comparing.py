"""Helpers for order-independent row comparison, with a tolerance for floating-point summation order."""

from __future__ import annotations

import contextlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from lodgeline.schemas import INPUT_TABLES


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values, repr(row)


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"of {len(actual_rows)} rows got\n{actual_row}\nwhere of {len(expected_rows)} rows expected\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows and expected {len(expected_rows)}"


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's columns and rows match the DuckDB query result, and return the row count."""
    expected_columns, expected_rows = run_duckdb_query(sql, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    match = re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not match, f"{match[0]} in\n{plan}"


@contextlib.contextmanager
def written_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Capture, per session, the physical plan of every DataFrame written by any thread while the context is active."""
    plans = defaultdict(list)
    original_write = ClassicDataFrame.write

    def capture_plan(df: DataFrame):
        plans[df.sparkSession].append(get_physical_plan(df))
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(capture_plan)):
        yield plans
