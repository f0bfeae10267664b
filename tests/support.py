"""Test helpers for comparing results with DuckDB SQL and simulating crashes before commit."""

import inspect
import math
import os
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rxledger import Tables
from rxledger.cli import PLANS
from rxledger.sources.files import Folder
from tests.dates import PLAN_DATES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_commit() -> AbstractContextManager:
    """Return a patch that crashes a job after it writes all its files but before it commits."""
    return patch.object(Folder, "create_text", side_effect=SimulatedCrash)


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_plan(
    name: str, spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Run the named plan, defaulting its date parameters to match the sample tables."""
    parameters = inspect.signature(PLANS[name]).parameters
    default_dates = {
        key: value for key, value in PLAN_DATES.items() if key in parameters
    }
    return PLANS[name](spark, folder, **default_dates | options)


def with_scan_counter(tables: Tables) -> tuple[Tables, Callable[[], float]]:
    """Return instrumented tables and a function that reports the number of sale line scans."""
    lines_df = tables.lines
    rows_read = lines_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_tables = tables.replacing(
        pharmacy_sale_item=lines_df.mapInArrow(count_rows, lines_df.schema)
    )
    return instrumented_tables, lambda: rows_read.value / lines_df.count()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def query_rows(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def query_pandas_df(folder: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).df()


def without_sales_from(tables: Tables, cutoff_date: date) -> Tables:
    """Keep only sales before `cutoff_date`, and repartition the sales and sale lines."""
    sales_df = tables.sales.where(f"sale_datetime < DATE '{cutoff_date}'").repartition(
        3
    )
    return tables.replacing(
        pharmacy_sale=sales_df, pharmacy_sale_item=tables.lines.repartition(5)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run on the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        spark_types = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        expected_dtypes = list(zip(result.columns, spark_types))
        expected_rows = result.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected_rows)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    # The offset keeps whole-cent amounts away from rounding boundaries.
    rounded_floats = [
        round(value + 1.234e-5, 4) for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats
