"""Helpers for building small inputs and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from watchgrain.sources import schemas

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def tables_folder(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9) if type(v) is float else v for v in expected_row
            )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB over ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(df, expected.fetchall())


def make_viewing_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a viewing DataFrame from (contract, app_name, total_duration, ISO date) tuples."""
    return spark.createDataFrame(
        [(*row[:3], date.fromisoformat(row[3])) for row in rows],
        "contract string, app_name string, total_duration bigint, log_date date",
    )


def make_search_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a search log from (user_id, keyword, ISO timestamp) tuples, with the event date as ``log_date``."""
    parsed_rows = [
        (user_id, keyword, datetime.fromisoformat(ts)) for user_id, keyword, ts in rows
    ]
    return spark.createDataFrame(
        [
            (event_id, ts.date(), ts, user_id, keyword, "box")
            for event_id, (user_id, keyword, ts) in enumerate(parsed_rows)
        ],
        schemas.SEARCH_LOG,
    )


def make_keyword_df(spark: SparkSession, keywords: Iterable[str | None]) -> DataFrame:
    """Build a search log for a single user with one row per keyword."""
    return make_search_df(spark, [("1", keyword, "2022-06-01") for keyword in keywords])


def make_dictionary_df(
    spark: SparkSession, genres_by_keyword: dict[str, str | None]
) -> DataFrame:
    return spark.createDataFrame(
        list(genres_by_keyword.items()), schemas.GENRE_DICTIONARY
    )


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the scan's output row count. Requires a collected DataFrame with one scan and no shuffles."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if type(value) is not float]
    return non_float_reprs, [value for value in row if type(value) is float]
