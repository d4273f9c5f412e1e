"""Helpers for building small tables, simulating job failures and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tieout.operators.hot_keys import SLICE_ROWS_SETTING
from tieout.sources.store import Step
from tieout.sources.tables import small_table

table = small_table

# Simulate large inputs: lower the hot-key threshold and disable auto-broadcast and partition coalescing.
LARGE_SCALE_CONF = {
    SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(last_table: str | None = None):
    """Abort jobs after they write `last_table` (any table if None), but before they commit it."""
    original_write = Step.write

    def write_and_stop(step, name, rows):
        result = original_write(step, name, rows)
        if last_table in (None, name):
            raise Stopped
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Step, "write", write_and_stop)
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return list(
        zip(
            *[
                map(normalize_timestamp, column.to_pylist())
                for column in arrow_table.columns
            ]
        )
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows and their counts match, ignoring order and comparing floats with a tolerance."""
    actual_counts, expected_counts = (
        Counter(collect_rows(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows)
        for rows in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, lacking: {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def run_sql(folder: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: Path, query: str) -> None:
    """Assert that the column names, column types and rows match the SQL query result."""
    actual = df.toArrow()
    expected = run_sql(folder, query)

    def get_schema(arrow_table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).split("[")[0]) for field in arrow_table.schema
        ]

    assert get_schema(actual) == get_schema(expected)
    assert_rows_equal(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
