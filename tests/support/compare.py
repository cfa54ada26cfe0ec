"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Sequence]

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def to_multiset(rows: Rows) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    diff = {
        "surplus": list(actual_counts - expected_counts)[:3],
        "missing": list(expected_counts - actual_counts)[:3],
    }
    assert diff == {"surplus": [], "missing": []}


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[0] for row in df.select(column).collect())


def run_duckdb_query(
    sql: str, folder: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a folder's Parquet tables in DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over a folder's tables."""
    expected_dtypes, expected_rows = run_duckdb_query(sql, folder)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected_rows)
