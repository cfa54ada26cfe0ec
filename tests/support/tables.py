"""Helpers for building small tables of synthetic test data."""

import os
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def get_sample_folder(scale: str = "sf0.001") -> str:
    """Return the sample data folder for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_records(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table's records without using Spark."""
    return pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet").to_pylist()


def make_df(schema_ddl: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def make_raw_df(table: str, *records: Mapping) -> DataFrame:
    """Create a DataFrame with a source table's schema. Missing fields default to null."""
    schema = from_arrow_schema(_get_arrow_schema(table), prefer_timestamp_ntz=True)
    return SparkSession.active().createDataFrame(
        _to_arrow_table(table, records), schema
    )


def write_file(path: Path, table: str, records: Iterable[Mapping]) -> None:
    """Write records to a single Parquet file using a source table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, records), path)


def write_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one ``<table>.parquet`` per table and return the folder path."""
    for table, records in tables.items():
        write_file(folder / f"{table}.parquet", table, records)
    return str(folder)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Add a partition whose task always fails, to simulate a partially completed write."""
    error_expr = F.raise_error(F.concat(F.lit("made-up failure "), "id")).cast(
        "boolean"
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).where(error_expr).select()
    return df.unionByName(failing_df, allowMissingColumns=True)


def _to_arrow_table(table: str, records: Iterable[Mapping]) -> pa.Table:
    schema, records = _get_arrow_schema(table), list(records)
    assert {column for record in records for column in record} <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    sample_schema = pq.ParquetDataset(f"{get_sample_folder()}/{table}.parquet").schema
    return pa.schema((field.name, field.type) for field in sample_schema)


def get_column_types(table: str) -> dict[str, str]:
    """Return the Arrow type of each column in a source table."""
    return {field.name: str(field.type) for field in _get_arrow_schema(table)}
