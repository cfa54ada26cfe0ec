"""Convert a snapshot's widened column types back to the declared schema."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.conversions import CONVERSIONS, Conversion
from deckstrata.functions.names import quote
from deckstrata.functions.rows import join_labels, matching_labels
from deckstrata.operators.projection import require_columns


class RepairResult(NamedTuple):
    """All rows converted to the declared types, plus the original rows that failed conversion."""

    repaired: DataFrame
    rejected: DataFrame


def restore_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Convert columns widened by an export to their declared types, leaving others unchanged.

    Values that fail conversion become null.
    """
    casts = {
        name: F.expr(conversion.value_sql(name)).cast(dtype)
        for name, (dtype, conversion) in _resolve_conversions(df, schema).items()
    }
    return df.withColumns(casts) if casts else df


def find_unconvertible_rows(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the original rows where ``restore_types`` would lose a value, with ``bad_columns``."""
    return df.select("*", _bad_columns(df, schema)).filter(
        F.col("bad_columns").isNotNull()
    )


def has_widened_types(df: DataFrame, schema: Mapping[str, str]) -> bool:
    """Return whether ``restore_types`` would convert any column."""
    return bool(_resolve_conversions(df, schema))


def repair_types(df: DataFrame, schema: Mapping[str, str], key: str) -> RepairResult:
    """Conform ``df`` to the declared schema. The key column is never converted.

    Values that fail conversion become null, and ``bad_columns`` lists the affected columns.
    Declared columns that are missing from the snapshot are filled with nulls.
    """
    require_columns(df, [key])
    value_types = {
        name: dtype for name, dtype in schema.items() if name.lower() != key.lower()
    }
    restored = restore_types(df.select("*", _bad_columns(df, value_types)), value_types)
    actual = {name.lower(): dtype for name, dtype in restored.dtypes}
    for name, dtype in value_types.items():
        if actual.get(name.lower(), dtype) != dtype:
            raise TypeError(
                f"{name} is {actual[name.lower()]}, which has no conversion to {dtype}"
            )
    exprs = (
        f"{quote(name) if name.lower() in actual else f'CAST(NULL AS {dtype})'} AS {quote(name)}"
        for name, dtype in schema.items()
    )
    return RepairResult(
        restored.selectExpr(*exprs, "bad_columns"),
        find_unconvertible_rows(df, value_types),
    )


def _resolve_conversions(
    df: DataFrame, schema: Mapping[str, str]
) -> dict[str, tuple[str, Conversion]]:
    """Map each column with a convertible type mismatch to its declared type and conversion."""
    actual = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    conversions = {}
    for declared_name, dtype in schema.items():
        name, actual_dtype = actual.get(declared_name.lower(), (None, None))
        if conversion := CONVERSIONS.get((actual_dtype, dtype)):
            conversions[name] = (dtype, conversion)
    return conversions


def _bad_columns(df: DataFrame, schema: Mapping[str, str]) -> Column:
    checks = {
        name: conv.is_bad_sql(name)
        for name, (_, conv) in _resolve_conversions(df, schema).items()
    }
    return join_labels(matching_labels(checks)).alias("bad_columns")
