"""Select, add and cast columns, and union tables. None of these operations causes a shuffle."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class DuplicateColumnsError(ValueError):
    """Raised when a result would contain duplicate column names."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"column names would repeat: {', '.join(columns)}")
        self.columns = tuple(columns)


def find_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that are missing from ``df`` (case-insensitive)."""
    existing = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() not in existing]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing from ``df``."""
    if missing := find_missing_columns(df, names):
        raise MissingColumnsError(missing)


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``DuplicateColumnsError`` listing any duplicate names (case-insensitive)."""
    lowercased = [name.lower() for name in names]
    if duplicates := sorted(
        {name for name in lowercased if lowercased.count(name) > 1}
    ):
        raise DuplicateColumnsError(duplicates)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns, using the order and casing of ``names``."""
    require_columns(df, names)
    return df.selectExpr(*(f"{quote(name)} AS {quote(name)}" for name in names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, logging a warning for any that do not exist."""
    if missing := find_missing_columns(df, names):
        log.warning("nothing to drop for %s", ", ".join(missing))
    dropped = {name.lower() for name in names}
    return df.selectExpr(
        *(quote(name) for name in df.columns if name.lower() not in dropped)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, preserving column order."""
    require_columns(df, types)
    casts = {name: column(name).cast(dtype) for name, dtype in types.items()}
    return df.withColumns(casts) if casts else df


def with_null_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append a boolean ``<name>_is_null`` for each listed column."""
    require_columns(df, names)
    flags = [f"{name}_is_null" for name in names]
    require_distinct_names([*df.columns, *flags])
    return df.selectExpr(
        "*",
        *(
            f"{quote(name)} IS NULL AS {quote(flag)}"
            for name, flag in zip(names, flags)
        ),
    )


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same schema, prepending each one's mapping key as ``label_col``."""
    result, *others = (
        df.select(F.lit(key).alias(label_col), "*") for key, df in tables.items()
    )
    for df in others:
        result = result.unionByName(df)
    return result
