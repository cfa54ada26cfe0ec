"""Column profiling with counts and sketches. Each table is scanned once, regardless of width."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote, text_literal
from deckstrata.operators.frequent import sketch_merge_key
from deckstrata.operators.projection import select_columns, union_with_label
from deckstrata.sources.records import records_to_df

# 2^14 registers give a standard error of 0.8%. Values are hashed first because the HyperLogLog
# sketch supports only some types and ignores empty strings.
_DISTINCT_SKETCH = "hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), 14)"


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column. NaN does not count as null."""
    return df.selectExpr(
        *(f"count(*) - count({quote(name)}) AS {quote(name)}" for name in df.columns)
    )


def column_profile(df: DataFrame, by: Sequence[str] = (), **measures: str) -> DataFrame:
    """Return each column's position, data type, row count and null count per ``by`` group.

    Each entry in ``measures`` is a SQL aggregate over ``{value}`` that adds an output column.
    """
    group_names = {name.lower() for name in by}
    structs = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        if name.lower() in group_names:
            continue
        fields = {
            "column_name": text_literal(name.lower()),
            "column_position": position,
            "data_type": text_literal(dtype),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quote(name)})",
            **{alias: sql.format(value=quote(name)) for alias, sql in measures.items()},
        }
        structs.append(
            f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in fields.items())})"
        )
    keys = [column(name) for name in by]
    profiled = df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(structs)})").alias("_columns")
    )
    return profiled.select(*keys, F.inline("_columns"))


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    sketches = column_profile(
        df.withColumn("_task", sketch_merge_key()),
        by=["_task"],
        sketch=_DISTINCT_SKETCH,
    )
    # Add a zero-count row per column so that every column appears even if the table is empty.
    zero_counts = records_to_df(
        df.sparkSession,
        [(name.lower(), 0, 0) for name in df.columns],
        "column_name string, row_count bigint, null_count bigint",
    )
    return (
        sketches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``column_count`` and ``null_cells`` for each ``table_name``."""

    def summarise(df: DataFrame) -> DataFrame:
        non_null_sql = " + ".join(f"count({quote(name)})" for name in df.columns)
        return df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"count(*) * {len(df.columns)} - ({non_null_sql}) AS null_cells",
        )

    return union_with_label(
        {name: summarise(df) for name, df in tables.items()}, "table_name"
    )


def refresh_summary(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and post-refresh ``null_cells`` for each table."""
    old_df = table_summary(before).selectExpr("table_name", "row_count AS rows_before")
    new_df = table_summary(after).selectExpr(
        "table_name", "row_count AS rows_after", "null_cells"
    )
    return old_df.join(new_df, "table_name")


def nulls_by_flag(df: DataFrame, flag: str, columns: Sequence[str]) -> DataFrame:
    """Count violations of the rule that ``columns`` are non-null exactly when ``flag`` is true."""
    nulls = F.col("null_count")
    total = F.col("row_count")
    unexpected = F.when(column(flag), nulls).when(~column(flag), total - nulls)
    return column_profile(select_columns(df, [flag, *columns]), by=[flag]).select(
        "column_name",
        column(flag),
        total,
        nulls,
        (nulls / total).alias("null_share"),
        unexpected.alias("unexpected_count"),
    )
