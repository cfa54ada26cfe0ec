"""Schema drift and null drift detection between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import quote
from deckstrata.operators.profiling import column_profile
from deckstrata.operators.projection import require_columns
from deckstrata.sources.records import records_to_df


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each column in either snapshot as 'added', 'removed', 'retyped' or 'same'."""

    def build_profile(df: DataFrame, side: str) -> DataFrame:
        return column_profile(df).selectExpr(
            "column_name",
            f"column_position AS {side}_position",
            f"data_type AS {side}_type",
            f"row_count - null_count AS {side}_filled",
        )

    drift = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .otherwise("same")
    )
    cols = [
        f"{side}_{attr}"
        for attr in ("position", "type", "filled")
        for side in ("old", "new")
    ]
    joined_df = build_profile(old, "old").join(
        build_profile(new, "new"), "column_name", "full"
    )
    return joined_df.select("column_name", *cols, drift.alias("drift"))


def null_drift(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return null counts, null rates and transitions to and from null per column of ``current``.

    ``key`` must be non-null and unique in both snapshots. Only the key and each row's null mask are
    shuffled, and identical mask pairs are aggregated before being exploded by column.
    """
    cols = current.columns
    require_columns(previous, cols)
    null_mask = f"array({', '.join(f'{quote(name)} IS NULL' for name in cols)})"
    mask_counts_df = (
        previous.selectExpr(f"{quote(key)} AS key", f"{null_mask} AS was")
        .join(
            current.selectExpr(f"{quote(key)} AS key", f"{null_mask} AS now"),
            "key",
            "full",
        )
        .groupBy("was", "now")
        .agg(F.count("*").alias("row_count"))
    )
    # Add a zero-count row so every column appears in the result even if both tables are empty.
    placeholder_df = records_to_df(
        current.sparkSession,
        [(None, None, 0)],
        "was array<boolean>, now array<boolean>, row_count bigint",
    )
    per_column = F.posexplode(F.lit([name.lower() for name in cols])).alias(
        "place", "column_name"
    )

    def count_where(condition: str) -> str:
        return f"sum(IF({condition}, row_count, 0))"

    return (
        mask_counts_df.union(placeholder_df)
        .select("*", per_column)
        .groupBy("column_name")
        .agg(
            F.expr(f"{count_where('was[place]')} AS previous_nulls"),
            F.expr(f"{count_where('now[place]')} AS current_nulls"),
            F.expr(f"{count_where('was IS NOT NULL')} AS previous_rows"),
            F.expr(f"{count_where('now IS NOT NULL')} AS current_rows"),
            F.expr(f"{count_where('now[place] AND NOT was[place]')} AS became_null"),
            F.expr(f"{count_where('was[place] AND NOT now[place]')} AS became_filled"),
        )
        .select(
            "column_name",
            "previous_nulls",
            "current_nulls",
            F.try_divide("previous_nulls", "previous_rows").alias("previous_share"),
            F.try_divide("current_nulls", "current_rows").alias("current_share"),
            "became_null",
            "became_filled",
        )
    )
