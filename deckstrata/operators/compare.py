"""Table diffs using null-safe equality and exact string comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote, quote_all
from deckstrata.functions.rows import join_labels, matching_labels, row_digest
from deckstrata.operators.projection import require_columns, union_with_label
from deckstrata.sources.records import records_to_df


def pair_by_key(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on a key that is non-null and unique in each.

    The result contains the key, the structs ``old`` and ``new`` with each side's non-key columns
    (null where that side lacks the key), and ``change``: 'added', 'removed', 'changed', or null if
    all ``compare_cols`` are equal.
    """

    def nest(df: DataFrame, side: str) -> DataFrame:
        require_columns(df, [key, *compare_cols])
        value_cols = [name for name in df.columns if name.lower() != key.lower()]
        return df.selectExpr(quote(key), f"struct({quote_all(value_cols)}) AS {side}")

    all_equal = " AND ".join(
        f"old.{quote(name)} <=> new.{quote(name)}" for name in compare_cols
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.expr(all_equal or "true"), "changed")
    )
    return (
        nest(old, "old")
        .join(nest(new, "new"), key, "full")
        .withColumn("change", change_type)
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the added, removed and changed keys, with the names of the changed columns."""
    cols = [quote(name) for name in (key, *compare_cols)]
    joined_df = pair_by_key(
        old.selectExpr(*cols), new.selectExpr(*cols), key, compare_cols
    )
    changed_cols = matching_labels(
        {name: f"NOT old.{quote(name)} <=> new.{quote(name)}" for name in compare_cols}
    )
    return joined_df.filter(F.col("change").isNotNull()).select(
        column(key),
        F.col("change").alias("change_kind"),
        F.when(F.col("change") == "changed", join_labels(changed_cols)).alias(
            "changed_columns"
        ),
    )


def changes_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys, including null, whose rows differ between two tables with the same columns.

    ``rows_removed`` and ``rows_added`` count the multiset differences, and ``rows_after`` counts
    the key's rows in ``new``. Shuffling row hashes instead of full rows also mitigates key skew.
    """
    hashed_dfs = {
        is_new: df.select(column(key), row_digest(old.columns).alias("digest"))
        for is_new, df in ((False, old), (True, new))
    }
    return (
        union_with_label(hashed_dfs, "is_new")
        .groupBy(column(key), "digest")
        .agg(
            F.expr("count_if(NOT is_new) AS before"),
            F.expr("count_if(is_new) AS after"),
        )
        .groupBy(column(key))
        .agg(
            F.expr("sum(greatest(before - after, 0)) AS rows_removed"),
            F.expr("sum(greatest(after - before, 0)) AS rows_added"),
            F.expr("sum(after) AS rows_after"),
        )
        .filter("rows_removed > 0 OR rows_added > 0")
    )


def compare_tables(table_pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count the unmatched rows on both sides of each named table pair, as in ``EXCEPT ALL``.

    Columns are matched by name; if the column names differ, all rows are unmatched. No key is
    required, and all pairs share a single aggregation over row hashes.
    """
    hashed_dfs = {}
    for name, (left, right) in table_pairs.items():
        left_cols, right_cols = (
            sorted(map(str.lower, df.columns)) for df in (left, right)
        )
        right_digest = row_digest(right_cols) if right_cols == left_cols else F.lit(b"")
        hashed_dfs[name] = (
            left.select(row_digest(left_cols), F.lit(1), F.lit(0))
            .union(right.select(right_digest, F.lit(0), F.lit(1)))
            .toDF("digest", "in_left", "in_right")
        )
    digests_df = union_with_label(hashed_dfs, "table_name")
    # Add a zero-count row per pair so it appears in the result even if both tables are empty.
    placeholder_df = records_to_df(
        digests_df.sparkSession,
        [(name, None, 0, 0) for name in table_pairs],
        "table_name string, digest binary, in_left int, in_right int",
    )
    return (
        digests_df.union(placeholder_df)
        .groupBy("table_name", "digest")
        .agg(F.sum("in_left").alias("in_left"), F.sum("in_right").alias("in_right"))
        .groupBy("table_name")
        .agg(
            F.expr("sum(in_left) AS left_rows"),
            F.expr("sum(in_right) AS right_rows"),
            F.expr("sum(greatest(in_left - in_right, 0)) AS only_left"),
            F.expr("sum(greatest(in_right - in_left, 0)) AS only_right"),
            F.expr("bool_and(in_left = in_right) AS is_equal"),
        )
    )
