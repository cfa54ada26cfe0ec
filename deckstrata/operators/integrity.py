"""Data quality checks for referential integrity, duplicates and spelling variants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, text_literal
from deckstrata.functions.rows import row_digest
from deckstrata.operators.projection import union_with_label
from deckstrata.operators.skew import join_many_to_one, with_group_totals
from deckstrata.sources.scratch import store


def check_relationships(
    parent_keys: DataFrame, child_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of referential integrity counts per relationship to a parent key.

    Each DataFrame must contain only its key column. All sides are counted in a single aggregation
    instead of being joined, so the parent is read once and partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    sides = dict(
        enumerate(keys.toDF("key") for keys in (parent_keys, *child_keys.values()))
    )
    key_counts = (
        union_with_label(sides, "side")
        .groupBy("key")
        .agg(*(F.expr(f"count_if(side = {side}) AS rows_{side}") for side in sides))
    )

    def sum_if_sql(count_col: str, condition: str) -> str:
        return f"coalesce(sum({count_col}) FILTER (WHERE {condition}), 0)"

    checks = [
        f"""struct(
            {text_literal(name)} AS relationship,
            count_if(key IS NOT NULL AND rows_0 > 1) AS repeated_parent_keys,
            {sum_if_sql("rows_0", "key IS NULL")} AS null_parent_keys,
            {sum_if_sql(f"rows_{side}", "key IS NULL")} AS null_child_keys,
            {sum_if_sql(f"rows_{side}", "key IS NOT NULL AND rows_0 = 0")} AS orphan_children,
            {sum_if_sql("rows_0", f"key IS NOT NULL AND rows_{side} = 0")} AS childless_parents)"""
        for side, name in enumerate(child_keys, start=1)
    ]
    return (
        key_counts.selectExpr(f"array({', '.join(checks)}) AS checks")
        .select(F.inline("checks"))
        .withColumn(
            "is_one_side", F.expr("repeated_parent_keys = 0 AND null_parent_keys = 0")
        )
    )


def find_duplicates(
    df: DataFrame, key: str, compare_cols: Sequence[str], shown: Sequence[str] = ()
) -> DataFrame:
    """Return rows that are duplicates on ``compare_cols`` but have different unique keys.

    Each row includes ``first_key`` (the smallest key in its duplicate group) and ``group_size``.
    """
    hashed = df.select(
        column(key), *map(column, shown), row_digest(compare_cols).alias("_digest")
    )
    aggs = [F.min(column(key)).alias("first_key"), F.count("*").alias("group_size")]
    grouped = with_group_totals(hashed, ["_digest"], aggs)
    return grouped.filter(F.col("group_size") > 1).drop("_digest")


def count_duplicates(df: DataFrame, by: str, subset: Sequence[str]) -> DataFrame:
    """Count total rows, distinct rows and rows distinct on ``subset`` for each value of ``by``.

    ``most_copies`` is the size of the largest group of duplicates on the ``subset`` columns.
    """
    others = [name for name in df.columns if name.lower() not in map(str.lower, subset)]
    return (
        df.groupBy(
            column(by),
            row_digest(subset).alias("_kept"),
            row_digest(others).alias("_rest"),
        )
        .agg(F.count("*").alias("_rows"))
        .groupBy(column(by), "_kept")
        .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_variants"))
        .groupBy(column(by))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_variants").alias("distinct_rows"),
            F.count("*").alias("distinct_kept_rows"),
            F.max("_rows").alias("most_copies"),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values in string columns that differ only in case or leading and trailing spaces.

    ``main_spelling`` is the most frequent variant, with ties broken by ascending code point order.
    """
    spellings = (
        df.unpivot([], [column(name) for name in columns], "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain_form", F.trim(F.lower("spelling")))
    )
    aggs = [
        F.count("*").alias("spellings"),
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "main_spelling"
        ),
    ]
    return (
        with_group_totals(spellings, ["column_name", "plain_form"], aggs)
        .filter(F.col("spellings") > 1)
        .select("column_name", "spelling", "plain_form", "row_count", "main_spelling")
    )


def normalise_spellings(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replace each spelling variant in ``columns`` with its most frequent spelling.

    Corrections are computed separately and joined back once on ``key``, which must be unique.
    """
    label = F.struct("column_name", "spelling").alias("label")
    variants = find_spelling_variants(df, columns).filter("spelling != main_spelling")
    cells = df.unpivot(
        column(key), [column(name) for name in columns], "column_name", "spelling"
    )
    corrected = join_many_to_one(
        cells.select(column(key), label),
        variants.select(label, "main_spelling"),
        "label",
    )
    # The collected list is bounded: each row has at most one correction per column.
    map_expr = F.map_from_entries(
        F.collect_list(F.struct("label.column_name", "main_spelling"))
    )
    corrections = store(
        corrected.groupBy(column(key)).agg(map_expr.alias("_main"))
    ).rows
    return (
        df.join(corrections, key, "left")
        .withColumns(
            {name: F.coalesce(F.col("_main")[name], column(name)) for name in columns}
        )
        .select(*map(column, df.columns))
    )
