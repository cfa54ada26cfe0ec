"""Approximate heavy hitters of a column, from a single scan that shuffles only sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_MERGE_TASKS = 64


def sketch_merge_key() -> Column:
    """Return a grouping key that parallelises sketch merging to avoid a single-task bottleneck."""
    return F.spark_partition_id() % NUM_MERGE_TASKS


def frequent_values(df: DataFrame, value: Column, min_support: float) -> DataFrame:
    """Return ``value``, ``estimated_rows`` and ``table_rows`` for each heavy hitter.

    Includes every value whose fraction of the rows is at least ``min_support``, and none below half
    of that. Estimation error is at most ``min_support / 4`` of the row count; ``table_rows`` is
    exact. The result has at most ``2 / min_support`` rows. ``sketches`` is the number of merged
    sketches: one per non-empty task, up to ``NUM_MERGE_TASKS``.
    """
    # A frequent-items sketch tracking k values has an error of at most 2.625 / k of its input. It
    # may omit a value whose count is within twice that bound, so size k for twice the error.
    sketch_size = ceil(2 * 2.625 / (min_support / 4))
    partial_counts_df = (
        df.select(value.alias("value"), sketch_merge_key().alias("task"))
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k(value, {sketch_size}, {sketch_size})").alias(
                "counted"
            ),
            F.count("*").alias("table_rows"),
        )
    )
    # This combines at most NUM_MERGE_TASKS lists of `sketch_size` entries, for any table size.
    entries_df = partial_counts_df.agg(
        F.flatten(F.collect_list("counted")).alias("counted"),
        F.sum("table_rows").alias("table_rows"),
        F.count("*").alias("sketches"),
    ).select(F.inline("counted"), "table_rows", "sketches")
    return (
        entries_df.groupBy(F.col("item").alias("value"), "table_rows", "sketches")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("table_rows") * (0.75 * min_support))
    )
