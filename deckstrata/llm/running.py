"""Distributed running totals over tables or groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.sources.scratch import store


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the running total of ``value`` per group, including the current row.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    into evenly sized blocks, each block is summed independently, and only the block totals are
    combined. The blocks are materialized because Spark would sample different range boundaries if
    it recomputed them.
    """
    partitioned = df.repartitionByRange(*group, *order_by)
    block_key = F.struct(*group, F.spark_partition_id().alias("number"))
    blocks = store(partitioned.withColumn("_block", block_key)).rows

    offset_window = (
        Window.partitionBy(*(F.col("_block")[key] for key in group))
        .orderBy("_block.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy("_block")
        .agg(F.sum(value).alias("total"))
        .select(
            "_block", F.zeroifnull(F.sum("total").over(offset_window)).alias("_offset")
        )
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(offsets.hint("shuffle_hash"), "_block")
        .withColumn(name, F.col("_offset") + F.sum(value).over(block_window))
        .drop("_block", "_offset")
    )
