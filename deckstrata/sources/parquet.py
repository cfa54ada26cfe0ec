"""Parquet write settings for snapshots, intermediate files and, by default, layer tables."""

from pyspark.sql import DataFrame, DataFrameWriter

WRITE_OPTIONS = {
    # On the card tables, zstd gives 25% smaller files than Spark's default codec at similar speed.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Row groups cannot be split across tasks. Snapshots often arrive with a few huge row groups,
    # which would otherwise carry over from layer to layer and limit downstream parallelism.
    "parquet.block.row.count.limit": "100000",
    # Dictionary encoding restarts per row group. Labels fit this limit; free text falls back early.
    "parquet.dictionary.page.size": "131072",
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for ``df`` configured with ``WRITE_OPTIONS``."""
    return df.write.format("parquet").options(**WRITE_OPTIONS)


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing many small files."""
    return df.hint("rebalance")
