"""Compute exact percentiles of 32-bit integers from a histogram.

Stats have low cardinality, so their histogram is far smaller than a quantile sketch. To handle
high cardinality too, cumulative counts are computed in two levels: across bands of 65,536 values,
then within each band. No window partition exceeds 65,536 rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.functions.names import column
from deckstrata.sources.scratch import store

BAND_BITS = 16


def quantiles(
    df: DataFrame, by: str, measures: Mapping[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``value_count`` and ``value`` for each group, ``measure_name`` and ``pct``.

    Uses the nearest-rank method: ``value`` is the smallest value with at least ``pct`` percent of
    the values at or below it. Nulls are ignored.
    """
    value_counts = (
        df.select(
            column(by), *(measure.alias(name) for name, measure in measures.items())
        )
        .unpivot(column(by), None, "measure_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(column(by), "measure_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    histogram = store(value_counts).rows.select(
        F.struct(column(by), "measure_name").alias("series"),
        F.shiftright("value", BAND_BITS).alias("band"),
        "value",
        "copies",
    )
    frequency = F.col("copies")
    series_window = Window.partitionBy("series")
    bands = (
        histogram.groupBy("series", "band")
        .agg(F.sum(frequency).alias("copies"))
        .select(
            "series",
            "band",
            (F.sum(frequency).over(series_window.orderBy("band")) - frequency).alias(
                "below_band"
            ),
            F.sum(frequency).over(series_window).alias("value_count"),
        )
    )
    band_window = Window.partitionBy("series", "band").orderBy("value")
    return (
        histogram.join(bands, ["series", "band"])
        .withColumn("rank", F.col("below_band") + F.sum(frequency).over(band_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(
            "(rank - copies) * 100 < pct * value_count AND pct * value_count <= rank * 100"
        )
        .select("series.*", "pct", "value_count", "value")
    )
