"""Daily trends in report metrics, derived from the catalogue's edit history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.plans.edits import (
    VERSION_ORDER,
    versions_from_edits,
    versions_from_export,
)
from deckstrata.schema import CARD_KEY


def daily_nation_counts(
    cards: DataFrame, edits: DataFrame, export_date: date
) -> DataFrame:
    """Return each nation's end-of-day card count on the export date and each later day it changed.

    ``cards`` is the raw export. Edits take effect on their modification date, even if they arrive
    late. Versions are first deduplicated to one per card and day, so each window partition holds
    at most one row per day.
    """
    version = F.struct(*VERSION_ORDER, "is_deleted", "card_nation").alias("version")
    edit_day = F.greatest(F.col("modified_date").cast("date"), F.lit(export_date))
    versions = (
        versions_from_export(cards)
        .select(CARD_KEY, F.lit(export_date).alias("day"), version)
        .union(versions_from_edits(edits).select(CARD_KEY, edit_day, version))
    )
    card_window = Window.partitionBy(CARD_KEY).orderBy("day")
    deltas = (
        versions.groupBy(CARD_KEY, "day")
        .agg(F.max("version").alias("version"))
        .withColumn("standing", F.max("version").over(card_window))
        .withColumn("replaced", F.lag("standing").over(card_window))
        .selectExpr("day", "stack(2, standing, 1, replaced, -1) AS (card, weight)")
        .filter(~F.col("card.is_deleted"))
    )
    nation_window = Window.partitionBy("card_nation").orderBy("day")
    return (
        deltas.groupBy("day", "card.card_nation")
        .agg(F.sum("weight").alias("net_change"))
        .filter(F.col("net_change") != 0)
        .withColumn("card_count", F.sum("net_change").over(nation_window))
    )
