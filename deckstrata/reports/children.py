"""Reports that join cards to their child tables.

Child rows are pre-aggregated per card to avoid join skew: even a card with a third of all child
rows contributes only a few rows to the join with the catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckstrata.operators.enrich import filter_by_flag
from deckstrata.schema import CARD_KEY


def spawn_profile(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Aggregate spawned children by parent nation and child type, ignoring ``is_spawnable``."""
    stat_columns = ("spawn_attack", "spawn_hit_point")
    parent_totals = spawnables.groupBy(CARD_KEY, "spawn_card_type").agg(
        F.count("*").alias("spawn_rows"),
        *(F.expr(f"sum(double({stat})) AS {stat}_sum") for stat in stat_columns),
        *(F.expr(f"count({stat}) AS {stat}_count") for stat in stat_columns),
    )
    return (
        parent_totals.join(cards, CARD_KEY)
        .groupBy("card_nation", "spawn_card_type")
        .agg(
            F.sum("spawn_rows").alias("spawn_rows"),
            F.count("*").alias("parent_count"),
            *(
                F.expr(f"try_divide(sum({stat}_sum), sum({stat}_count)) AS avg_{stat}")
                for stat in stat_columns
            ),
        )
    )


def busiest_spawners(
    cards: DataFrame, spawnables: DataFrame, places: int = 10
) -> DataFrame:
    """Return each nation's top spawnable cards by child row count, breaking ties by lowest ID.

    Spark limits each input partition to ``places`` rows per nation before the window shuffle.
    """
    spawn_counts = spawnables.groupBy(CARD_KEY).agg(
        F.count("*").alias("spawn_rows"),
        F.count_distinct("child_card_id").alias("child_cards"),
    )
    rank_window = Window.partitionBy("card_nation").orderBy(
        F.desc("spawn_rows"), CARD_KEY
    )
    return (
        filter_by_flag(cards, "is_spawnable")
        .join(spawn_counts, CARD_KEY)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "card_nation", "place", CARD_KEY, "card_name", "spawn_rows", "child_cards"
        )
    )


def exile_lending(cards: DataFrame, exile: DataFrame) -> DataFrame:
    """Count exile cards by owning nation and the nation that also uses them."""
    exile_counts = exile.groupBy(CARD_KEY, "also_used_by").agg(
        F.count("*").alias("exile_rows")
    )
    return (
        exile_counts.join(cards, CARD_KEY)
        .groupBy("card_nation", "also_used_by")
        .agg(
            F.sum("exile_rows").alias("exile_rows"),
            F.count("*").alias("card_count"),
            F.count_if("is_permanent_pool").alias("permanent_count"),
        )
    )
