"""Card counts and shares aggregated over the card catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.enrich import filter_by_flag

SLICERS = {
    "by_nation": "card_nation",
    "by_type": "card_type",
    "by_rarity": "card_rarity",
}
FLAG_COUNTS = {
    "veteran_count": "is_veteran",
    "permanent_count": "is_permanent_pool",
    "spawnable_count": "is_spawnable",
    "forecastable_count": "is_forecastable",
}


def count_cards_by_nation(cards: DataFrame) -> DataFrame:
    """Count cards per nation."""
    return cards.groupBy("card_nation").agg(F.count("*").alias("card_count"))


def largest_nation(cards: DataFrame) -> DataFrame:
    """Return the nation with the most cards and its share of the total, breaking ties by name."""
    counts = count_cards_by_nation(cards)
    return (
        counts.withColumn(
            "card_share", F.col("card_count") / _sum_subquery(counts, "card_count")
        )
        .filter(F.col("card_nation").isNotNull())
        .orderBy(F.desc("card_count"), "card_nation")
        .limit(1)
    )


def count_veterans_by_nation(cards: DataFrame) -> DataFrame:
    """Return each nation's veteran count and share of all veterans, omitting nations with none."""
    counts = count_cards_by_nation(filter_by_flag(cards, "is_veteran"))
    return counts.select(
        "card_nation",
        F.col("card_count").alias("veteran_count"),
        (F.col("card_count") / _sum_subquery(counts, "card_count")).alias(
            "veteran_share"
        ),
    )


def veteran_lift(cards: DataFrame) -> DataFrame:
    """Compute each nation's veteran rate and its ``lift`` relative to the overall rate."""
    counts = cards.groupBy("card_nation").agg(
        F.count("*").alias("card_count"),
        F.count_if("is_veteran").alias("veteran_count"),
    )
    totals = counts.selectExpr(
        "struct(sum(card_count) AS cards, sum(veteran_count) AS veterans)"
    )
    rate = F.col("veteran_count") / F.col("card_count")
    return counts.withColumn("overall", totals.scalar()).select(
        *counts.columns,
        (F.col("card_count") / F.col("overall.cards")).alias("card_share"),
        rate.alias("veteran_rate"),
        F.try_divide(rate, F.col("overall.veterans") / F.col("overall.cards")).alias(
            "lift"
        ),
    )


def slicer_totals(cards: DataFrame) -> DataFrame:
    """Compute card and flag counts for every slicer combination, including all subtotals.

    Cards are pre-aggregated at the finest grain, so the cube's eight grouping sets expand a small
    aggregate instead of the full catalogue.
    """
    count_cols = ["card_count", *FLAG_COUNTS]
    pre_aggregated = cards.groupBy(*SLICERS.values()).agg(
        F.count("*").alias("card_count"),
        *(F.count_if(flag).alias(name) for name, flag in FLAG_COUNTS.items()),
        F.sum(F.col("cost_to_play").cast("double")).alias("cost_sum"),
        F.count("cost_to_play").alias("cost_count"),
    )
    return (
        pre_aggregated.cube(*SLICERS.values())
        .agg(
            *(
                (F.grouping(dimension) == 0).alias(name)
                for name, dimension in SLICERS.items()
            ),
            *(F.sum(name).alias(name) for name in count_cols),
            F.try_divide(F.sum("cost_sum"), F.sum("cost_count")).alias(
                "avg_cost_to_play"
            ),
        )
        .select(*SLICERS, *SLICERS.values(), *count_cols, "avg_cost_to_play")
    )


def _sum_subquery(df: DataFrame, col_name: str) -> Column:
    """Return a column's sum as a scalar subquery, avoiding an unpartitioned window."""
    return df.select(F.sum(col_name)).scalar()
