"""Materialized tables backing the report's bar chart, spawn table and pie chart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.reports.nations import count_cards_by_nation, count_veterans_by_nation
from deckstrata.sources.layer import Layer

PARENT_DISPLAY_COLUMNS = ("card_name", "card_nation")
CHILD_DISPLAY_COLUMNS = (
    "spawn_card_name",
    "spawn_card_type",
    "spawn_attack",
    "spawn_hit_point",
)


def select_spawn_display_columns(spawn_chain: DataFrame) -> DataFrame:
    """Select the Gold ``spawn_chain`` columns displayed in the report."""
    return spawn_chain.select(*PARENT_DISPLAY_COLUMNS, *CHILD_DISPLAY_COLUMNS)


def refresh_visuals(gold: Layer, reports: Layer) -> None:
    """Rebuild the three visuals' tables from either Gold layer and publish them together."""
    cards = gold.read("cards")
    reports.publish_all(
        {
            "cards_by_nation": count_cards_by_nation(cards),
            "spawn_table": select_spawn_display_columns(gold.read("spawn_chain")),
            "veterans_by_nation": count_veterans_by_nation(cards),
        }
    )


def compute_visual_totals(reports: Layer) -> DataFrame:
    """Combine the totals from the three visuals' tables into one row per nation."""
    veterans = reports.read("veterans_by_nation")
    spawn_rows = reports.read("spawn_table").selectExpr(
        "card_nation", "1 AS spawn_rows"
    )
    total_veterans = veterans.select(F.sum("veteran_count")).scalar()
    count_cols = ("card_count", "veteran_count", "spawn_rows")
    return (
        reports.read("cards_by_nation")
        .unionByName(veterans, allowMissingColumns=True)
        .unionByName(spawn_rows, allowMissingColumns=True)
        .groupBy("card_nation")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("veteran_share", F.try_divide("veteran_count", total_veterans))
        .select(
            "card_nation", "card_count", "veteran_count", "veteran_share", "spawn_rows"
        )
    )
