"""Graph reports over transitive spawn chains, since spawned cards can spawn other cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators import graph
from deckstrata.operators.enrich import filter_by_flag
from deckstrata.operators.skew import join_many_to_one
from deckstrata.schema import CARD_KEY
from deckstrata.sources.scratch import store


def build_spawn_edges(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Return distinct edges from spawnable cards to children, even those not in the catalogue."""
    pairs = spawnables.filter("child_card_id IS NOT NULL").select(
        CARD_KEY, "child_card_id"
    )
    parent_keys = filter_by_flag(cards, "is_spawnable").select(CARD_KEY)
    edges = join_many_to_one(pairs, parent_keys, CARD_KEY, "left_semi")
    return edges.toDF("src", "dst").distinct()


def rotation_risks(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """For each expansion, count the permanent cards that would lose a child if it rotated out."""
    edges = store(
        build_spawn_edges(filter_by_flag(cards, "is_permanent_pool"), spawnables)
    ).rows
    rotating_cards = cards.filter("is_permanent_pool IS NOT TRUE")
    return (
        join_many_to_one(
            edges, rotating_cards.selectExpr("card_id AS dst", "expansion"), "dst"
        )
        .groupBy("expansion")
        .agg(
            F.count_distinct("src").alias("permanent_parents"),
            F.count_distinct("dst").alias("rotating_children"),
        )
    )


def descendants(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Return each card's direct and indirect spawns, with the shortest path length in hops."""
    return graph.shortest_hops(build_spawn_edges(cards, spawnables)).selectExpr(
        "src AS card_id", "dst AS descendant_id", "hops"
    )


def families(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Find the connected components, whose cards must be rotated or rebalanced together."""
    return graph.connected_components(build_spawn_edges(cards, spawnables)).selectExpr(
        "node AS card_id", "group_id AS family_id", "group_size AS family_size"
    )


def endless_spawners(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Find the cards in spawn cycles, grouped by strongly connected component."""
    return graph.loops(build_spawn_edges(cards, spawnables)).selectExpr(
        "node AS card_id",
        "group_id AS loop_id",
        "group_size AS loop_size",
        "has_self_edge AS spawns_itself",
    )
