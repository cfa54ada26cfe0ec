"""Spawn graph queries: descendants, connected components and cycles."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.queries.inputs import read_tables
from deckstrata.reports.spawn_graph import (
    descendants,
    endless_spawners,
    families,
    rotation_risks,
)

_LINKS = """links AS (
    SELECT DISTINCT card_id AS parent, child_card_id AS child
    FROM spawnables JOIN cards USING (card_id) WHERE is_spawnable AND child_card_id IS NOT NULL)"""


def rotation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expansion, count the permanent cards that spawn one of its rotating cards."""
    return rotation_risks(**read_tables(spark, data_dir, "cards", "spawnables"))


ROTATION_IMPACT_SQL = f"""
    WITH {_LINKS}
    SELECT spawned.expansion, count(DISTINCT parent) AS permanent_parents,
           count(DISTINCT child) AS rotating_children
    FROM links JOIN cards spawner ON spawner.card_id = parent
    JOIN cards spawned ON spawned.card_id = child
    WHERE spawner.is_permanent_pool AND spawned.is_permanent_pool IS NOT TRUE GROUP BY ALL"""


def spawn_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's direct and indirect descendants (the transitive closure)."""
    return descendants(**read_tables(spark, data_dir, "cards", "spawnables"))


SPAWN_DESCENDANTS_SQL = f"""
    WITH RECURSIVE {_LINKS},
    reached(card_id, descendant_id, hops) USING KEY (card_id, descendant_id) AS (
        SELECT parent, child, 1 FROM links
        UNION ALL
        SELECT DISTINCT reached.card_id, child, reached.hops + 1
        FROM reached JOIN links ON parent = reached.descendant_id
        ANTI JOIN recurring.reached known
             ON known.card_id = reached.card_id AND known.descendant_id = child)
    SELECT * FROM reached"""


def spawn_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the family (connected component) of every card that spawns or is spawned."""
    return families(**read_tables(spark, data_dir, "cards", "spawnables"))


SPAWN_FAMILIES_SQL = f"""
    WITH RECURSIVE {_LINKS},
    neighbours AS (SELECT parent AS card_id, child AS other FROM links
                   UNION ALL SELECT child, parent FROM links),
    smallest(card_id, family_id) USING KEY (card_id) AS (
        SELECT DISTINCT card_id, card_id FROM neighbours
        UNION ALL
        SELECT other, min(smallest.family_id)
        FROM smallest JOIN neighbours USING (card_id)
        JOIN recurring.smallest known ON known.card_id = other
        WHERE smallest.family_id < known.family_id GROUP BY other)
    SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM smallest"""


def spawn_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that are part of a cycle and can therefore spawn indefinitely."""
    return endless_spawners(**read_tables(spark, data_dir, "cards", "spawnables"))


SPAWN_LOOPS_SQL = f"""
    WITH paths AS ({SPAWN_DESCENDANTS_SQL})
    SELECT there.card_id, min(there.descendant_id) AS loop_id, count(*) AS loop_size,
           bool_or(there.card_id = there.descendant_id AND there.hops = 1) AS spawns_itself
    FROM paths there
    JOIN paths back ON back.card_id = there.descendant_id AND back.descendant_id = there.card_id
    GROUP BY there.card_id"""
