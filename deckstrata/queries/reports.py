"""Queries for the report's charts and tables."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.plans.gold import build_gold, spawn_chain
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    EXPORT_DATE,
    read_table,
    read_tables,
    silver_reader,
)
from deckstrata.reports import children, nations, trends, visuals


def count_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per nation for the bar chart."""
    return nations.count_cards_by_nation(read_table(spark, data_dir, "cards"))


COUNT_BY_NATION_SQL = (
    "SELECT card_nation, count(*) AS card_count FROM cards GROUP BY card_nation"
)


def nation_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nation's card count over time, for the days on which edits changed it."""
    tables = read_tables(spark, data_dir, "cards", "card_edits")
    return trends.daily_nation_counts(*tables.values(), EXPORT_DATE)


# The reference SQL recomputes the full catalogue snapshot for each day.
NATION_COUNTS_BY_DAY_SQL = f"""
    WITH versions AS (
        SELECT card_id, card_nation, modified_date, edit_id, is_deleted,
               greatest(modified_date::DATE, DATE '2025-06-01') AS since FROM {sql.VALID_EDITS}
        UNION ALL
        SELECT card_id, card_nation, modified_date, NULL, false, DATE '2025-06-01' FROM cards),
    ranked AS (
        SELECT *, row_number() OVER (
                      PARTITION BY day, card_id ORDER BY modified_date DESC, edit_id DESC) AS age
        FROM versions JOIN (SELECT DISTINCT since AS day FROM versions) ON since <= day),
    counts AS (
        SELECT day, card_nation, count(*) FILTER (age = 1 AND NOT is_deleted) AS card_count
        FROM ranked GROUP BY ALL)
    SELECT day, card_nation, card_count - lag(card_count, 1, 0) OVER by_day AS net_change,
           card_count
    FROM counts WINDOW by_day AS (PARTITION BY card_nation ORDER BY day) QUALIFY net_change != 0"""


def dominant_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nation with the most cards."""
    return nations.largest_nation(read_table(spark, data_dir, "cards"))


DOMINANT_NATION_SQL = f"""
    SELECT *, card_count / (SELECT count(*) FROM cards) AS card_share FROM ({COUNT_BY_NATION_SQL})
    WHERE card_nation IS NOT NULL ORDER BY card_count DESC, card_nation LIMIT 1"""


def veteran_share_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nation's share of veteran cards for the pie chart."""
    return nations.count_veterans_by_nation(read_table(spark, data_dir, "cards"))


VETERAN_SHARE_BY_NATION_SQL = """
    SELECT card_nation, count(*) AS veteran_count, count(*) / sum(count(*)) OVER () AS veteran_share
    FROM cards WHERE is_veteran GROUP BY card_nation"""


def browse_spawn_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parent with the name, type and stats of its children for the spawn table."""
    cards, spawnables = read_tables(spark, data_dir, "cards", "spawnables").values()
    child_details = spawnables.select("card_id", *visuals.CHILD_DISPLAY_COLUMNS)
    return visuals.select_spawn_display_columns(spawn_chain(cards, child_details))


BROWSE_SPAWN_CHAIN_SQL = """
    SELECT card_name, card_nation, spawn_card_name, spawn_card_type, spawn_attack, spawn_hit_point
    FROM cards JOIN spawnables USING (card_id) WHERE is_spawnable"""


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the three visuals' tables from stored Gold and return their totals per nation."""
    lakehouse = Lakehouse.scratch(spark)
    build_gold(silver_reader(spark, data_dir), lakehouse.gold, ["cards", "spawn_chain"])
    visuals.refresh_visuals(lakehouse.gold, lakehouse.reports)
    return visuals.compute_visual_totals(lakehouse.reports)


REPORT_REFRESH_SQL = """
    SELECT card_nation, count(*) AS card_count, count(*) FILTER (is_veteran) AS veteran_count,
           veteran_count / nullif(sum(veteran_count) OVER (), 0) AS veteran_share,
           coalesce(sum(children) FILTER (is_spawnable), 0)::BIGINT AS spawn_rows
    FROM cards
    LEFT JOIN (SELECT card_id, count(*) AS children FROM spawnables GROUP BY card_id)
        USING (card_id)
    GROUP BY card_nation"""


def veteran_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nation's lift: its share of veterans relative to its share of all cards."""
    return nations.veteran_lift(read_table(spark, data_dir, "cards"))


VETERAN_CONCENTRATION_SQL = """
    SELECT *, card_count / sum(card_count) OVER () AS card_share,
           veteran_count / card_count AS veteran_rate,
           veteran_rate / nullif(sum(veteran_count) OVER () / sum(card_count) OVER (), 0) AS lift
    FROM (SELECT card_nation, count(*) AS card_count, count(*) FILTER (is_veteran) AS veteran_count
          FROM cards GROUP BY card_nation)"""


def catalogue_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards and flags over a cube of nation, type and rarity, including subtotals."""
    return nations.slicer_totals(read_table(spark, data_dir, "cards"))


CATALOGUE_SLICES_SQL = """
    SELECT grouping(card_nation) = 0 AS by_nation, grouping(card_type) = 0 AS by_type,
           grouping(card_rarity) = 0 AS by_rarity, card_nation, card_type, card_rarity,
           count(*) AS card_count, count(*) FILTER (is_veteran) AS veteran_count,
           count(*) FILTER (is_permanent_pool) AS permanent_count,
           count(*) FILTER (is_spawnable) AS spawnable_count,
           count(*) FILTER (is_forecastable) AS forecastable_count,
           avg(cost_to_play) AS avg_cost_to_play
    FROM cards GROUP BY CUBE (card_nation, card_type, card_rarity) HAVING count(*) > 0"""


def spawn_profile_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spawned children by parent nation and child type."""
    return children.spawn_profile(**read_tables(spark, data_dir, "cards", "spawnables"))


SPAWN_PROFILE_BY_NATION_SQL = """
    SELECT card_nation, spawn_card_type, count(*) AS spawn_rows,
           count(DISTINCT card_id) AS parent_count, avg(spawn_attack) AS avg_spawn_attack,
           avg(spawn_hit_point) AS avg_spawn_hit_point
    FROM cards JOIN spawnables USING (card_id) GROUP BY ALL"""


def top_spawners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards per nation by number of spawned children."""
    return children.busiest_spawners(
        **read_tables(spark, data_dir, "cards", "spawnables")
    )


TOP_SPAWNERS_SQL = """
    SELECT card_nation,
           (row_number() OVER (PARTITION BY card_nation ORDER BY count(*) DESC, card_id))::INT
               AS place,
           card_id, card_name, count(*) AS spawn_rows, count(DISTINCT child_card_id) AS child_cards
    FROM cards JOIN spawnables USING (card_id) WHERE is_spawnable
    GROUP BY card_nation, card_id, card_name QUALIFY place <= 10"""


def exile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exile cards by owning nation and the nation that also uses them."""
    return children.exile_lending(**read_tables(spark, data_dir, "cards", "exile"))


EXILE_USAGE_SQL = """
    SELECT card_nation, also_used_by, count(*) AS exile_rows, count(DISTINCT card_id) AS card_count,
           count(DISTINCT card_id) FILTER (is_permanent_pool) AS permanent_count
    FROM cards JOIN exile USING (card_id) GROUP BY ALL"""
