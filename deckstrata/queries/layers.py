"""Queries that build the Bronze, Silver and Lakehouse Gold layers, in full or per table."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.operators.profiling import column_profile, table_summary
from deckstrata.operators.projection import union_with_label
from deckstrata.plans.bronze import land_snapshots
from deckstrata.plans.gold import GOLD_TABLES, build_gold, define_flag_filters
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    build_silver_lakehouse,
    silver_reader,
    get_landing_folder,
)
from deckstrata.schema import FLAG_TABLES, SOURCE_TABLES
from deckstrata.sources.layer import Layer


def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six snapshots into Bronze, overwriting a legacy catalogue; profile each column."""
    bronze = Lakehouse.scratch(spark).bronze
    land_snapshots(
        get_landing_folder(spark, data_dir, cards="cards_legacy"), bronze, ["cards"]
    )
    land_snapshots(get_landing_folder(spark, data_dir), bronze)
    return _profile_layer_columns(bronze)


BRONZE_LAND_SQL = sql.union_all(
    f"SELECT '{name}' AS table_name, * FROM {sql.columns(table)}"
    for name, table in sql.BRONZE.items()
)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six Silver tables and return row and null counts for each column."""
    return _profile_layer_columns(build_silver_lakehouse(spark, data_dir).silver).drop(
        "data_type"
    )


SILVER_BUILD_SQL = sql.union_all(
    f"SELECT '{name}' AS table_name, * EXCLUDE (data_type) FROM {sql.columns(table)}"
    for name, table in sql.SILVER.items()
)


def silver_keep_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver ``cards``, projected to the 23 allowlisted columns."""
    return build_silver_lakehouse(spark, data_dir, ["cards"]).silver.read("cards")


SILVER_KEEP_LIST_SQL = f"SELECT * FROM {sql.SILVER['cards']}"


def silver_drop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver ``spawnables``, dropping image paths and audit timestamps."""
    return build_silver_lakehouse(spark, data_dir, ["spawnables"]).silver.read(
        "spawnables"
    )


SILVER_DROP_LIST_SQL = f"SELECT * FROM {sql.SILVER['spawnables']}"


def lakehouse_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven Gold tables from persisted Silver tables and summarise each one."""
    lakehouse = build_silver_lakehouse(spark, data_dir)
    build_gold(lakehouse.silver.read, lakehouse.gold)
    return table_summary(lakehouse.gold.read_all(GOLD_TABLES))


LAKEHOUSE_GOLD_BUILD_SQL = sql.build_summary_sql(sql.GOLD)


def conformed_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six Silver tables to Gold unchanged, and return the copy of ``exile``."""
    lakehouse = build_silver_lakehouse(spark, data_dir)
    build_gold(lakehouse.silver.read, lakehouse.gold, SOURCE_TABLES)
    return lakehouse.gold.read("exile")


CONFORMED_COPY_SQL = "SELECT card_id, exile_card_id, also_used_by FROM exile"


def spawn_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold ``spawn_chain``: spawnable cards joined to their children."""
    return _build_and_read_gold_table(spark, data_dir, "spawn_chain", "spawnables")


SPAWN_CHAIN_SQL = f"SELECT * FROM {sql.GOLD['spawn_chain']}"


def exile_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold ``exile_data``: cards that other nations may use."""
    return _build_and_read_gold_table(spark, data_dir, "exile_data", "exile")


EXILE_DATA_SQL = f"SELECT * FROM {sql.GOLD['exile_data']}"


def eligible_for_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold ``eligible_for_forecast``: cards usable with weather cards."""
    return _build_and_read_gold_table(spark, data_dir, "eligible_for_forecast")


ELIGIBLE_FOR_FORECAST_SQL = f"SELECT * FROM {sql.GOLD['eligible_for_forecast']}"


def veteran_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold ``veteran_cards``: cards that have a veteran form."""
    return _build_and_read_gold_table(spark, data_dir, "veteran_cards")


VETERAN_CARDS_SQL = f"SELECT * FROM {sql.GOLD['veteran_cards']}"


def permanent_pool_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Gold ``permanent_pool_cards``: cards that never rotate out."""
    return _build_and_read_gold_table(spark, data_dir, "permanent_pool_cards")


PERMANENT_POOL_CARDS_SQL = f"SELECT * FROM {sql.GOLD['permanent_pool_cards']}"


def report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define flag filters on the previous Gold cards, refresh the cards and read the filters."""
    lakehouse = Lakehouse.scratch(spark)
    build_gold(
        silver_reader(spark, data_dir, cards="cards_previous"),
        lakehouse.gold,
        ["cards"],
    )
    define_flag_filters(lakehouse.gold, lakehouse.reports)
    build_gold(silver_reader(spark, data_dir), lakehouse.gold, ["cards"])
    filtered_cards = union_with_label(
        lakehouse.reports.read_all(FLAG_TABLES), "filter_name"
    )
    return filtered_cards.select("filter_name", "card_id", "card_name", "card_nation")


REPORT_FILTER_SQL = sql.union_all(
    f"SELECT '{name}' AS filter_name, card_id, card_name, card_nation FROM cards WHERE {flag}"
    for name, flag in sql.FLAGS.items()
)


def _profile_layer_columns(layer: Layer) -> DataFrame:
    tables = layer.read_all(SOURCE_TABLES)
    return union_with_label(
        {name: column_profile(df) for name, df in tables.items()}, "table_name"
    )


def _build_and_read_gold_table(
    spark: SparkSession, data_dir: str, table: str, *children: str
) -> DataFrame:
    lakehouse = build_silver_lakehouse(spark, data_dir, ["cards", *children])
    build_gold(lakehouse.silver.read, lakehouse.gold, [table])
    return lakehouse.gold.read(table)
