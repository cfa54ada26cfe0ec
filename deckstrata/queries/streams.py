"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deckstrata.plans.edits import CURRENT_TABLE
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import read_table, silver_reader, get_landing_folder
from deckstrata.sources.layer import Layer
from deckstrata.streaming.appends import LIVE_CHAIN_TABLE, extend_spawn_chain
from deckstrata.streaming.inbox import FileStreamSource
from deckstrata.streaming.monitor import MONITOR_TABLE, monitor_edit_nulls
from deckstrata.streaming.upserts import (
    NATION_COUNTS_TABLE,
    upsert_current_cards,
    maintain_nation_counts,
)


def stream_latest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed edits into an empty table and return the latest row per edited card."""
    lakehouse = Lakehouse.scratch(spark)
    query = upsert_current_cards(
        lakehouse, _get_stream_source(spark, data_dir, "card_edits")
    )
    return _read_after_stream(query, lakehouse.silver, CURRENT_TABLE)


STREAM_LATEST_CARDS_SQL = f"""
    SELECT * EXCLUDE (is_deleted) FROM {sql.LATEST_EDITS} WHERE NOT is_deleted"""


def stream_spawn_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spawn chain with a stream-static join of ``spawnables`` to ``cards``."""
    lakehouse = Lakehouse.scratch(spark)
    cards = silver_reader(spark, data_dir)("cards")
    query = extend_spawn_chain(
        lakehouse, _get_stream_source(spark, data_dir, "spawnables"), cards
    )
    return _read_after_stream(query, lakehouse.gold, LIVE_CHAIN_TABLE)


STREAM_SPAWN_CHAIN_SQL = f"SELECT * FROM {sql.GOLD['spawn_chain']}"


def stream_nation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed edits to the exported catalogue and count cards and veterans per nation."""
    lakehouse = Lakehouse.scratch(spark)
    cards = read_table(spark, data_dir, "cards")
    query = maintain_nation_counts(
        lakehouse, _get_stream_source(spark, data_dir, "card_edits"), cards
    )
    return _read_after_stream(query, lakehouse.reports, NATION_COUNTS_TABLE)


STREAM_NATION_COUNTS_SQL = f"""
    SELECT card_nation, count(*) AS card_count, count(*) FILTER (is_veteran) AS veteran_count
    FROM {sql.EDITED_CARDS} GROUP BY card_nation"""


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all edits and return edit, null and late-arrival counts per edit date."""
    lakehouse = Lakehouse.scratch(spark)
    query = monitor_edit_nulls(
        lakehouse, _get_stream_source(spark, data_dir, "card_edits")
    )
    return _read_after_stream(query, lakehouse.audit, MONITOR_TABLE)


STREAM_NULL_MONITOR_SQL = """
    SELECT modified_date::DATE AS edit_day, count(*) AS edit_count,
           count(*) - count(card_id) AS null_card_id,
           count(*) - count(card_type) AS null_card_type,
           count(*) - count(card_nation) AS null_card_nation,
           count(*) - count(cost_to_play) AS null_cost_to_play,
           count(*) FILTER (shipped_at > modified_date + INTERVAL 24 HOURS) AS late_count
    FROM (SELECT DISTINCT * FROM card_edits) WHERE is_deleted IS NOT TRUE GROUP BY edit_day"""


def _get_stream_source(
    spark: SparkSession, data_dir: str, table: str
) -> FileStreamSource:
    return FileStreamSource(get_landing_folder(spark, data_dir).path_of(table))


def _read_after_stream(query: StreamingQuery, layer: Layer, table: str) -> DataFrame:
    query.awaitTermination()
    layer.refresh(table)
    return layer.read(table)
