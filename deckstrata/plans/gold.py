"""Lakehouse Gold: copies of the Silver tables, three flag filters and two joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckstrata.functions.names import quote
from deckstrata.operators.enrich import filter_by_flag, join_children
from deckstrata.operators.projection import select_columns
from deckstrata.schema import (
    CARD_COLUMNS,
    CARD_KEY,
    EXILE_VALUE_COLUMNS,
    FLAG_TABLES,
    SOURCE_TABLES,
)
from deckstrata.session import map_concurrently
from deckstrata.sources import TableReader
from deckstrata.sources.layer import Layer

GOLD_TABLES = ("spawn_chain", "exile_data", *SOURCE_TABLES, *FLAG_TABLES)


def spawn_chain(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Join each spawnable card to the children it spawns, keeping all columns from both sides."""
    return join_children(filter_by_flag(cards, "is_spawnable"), spawnables, CARD_KEY)


def exile_data(cards: DataFrame, exile: DataFrame) -> DataFrame:
    """Join each card that another nation can use to its substitute card and that nation."""
    return join_children(
        select_columns(cards, CARD_COLUMNS),
        select_columns(exile, [CARD_KEY, *EXILE_VALUE_COLUMNS]),
        CARD_KEY,
    )


def gold_table(read_silver: TableReader, table: str) -> DataFrame:
    """Return the DataFrame for a Gold table. Non-derived tables are copied from Silver by name."""
    table = table.lower()
    if table == "spawn_chain":
        return spawn_chain(read_silver("cards"), read_silver("spawnables"))
    if table == "exile_data":
        return exile_data(read_silver("cards"), read_silver("exile"))
    if table in FLAG_TABLES:
        return filter_by_flag(read_silver("cards"), FLAG_TABLES[table])
    return read_silver(table)


def build_gold(
    read_silver: TableReader, gold: Layer, tables: Sequence[str] = GOLD_TABLES
) -> dict[str, str]:
    """Replace the Gold tables after all writes succeed, and return the new versions."""
    return gold.publish_all(
        map_concurrently(
            gold.spark, lambda table: gold_table(read_silver, table), tables
        )
    )


def define_flag_filters(gold: Layer, reports: Layer) -> None:
    """Define the flag subsets as views over Gold ``cards``, so they reflect every refresh."""
    for name, flag in FLAG_TABLES.items():
        reports.define_view(
            name, f"SELECT * FROM {gold.name_of('cards')} WHERE {quote(flag)}"
        )
