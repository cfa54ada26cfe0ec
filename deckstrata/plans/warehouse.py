"""Warehouse Gold: a second Gold layer, built with SQL statements that query Silver directly.

It shares only the column name lists with Lakehouse Gold, so reconciling the two validates both. Its
tables are created once and keep their schema; a refresh inserts columns by position.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from string import Template

from pyspark.sql import DataFrame

from deckstrata.operators import skew
from deckstrata.operators.compare import compare_tables
from deckstrata.schema import CARD_COLUMNS, SPAWN_VALUE_COLUMNS
from deckstrata.session import map_concurrently, get_shuffle_partitions
from deckstrata.sources.layer import Layer

BUILD_DATE = "created_date"

# Defines `card` (Silver cards) and `child` (a child table), each with the salt `piece` as an extra
# join key. If a card's children would fill a quarter of a partition, they are salted and the card is
# replicated per salt value. At most four cards per partition can be that large, which bounds `hot`.
# Row numbers within a file scan are deterministic across task retries.
_HOT_KEY_SALT_CTE = """
    WITH hot AS (
        SELECT card_id,
               ceil(16 * $partitions * count(*) / (SELECT count(*) FROM {children})) AS pieces
        FROM {children} GROUP BY card_id HAVING pieces > 4 AND count(*) >= $min_hot_rows),
    card AS (
        SELECT /*+ BROADCAST(hot) */ *, explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece
        FROM $silver.cards LEFT JOIN hot USING (card_id)),
    child AS (
        SELECT /*+ BROADCAST(hot) */ *, pmod(place, coalesce(pieces, 1)) AS piece
        FROM (SELECT *, xxhash64(monotonically_increasing_id()) AS place
              FROM {children} WHERE card_id IS NOT NULL)
        LEFT JOIN hot USING (card_id))"""

QUERIES = {
    "spawn_chain": f"""{_HOT_KEY_SALT_CTE.format(children="$silver.spawnables")}
        SELECT $card_columns, $spawn_values, child_card_id, $run_date AS created_date
        FROM card JOIN child USING (card_id, piece) WHERE is_spawnable""",
    "exile_data": f"""{_HOT_KEY_SALT_CTE.format(children="$silver.exile")}
        SELECT $card_columns, exile_card_id, also_used_by
        FROM card JOIN child USING (card_id, piece)""",
    "cards": "SELECT * FROM $silver.cards",
    "spawnables": "SELECT * FROM $silver.spawnables",
    "forecast": "SELECT * FROM $silver.forecast",
    "exile": "SELECT * FROM $silver.exile",
    "synergy_tag_rules": "SELECT * FROM $silver.synergy_tag_rules",
    "synergy_combo_rules": "SELECT * FROM $silver.synergy_combo_rules",
    "eligible_for_forecast": "SELECT * FROM $silver.cards WHERE is_forecastable",
    "veteran_cards": "SELECT * FROM $silver.cards WHERE is_veteran",
    "permanent_pool_cards": "SELECT * FROM $silver.cards WHERE is_permanent_pool",
}
WAREHOUSE_TABLES = tuple(QUERIES)


class TablesExistError(RuntimeError):
    """Raised when creating tables that already exist."""

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"these tables exist already: {', '.join(tables)}")
        self.tables = tuple(tables)


class TablesMissingError(RuntimeError):
    """Raised when refreshing tables that have not been created."""

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"these tables have not been created: {', '.join(tables)}")
        self.tables = tuple(tables)


def create_warehouse(
    silver: Layer,
    warehouse: Layer,
    run_date: date | None = None,
    tables: Sequence[str] = WAREHOUSE_TABLES,
) -> None:
    """Create the tables with the schemas of their queries. Fail without changes if any exists.

    ``spawn_chain`` is stamped with ``run_date``, which defaults to the current date.
    """
    if existing := _existing_tables(warehouse, tables):
        raise TablesExistError(existing)
    _build_tables(silver, warehouse, run_date, tables, refilled=())


def refresh_warehouse(
    silver: Layer,
    warehouse: Layer,
    run_date: date | None = None,
    tables: Sequence[str] = WAREHOUSE_TABLES,
) -> None:
    """Reload the tables, preserving their column names, order and types.

    Fails without changes if a table is missing or its query returns a different number of columns.
    """
    existing = _existing_tables(warehouse, tables)
    if missing := [table for table in tables if table not in existing]:
        raise TablesMissingError(missing)
    _build_tables(silver, warehouse, run_date, tables, refilled=tables)


def create_or_refresh_warehouse(
    silver: Layer, warehouse: Layer, run_date: date | None = None
) -> None:
    """Refresh existing tables and create missing ones."""
    _build_tables(
        silver,
        warehouse,
        run_date,
        WAREHOUSE_TABLES,
        _existing_tables(warehouse, WAREHOUSE_TABLES),
    )


def compare_gold_layers(gold: Layer, warehouse: Layer) -> DataFrame:
    """Count the rows found in only one of the two Gold layers, per table, ignoring the build date."""
    lakehouse_dfs = gold.read_all(WAREHOUSE_TABLES)
    warehouse_dfs = warehouse.read_all(WAREHOUSE_TABLES)
    warehouse_dfs["spawn_chain"] = warehouse_dfs["spawn_chain"].drop(BUILD_DATE)
    pairs = {
        table: (lakehouse_dfs[table], warehouse_dfs[table])
        for table in WAREHOUSE_TABLES
    }
    return compare_tables(pairs).withColumnsRenamed(
        {
            "left_rows": "lakehouse_rows",
            "right_rows": "warehouse_rows",
            "only_left": "only_lakehouse",
            "only_right": "only_warehouse",
        }
    )


def _existing_tables(warehouse: Layer, tables: Sequence[str]) -> list[str]:
    exists_by_table = map_concurrently(warehouse.spark, warehouse.exists, tables)
    return [table for table in tables if exists_by_table[table]]


def _build_tables(
    silver: Layer,
    warehouse: Layer,
    run_date: date | None,
    tables: Sequence[str],
    refilled: Sequence[str],
) -> None:
    sql = warehouse.spark.sql
    using_clause = warehouse.storage.using_sql

    def write_version(table: str, version: str) -> None:
        statement = f"CREATE TABLE {version} {using_clause} AS"
        if table in refilled:
            # Load a new table with the same schema; TRUNCATE would expose an empty table to readers.
            schema_ddl = warehouse.read(table).schema.toDDL()
            sql(f"CREATE TABLE {version} ({schema_ddl}) {using_clause}")
            statement = f"INSERT INTO {version}"
        sql(f"{statement} {_render_query(silver, table, run_date)}")

    warehouse.publish_built({table: partial(write_version, table) for table in tables})


def _render_query(silver: Layer, table: str, run_date: date | None) -> str:
    return Template(QUERIES[table]).substitute(
        silver=silver.qualified_schema,
        partitions=get_shuffle_partitions(silver.spark),
        min_hot_rows=skew.MIN_HOT_ROWS,
        card_columns=", ".join(f"card.{name}" for name in CARD_COLUMNS),
        spawn_values=", ".join(SPAWN_VALUE_COLUMNS),
        run_date=(
            "current_date()" if run_date is None else f"DATE '{run_date.isoformat()}'"
        ),
    )
