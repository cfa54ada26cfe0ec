"""Shared fragments for the reference SQL that accompanies the queries.

These are built from the raw tables and deliberately avoid the library's own column lists, so an
error in one of those lists causes a mismatch between a query and its reference SQL.
"""

from collections.abc import Iterable

_AUDIT_COLUMNS_SQL = "created_date, modified_date"
_SILVER_EXCLUDED_COLUMNS = {
    "cards": f"card_image_path, veteran_image_path, thumb_image_path, {_AUDIT_COLUMNS_SQL}",
    "spawnables": "spawn_image_paths, spawn_6k_image_paths, spawn_9k_image_paths,"
    f" spawn_12k_image_paths, {_AUDIT_COLUMNS_SQL}",
    "forecast": f"forecast_card_image_path, parent_card_image_path, {_AUDIT_COLUMNS_SQL}",
    "exile": _AUDIT_COLUMNS_SQL,
    "synergy_tag_rules": _AUDIT_COLUMNS_SQL,
    "synergy_combo_rules": _AUDIT_COLUMNS_SQL,
}

BRONZE = {table: f"(SELECT * FROM {table})" for table in _SILVER_EXCLUDED_COLUMNS}

FLAGS = {
    "eligible_for_forecast": "is_forecastable",
    "veteran_cards": "is_veteran",
    "permanent_pool_cards": "is_permanent_pool",
}

# Deduplicated valid edits: the Silver columns followed by modified_date, edit_id and is_deleted.
VALID_EDITS = f"""(
    SELECT DISTINCT * EXCLUDE (edit_id, shipped_at, is_deleted, {_SILVER_EXCLUDED_COLUMNS["cards"]}),
           modified_date, edit_id, coalesce(is_deleted, false) AS is_deleted
    FROM card_edits WHERE card_id IS NOT NULL AND modified_date IS NOT NULL)"""

LATEST_EDITS = f"""(
    SELECT * FROM {VALID_EDITS}
    QUALIFY row_number() OVER (
        PARTITION BY card_id ORDER BY modified_date DESC, edit_id DESC) = 1)"""

EDITED_CARDS = f"""(
    WITH winners AS (
        SELECT edit.* FROM {LATEST_EDITS} edit LEFT JOIN cards USING (card_id)
        WHERE cards.modified_date IS NULL OR cards.modified_date <= edit.modified_date)
    SELECT * EXCLUDE (is_deleted) FROM winners WHERE NOT is_deleted
    UNION ALL
    SELECT * EXCLUDE ({_SILVER_EXCLUDED_COLUMNS["cards"]}), modified_date, NULL
    FROM cards ANTI JOIN winners USING (card_id))"""


def silver(cards_table: str = "cards") -> dict[str, str]:
    """Build subqueries for the six Silver tables, reading the catalogue from ``cards_table``."""
    return {
        table: f"(SELECT * EXCLUDE ({excluded}) FROM {cards_table if table == 'cards' else table})"
        for table, excluded in _SILVER_EXCLUDED_COLUMNS.items()
    }


def gold(base: dict[str, str]) -> dict[str, str]:
    """Build subqueries for the Lakehouse Gold tables from the Silver subqueries in ``base``."""
    return {
        **base,
        **{
            table: f"(SELECT * FROM {base['cards']} WHERE {flag})"
            for table, flag in FLAGS.items()
        },
        "spawn_chain": f"(SELECT * FROM {base['cards']} JOIN {base['spawnables']} USING (card_id)"
        " WHERE is_spawnable)",
        "exile_data": f"(SELECT * FROM {base['cards']} JOIN {base['exile']} USING (card_id))",
    }


SILVER = silver()
PREVIOUS_SILVER = silver("cards_previous")
GOLD = gold(SILVER)
PREVIOUS_GOLD = gold(PREVIOUS_SILVER)


def union_all(statements: Iterable[str]) -> str:
    """Combine SQL statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def row_count(table: str) -> str:
    """Build a scalar subquery that counts a table's rows."""
    return f"(SELECT count(*) FROM {table})"


def columns(table: str) -> str:
    """Build a subquery listing each column's name, position, type, row count and null count."""
    return f"""(
        SELECT column_name, column_position, data_type, row_count, row_count - filled AS null_count
        FROM (SELECT column_name, (row_number() OVER ())::INT AS column_position,
                     CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
                     END AS data_type
              FROM (DESCRIBE SELECT * FROM {table}))
        JOIN (SELECT * FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
              UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count)))))
        USING (column_name))"""


def build_summary_sql(tables: dict[str, str]) -> str:
    """Build a query returning the row count, column count and null cell count of each table."""
    return union_all(f"""SELECT '{name}' AS table_name, max(row_count) AS row_count,
                   count(*)::INT AS column_count, sum(null_count)::BIGINT AS null_cells
            FROM {columns(table)}""" for name, table in tables.items())


def build_unpivot_sql(table: str) -> str:
    """Build a subquery that unpivots cards into ``key``, ``column_name`` and a string ``cell``."""
    return f"""(
        SELECT * FROM (SELECT card_id AS key, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key)))))"""
