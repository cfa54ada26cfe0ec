"""Change data capture queries over catalogue snapshots and the edit feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstrata.operators.compare import diff_by_key
from deckstrata.plans import edits, incremental
from deckstrata.plans.flows import new_run_id
from deckstrata.plans.gold import build_gold
from deckstrata.plans.gold_update import update_gold
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    EXPORT_DATE,
    PREVIOUS_EXPORT_DATE,
    read_table,
    read_tables,
    silver_reader,
)
from deckstrata.schema import CARD_ATTRIBUTES, CARD_KEY, FLAG_TABLES
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.scratch import create_scratch_folder


def _changed_cards_sql(condition: str) -> str:
    """Build SQL that diffs the two exports filtered by ``condition``, with old and new names."""
    return f"""(
        SELECT card_id, was.card_id IS NOT NULL AS was_in, now.card_id IS NOT NULL AS is_in,
               was.card_name AS old_name, now.card_name AS new_name
        FROM (FROM {sql.PREVIOUS_SILVER["cards"]} WHERE {condition}) was
        FULL JOIN (FROM {sql.SILVER["cards"]} WHERE {condition}) now USING (card_id)
        WHERE was IS DISTINCT FROM now)"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards added, removed or changed between the last two exports."""
    previous, current = read_tables(spark, data_dir, "cards_previous", "cards").values()
    return diff_by_key(previous, current, CARD_KEY, CARD_ATTRIBUTES)


SNAPSHOT_DIFF_SQL = f"""
    SELECT key AS card_id, 'changed' AS change_kind,
           string_agg(column_name, ',' ORDER BY column_position) AS changed_columns
    FROM {sql.build_unpivot_sql("cards_previous")} was JOIN {sql.build_unpivot_sql("cards")} now USING (key, column_name)
    JOIN {sql.columns(sql.SILVER["cards"])} USING (column_name)
    WHERE was.cell IS DISTINCT FROM now.cell GROUP BY key
    UNION ALL SELECT card_id, 'added', NULL FROM cards ANTI JOIN cards_previous USING (card_id)
    UNION ALL SELECT card_id, 'removed', NULL FROM cards_previous ANTI JOIN cards USING (card_id)"""


def changed_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the previous catalogue, then the current one, and return the incremental batch."""
    previous, current = read_tables(spark, data_dir, "cards_previous", "cards").values()
    batches = LandingFolder(spark, create_scratch_folder(spark))
    incremental.extract_changed_cards(previous.where, batches)
    return incremental.extract_changed_cards(current.where, batches)


CHANGED_ROWS_EXTRACT_SQL = f"""
    SELECT narrowed.*, greatest(created_date, modified_date) AS changed_at
    FROM {sql.SILVER["cards"]} narrowed JOIN cards USING (card_id)
    WHERE coalesce(
        changed_at >= (SELECT max(greatest(created_date, modified_date)) FROM cards_previous),
        true)"""


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes since the previous export that extraction by audit timestamp misses."""
    exports = read_tables(spark, data_dir, "cards_previous", "cards")
    return incremental.find_missed_changes(*exports.values())


MISSED_CHANGES_SQL = f"""
    SELECT card_id,
           CASE WHEN NOT was_in THEN 'added' WHEN NOT is_in THEN 'removed' ELSE 'changed' END
               AS change_kind,
           if(is_in, new_name, old_name) AS card_name,
           greatest(created_date, modified_date) AS changed_at
    FROM {_changed_cards_sql("true")} LEFT JOIN cards USING (card_id)
    WHERE card_id NOT IN (SELECT card_id FROM ({CHANGED_ROWS_EXTRACT_SQL}))"""


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the previous and current exports in order and return the tracked catalogue."""
    previous, current = read_tables(spark, data_dir, "cards_previous", "cards").values()
    silver = Lakehouse.scratch(spark).silver
    incremental.merge_catalogue(silver, previous, PREVIOUS_EXPORT_DATE)
    incremental.merge_catalogue(silver, current, EXPORT_DATE)
    return silver.read(incremental.TRACKED_TABLE)


SNAPSHOT_MERGE_SQL = f"""
    SELECT standing.*, coalesce(is_in, true) AS is_active,
           CASE WHEN NOT is_in THEN 'deleted' WHEN was_in THEN 'updated' ELSE 'inserted' END
               AS last_action,
           CASE WHEN is_in IS NULL THEN DATE '2025-05-25' ELSE DATE '2025-06-01' END AS changed_on
    FROM (FROM {sql.SILVER["cards"]}
          UNION ALL FROM {sql.PREVIOUS_SILVER["cards"]} ANTI JOIN cards USING (card_id)) standing
    LEFT JOIN {_changed_cards_sql("true")} USING (card_id)"""


def spawn_chain_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update ``spawn_chain`` and return the affected parents."""
    changes = _update_for_new_cards(spark, data_dir, ["spawn_chain"])
    change_kind = _change_kind("added", "removed", "replaced")
    return changes.select(CARD_KEY, change_kind, "rows_before", "rows_after")


SPAWN_CHAIN_INCREMENTAL_SQL = f"""
    SELECT card_id,
           CASE WHEN NOT was_in THEN 'added' WHEN NOT is_in THEN 'removed' ELSE 'replaced' END
               AS change_kind,
           count(*) FILTER (was_in) AS rows_before, count(*) FILTER (is_in) AS rows_after
    FROM {_changed_cards_sql("is_spawnable")} JOIN spawnables USING (card_id) GROUP BY 1, 2"""


def flag_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the flag tables and return the inserted, deleted and updated cards."""
    changes = _update_for_new_cards(spark, data_dir, list(FLAG_TABLES))
    for table, cards in read_tables(spark, data_dir, "cards_previous", "cards").items():
        card_names = cards.select(CARD_KEY, F.col("card_name").alias(f"in_{table}"))
        changes = changes.join(card_names, CARD_KEY, "left")
    card_name = F.expr("IF(rows_after = 0, in_cards_previous, in_cards) AS card_name")
    return changes.select(
        "table_name", CARD_KEY, _change_kind("entered", "left", "updated"), card_name
    )


FLAG_TABLE_CHANGES_SQL = sql.union_all(f"""SELECT '{table}' AS table_name, card_id,
               CASE WHEN NOT was_in THEN 'entered' WHEN NOT is_in THEN 'left' ELSE 'updated' END
                   AS change_kind,
               CASE WHEN is_in THEN new_name ELSE old_name END AS card_name
        FROM {_changed_cards_sql(flag)}""" for table, flag in sql.FLAGS.items())


def card_edit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the month's edits into the catalogue and return the resulting table."""
    cards, card_edits = read_tables(spark, data_dir, "cards", "card_edits").values()
    lakehouse = Lakehouse.scratch(spark)
    edits.seed_catalogue(lakehouse, cards)
    edits.apply_edits(lakehouse, card_edits)
    return lakehouse.silver.read(edits.CURRENT_TABLE)


CARD_EDIT_UPSERT_SQL = f"SELECT * FROM {sql.EDITED_CARDS}"


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of edited cards, with validity periods."""
    silver = Lakehouse.scratch(spark).silver
    edits.build_card_history(silver, read_table(spark, data_dir, "card_edits"))
    return silver.read(edits.HISTORY_TABLE)


CARD_HISTORY_SQL = f"""
    WITH states AS (
        SELECT card_id AS id, modified_date AS valid_from, if(is_deleted, NULL, card) AS state
        FROM (SELECT *,
                     struct_pack(*COLUMNS(* EXCLUDE (modified_date, edit_id, is_deleted))) AS card
              FROM {sql.VALID_EDITS})
        QUALIFY edit_id = max(edit_id) OVER (PARTITION BY card_id, modified_date)),
    starts AS (
        SELECT * FROM states WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
        QUALIFY row_number() OVER by_time = 1 OR state IS DISTINCT FROM lag(state) OVER by_time)
    SELECT state.*, (count(state) OVER by_time)::INT AS version_number, valid_from,
           lead(valid_from) OVER by_time AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY state IS NOT NULL"""


def _update_for_new_cards(
    spark: SparkSession, data_dir: str, derived_tables: list[str]
) -> DataFrame:
    """Build Gold tables from the previous export, apply the current one and return the changes."""
    lakehouse = Lakehouse.scratch(spark)
    tables = ["cards", *derived_tables]
    build_gold(
        silver_reader(spark, data_dir, cards="cards_previous"), lakehouse.gold, tables
    )
    changes = update_gold(
        lakehouse, new_run_id(), silver_reader(spark, data_dir), tables
    )
    rows_before = F.expr("rows_after - rows_added + rows_removed")
    return changes.filter("table_name != 'cards'").withColumn(
        "rows_before", rows_before
    )


def _change_kind(insert_label: str, delete_label: str, update_label: str) -> Column:
    return (
        F.when(F.col("rows_before") == 0, insert_label)
        .when(F.col("rows_after") == 0, delete_label)
        .otherwise(update_label)
        .alias("change_kind")
    )
