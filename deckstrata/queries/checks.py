"""Data quality queries for keys, flags, duplicates, denormalised values, spellings and types."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.plans.legacy import LEGACY_TABLE, repair_legacy_snapshot
from deckstrata.quality.catalogue import (
    find_duplicate_cards,
    find_flag_violations,
    find_label_variants,
    with_conformed_labels,
)
from deckstrata.quality.children import (
    RELATED_TABLES,
    audit_join_losses,
    find_denormalised_mismatches,
    check_model_relationships,
    find_duplicate_children,
)
from deckstrata.quality.scorecard import SCORECARD_TABLE, run_quality_checks
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    read_table,
    read_tables,
    silver_reader,
    get_landing_folder,
)
from deckstrata.queries.profiles import STRUCTURAL_NULLS_SQL


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null, orphaned and childless keys in each report model relationship."""
    return check_model_relationships(read_tables(spark, data_dir, *RELATED_TABLES))


RELATIONSHIP_CHECK_SQL = sql.union_all(
    f"""WITH parent AS (SELECT {parent} AS key FROM {parent.split(".")[0]}),
             child AS (SELECT {child} AS key FROM {child.split(".")[0]})
        SELECT '{child}' AS relationship,
            (SELECT count(key) FROM (SELECT key FROM parent GROUP BY key HAVING count(*) > 1))
                AS repeated_parent_keys,
            (SELECT count(*) - count(key) FROM parent) AS null_parent_keys,
            (SELECT count(*) - count(key) FROM child) AS null_child_keys,
            (SELECT count(key) FROM child ANTI JOIN parent USING (key)) AS orphan_children,
            (SELECT count(key) FROM parent ANTI JOIN child USING (key)) AS childless_parents,
            (SELECT count(DISTINCT key) = count(*) FROM parent) AS is_one_side"""
    for child, parent in {
        "spawnables.card_id": "cards.card_id",
        "spawnables.child_card_id": "cards.card_id",
        "exile.card_id": "cards.card_id",
        "exile.exile_card_id": "cards.card_id",
        "synergy_combo_rules.first_tag": "synergy_tag_rules.tag_name",
    }.items()
)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine child rows dropped by the Gold joins and count them by card and reason."""
    tables = read_tables(spark, data_dir, "cards", "spawnables", "exile")
    return audit_join_losses(tables, Lakehouse.scratch(spark).quarantine)


JOIN_LOSS_AUDIT_SQL = """
    SELECT child_table, child.card_id,
           CASE WHEN child.card_id IS NULL THEN 'null_key'
                WHEN cards.card_id IS NULL THEN 'unknown_card'
                WHEN is_spawnable IS NULL THEN 'flag_null' ELSE 'flag_false' END AS reason,
           count(*) AS lost_rows
    FROM (SELECT 'spawnables' AS child_table, card_id FROM spawnables
          UNION ALL SELECT 'exile', card_id FROM exile) child
    LEFT JOIN cards ON cards.card_id = child.card_id
    WHERE cards.card_id IS NULL OR (child_table = 'spawnables' AND is_spawnable IS NOT TRUE)
    GROUP BY ALL"""


def card_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards whose flags contradict their stats or children, one row per violated rule."""
    return find_flag_violations(**read_tables(spark, data_dir, "cards", "spawnables"))


CARD_FLAG_VIOLATIONS_SQL = sql.union_all(
    f"SELECT card_id, '{rule}' AS rule_name, card_name FROM cards {violation_clause}"
    for rule, violation_clause in {
        "veteran_without_stats": """WHERE is_veteran AND (veteran_cost_to_operate IS NULL
            OR veteran_attack IS NULL OR veteran_hit_point IS NULL)""",
        "stats_without_veteran": """WHERE NOT is_veteran AND (
            coalesce(veteran_cost_to_operate, veteran_attack, veteran_hit_point) IS NOT NULL
            OR coalesce(veteran_keywords, veteran_effect) IS NOT NULL)""",
        "spawnable_without_children": "ANTI JOIN spawnables USING (card_id) WHERE is_spawnable",
        "children_without_flag": "SEMI JOIN spawnables USING (card_id) WHERE NOT is_spawnable",
        "null_flag": """WHERE is_veteran IS NULL OR is_permanent_pool IS NULL
            OR is_spawnable IS NULL OR is_forecastable IS NULL""",
    }.items()
)


def duplicate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate cards, each with the lowest id in its duplicate group."""
    return find_duplicate_cards(read_table(spark, data_dir, "cards"))


DUPLICATE_CARDS_SQL = f"""
    SELECT card_id, card_name, min(card_id) OVER copies AS first_card_id,
           count(*) OVER copies AS group_size
    FROM (SELECT card_id, card_name, struct_pack(*COLUMNS(* EXCLUDE (card_id))) AS content
          FROM {sql.SILVER["cards"]})
    WINDOW copies AS (PARTITION BY content)
    QUALIFY group_size > 1"""


def repeated_spawn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parents with duplicate child rows, along with their distinct row counts."""
    return find_duplicate_children(read_table(spark, data_dir, "spawnables"))


REPEATED_SPAWN_ROWS_SQL = f"""
    SELECT raw.card_id, row_count, distinct_raw_rows, distinct_silver_rows, most_copies
    FROM (SELECT card_id, count(*) AS distinct_raw_rows
          FROM (SELECT DISTINCT * FROM spawnables) GROUP BY card_id) raw
    JOIN (SELECT card_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_silver_rows,
                 max(copies) AS most_copies
          FROM (SELECT *, count(*) AS copies FROM {sql.SILVER["spawnables"]} GROUP BY ALL)
          GROUP BY card_id) narrowed ON raw.card_id IS NOT DISTINCT FROM narrowed.card_id
    WHERE most_copies > 1"""


def spawn_copy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child cards whose denormalised values in spawnables differ from the catalogue."""
    return find_denormalised_mismatches(
        **read_tables(spark, data_dir, "cards", "spawnables")
    )


SPAWN_COPY_MISMATCH_SQL = sql.union_all(
    f"""SELECT child_card_id, '{spawn_column}' AS column_name, count(*) AS compared_rows,
               count(*) FILTER ({spawn_column} IS DISTINCT FROM {card_column}) AS differing_rows
        FROM spawnables JOIN cards ON cards.card_id = child_card_id
        GROUP BY child_card_id HAVING differing_rows > 0"""
    for spawn_column, card_column in {
        "spawn_card_name": "card_name",
        "spawn_card_type": "card_type",
        "spawn_keywords": "keywords",
        "spawn_card_cost": "cost_to_play",
        "spawn_cost_to_operate": "cost_to_operate",
        "spawn_attack": "attack",
        "spawn_hit_point": "hit_point",
        "spawn_card_effect": "card_effect",
    }.items()
)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistently spelled labels, each with its most frequent spelling."""
    return find_label_variants(read_table(spark, data_dir, "cards"))


LABEL_VARIANTS_SQL = """
    SELECT *, first(spelling) OVER (forms ORDER BY card_count DESC, spelling) AS main_spelling
    FROM (SELECT column_name, spelling, trim(lower(spelling), ' ') AS plain_form,
                 count(*) AS card_count
          FROM cards UNPIVOT (spelling FOR column_name IN
               (card_type, card_nation, card_rarity, card_sub_type, status, expansion))
          GROUP BY ALL)
    WINDOW forms AS (PARTITION BY column_name, plain_form)
    QUALIFY count(*) OVER forms > 1"""


def conformed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver cards with each label normalised to its most frequent spelling."""
    return with_conformed_labels(silver_reader(spark, data_dir)("cards"))


_MAIN_SPELLINGS = ", ".join(
    f"""coalesce((SELECT main_spelling FROM variants
                  WHERE column_name = '{name}' AND spelling = {name}), {name}) AS {name}"""
    for name in (
        "card_type",
        "card_nation",
        "card_rarity",
        "card_sub_type",
        "status",
        "expansion",
    )
)
CONFORMED_LABELS_SQL = f"""
    WITH variants AS ({LABEL_VARIANTS_SQL})
    SELECT * REPLACE ({_MAIN_SPELLINGS}) FROM {sql.SILVER["cards"]}"""


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks, publish their findings and return the violation count and rate per check."""
    lakehouse = Lakehouse.scratch(spark)
    run_quality_checks(
        get_landing_folder(spark, data_dir).read, lakehouse.audit, lakehouse.quarantine
    )
    return lakehouse.audit.read(SCORECARD_TABLE)


QUALITY_SCORECARD_SQL = sql.union_all(
    f"""SELECT *, faults / nullif(table_rows, 0) AS faults_per_row
        FROM (SELECT '{check}' AS check_name, '{table}' AS table_name,
                     coalesce((SELECT {count_sql}), 0)::BIGINT AS faults,
                     {sql.row_count(table)} AS table_rows)"""
    for (table, check), count_sql in {
        ("cards", "repeated_card_ids"): """count(card_id)
            FROM (SELECT card_id FROM cards GROUP BY card_id HAVING count(*) > 1)""",
        ("cards", "null_card_ids"): "count(*) - count(card_id) FROM cards",
        **{
            (
                table,
                f"unknown_{table}_{key}",
            ): f"""count(child.{key})
                FROM {table} child ANTI JOIN {parent} parent ON child.{key} = parent.{parent_key}"""
            for table, key, parent, parent_key in (
                ("spawnables", "card_id", "cards", "card_id"),
                ("spawnables", "child_card_id", "cards", "card_id"),
                ("exile", "card_id", "cards", "card_id"),
                ("exile", "exile_card_id", "cards", "card_id"),
                ("synergy_combo_rules", "first_tag", "synergy_tag_rules", "tag_name"),
            )
        },
        ("cards", "unexplained_veteran_values"): f"""sum(unexpected_count)
            FROM ({STRUCTURAL_NULLS_SQL})""",
        ("cards", "broken_flag_rules"): f"count(*) FROM ({CARD_FLAG_VIOLATIONS_SQL})",
        ("cards", "surplus_cards"): f"""count(*) - count(DISTINCT first_card_id)
            FROM ({DUPLICATE_CARDS_SQL})""",
        ("cards", "misspelled_labels"): f"""sum(card_count)
            FROM ({LABEL_VARIANTS_SQL}) WHERE spelling != main_spelling""",
        ("spawnables", "surplus_spawn_rows"): f"""count(*) - count(DISTINCT narrowed)
            FROM {sql.SILVER["spawnables"]} narrowed""",
        ("spawnables", "miscopied_spawn_values"): f"""sum(differing_rows)
            FROM ({SPAWN_COPY_MISMATCH_SQL})""",
        (
            "spawnables",
            "lost_spawn_rows",
        ): f"""count(*) - {sql.row_count(sql.GOLD["spawn_chain"])}
            FROM spawnables""",
        (
            "exile",
            "lost_exile_rows",
        ): f"""count(*) - {sql.row_count(sql.GOLD["exile_data"])}
            FROM exile""",
    }.items()
)


def legacy_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy snapshot cast to the declared types, listing each row's invalid columns."""
    lakehouse = Lakehouse.scratch(spark)
    repair_legacy_snapshot(lakehouse, read_table(spark, data_dir, "cards_legacy"))
    return lakehouse.silver.read(LEGACY_TABLE)


_WIDENED = {
    name: (
        f"CASE WHEN {name} IN (0, 1) THEN {name} = 1 END"
        if name.startswith("is_")
        else f"CASE WHEN {name} = trunc({name}) THEN try_cast({name} AS INT) END"
    )
    for name in (
        "cost_to_play",
        "cost_to_operate",
        "attack",
        "hit_point",
        "is_veteran",
        "veteran_cost_to_operate",
        "veteran_attack",
        "veteran_hit_point",
        "is_permanent_pool",
        "is_spawnable",
    )
}
_BAD_COLUMNS = ", ".join(
    f"CASE WHEN NOT isnan({name}::DOUBLE) AND {cast_sql} IS NULL THEN '{name}' END"
    for name, cast_sql in _WIDENED.items()
)
LEGACY_SNAPSHOT_REPAIR_SQL = f"""
    SELECT * EXCLUDE (card_image_path, veteran_image_path, created_date, modified_date, flavor_text)
             REPLACE ({", ".join(f"{cast_sql} AS {name}" for name, cast_sql in _WIDENED.items())}),
           NULL::BOOLEAN AS is_forecastable,
           make_timestamp(created_date // 1000 - (created_date % 1000 < 0)::INT) AS created_date,
           make_timestamp(modified_date // 1000 - (modified_date % 1000 < 0)::INT) AS modified_date,
           nullif(concat_ws(',', {_BAD_COLUMNS}), '') AS bad_columns
    FROM cards_legacy"""
