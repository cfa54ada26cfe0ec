"""Profiling queries for the raw tables: null counts, drift and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.operators.drift import null_drift
from deckstrata.operators.profiling import distinct_estimates, null_counts
from deckstrata.operators.projection import union_with_label, with_null_flags
from deckstrata.quality.catalogue import (
    catalogue_drift,
    stat_percentiles,
    check_veteran_nulls,
)
from deckstrata.quality.children import find_hot_parents
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import read_table, read_tables, silver_reader

FLAGGED_COLUMNS = ("card_nation", "attack", "keywords", "is_veteran", "veteran_attack")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each column in the raw catalogue."""
    return null_counts(read_table(spark, data_dir, "cards"))


NULL_PROFILE_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM cards"


def structural_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each veteran column's nulls by ``is_veteran``, and values inconsistent with it."""
    return check_veteran_nulls(read_table(spark, data_dir, "cards"))


STRUCTURAL_NULLS_SQL = f"""
    SELECT column_name, is_veteran, count(*) AS row_count, count(*) - count(cell) AS null_count,
           null_count / row_count AS null_share,
           CASE is_veteran WHEN true THEN null_count WHEN false THEN count(cell) END
               AS unexpected_count
    FROM {sql.build_unpivot_sql("cards")} JOIN cards ON card_id = key
    WHERE column_name LIKE 'veteran%' AND column_name != 'veteran_image_path'
    GROUP BY column_name, is_veteran"""


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver cards with a null indicator for each column in ``FLAGGED_COLUMNS``."""
    return with_null_flags(silver_reader(spark, data_dir)("cards"), FLAGGED_COLUMNS)


NULL_FLAGS_SQL = f"""
    SELECT *, card_nation IS NULL AS card_nation_is_null, attack IS NULL AS attack_is_null,
           keywords IS NULL AS keywords_is_null, is_veteran IS NULL AS is_veteran_is_null,
           veteran_attack IS NULL AS veteran_attack_is_null
    FROM {sql.SILVER["cards"]}"""


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates in the last two exports to detect columns that are no longer populated."""
    previous, current = read_tables(spark, data_dir, "cards_previous", "cards").values()
    return null_drift(previous, current, "card_id")


NULL_RATE_DRIFT_SQL = f"""
    SELECT column_name, earlier.null_count AS previous_nulls, later.null_count AS current_nulls,
           earlier.null_count / nullif(earlier.row_count, 0) AS previous_share,
           later.null_count / nullif(later.row_count, 0) AS current_share,
           coalesce(emptied, 0) AS became_null, coalesce(filled, 0) AS became_filled
    FROM {sql.columns("cards_previous")} earlier
    JOIN {sql.columns("cards")} later USING (column_name)
    LEFT JOIN (
        SELECT column_name, count(was.cell) FILTER (now.cell IS NULL) AS emptied,
               count(now.cell) FILTER (was.cell IS NULL) AS filled
        FROM {sql.build_unpivot_sql("cards_previous")} was
        JOIN {sql.build_unpivot_sql("cards")} now USING (key, column_name)
        GROUP BY column_name) USING (column_name)"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy and current catalogue schemas, flagging changes that affect Silver."""
    return catalogue_drift(
        *read_tables(spark, data_dir, "cards_legacy", "cards").values()
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
    SELECT *, drift != 'same' AND coalesce(new_position <= 23, false) AS affects_silver
    FROM (SELECT column_name,
                 was.column_position AS old_position, now.column_position AS new_position,
                 was.data_type AS old_type, now.data_type AS new_type,
                 was.row_count - was.null_count AS old_filled,
                 now.row_count - now.null_count AS new_filled,
                 CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
                      WHEN old_type != new_type THEN 'retyped' ELSE 'same' END AS drift
          FROM {sql.columns("cards_legacy")} was
          FULL JOIN {sql.columns("cards")} now USING (column_name))"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and approximate distinct counts per column of ``cards`` and ``spawnables``."""
    tables = read_tables(spark, data_dir, "cards", "spawnables")
    return union_with_label(
        {name: distinct_estimates(df) for name, df in tables.items()}, "table_name"
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of stats and effect text length per card type to spot outliers early."""
    return stat_percentiles(read_table(spark, data_dir, "cards"))


APPROX_STAT_QUANTILES_SQL = """
    WITH ranked AS (
        SELECT *, row_number() OVER (series ORDER BY value) AS place,
               count(*) OVER series AS value_count
        FROM (SELECT card_type, cost_to_play, cost_to_operate, attack, hit_point,
                     length(card_effect)::INT AS effect_length FROM cards)
        UNPIVOT (value FOR measure_name IN (COLUMNS(* EXCLUDE (card_type))))
        WINDOW series AS (PARTITION BY card_type, measure_name))
    SELECT card_type, measure_name, pct, value_count, min(value) AS estimate
    FROM (SELECT *, unnest([25, 50, 75, 99]) AS pct FROM ranked)
    WHERE place * 100 >= pct * value_count GROUP BY ALL"""


def approx_hot_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: cards with at least 1% of a child table's rows, which skew its Gold table."""
    return find_hot_parents(read_tables(spark, data_dir, "spawnables", "exile"))
