"""Queries for rule-based synergy tags and combos."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.queries.inputs import read_tables
from deckstrata.reports.synergy import card_tags, combo_pair_counts, rule_usage


def card_synergy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's synergy tags so reports can slice the catalogue by play style."""
    return card_tags(
        *read_tables(spark, data_dir, "cards", "synergy_tag_rules").values()
    )


_MATCHES = """(
    SELECT card_id, tag_name, rule_id
    FROM (SELECT card_id, match_field, searched FROM cards
          UNPIVOT (searched FOR match_field IN (keywords, card_effect, card_type, card_sub_type)))
    JOIN synergy_tag_rules USING (match_field)
    WHERE tag_name IS NOT NULL AND match_text != ''
      AND contains(lower(searched), lower(match_text)))"""

CARD_SYNERGY_TAGS_SQL = f"""
    SELECT card_id, tag_name, count(*) AS rule_count, min(rule_id) AS first_rule_id
    FROM {_MATCHES} GROUP BY card_id, tag_name"""


def tag_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards matched by each tag rule to find rules that silently match nothing."""
    return rule_usage(
        *read_tables(spark, data_dir, "cards", "synergy_tag_rules").values()
    )


TAG_RULE_USAGE_SQL = f"""
    SELECT rule_id, rules.tag_name, count(card_id) AS card_count,
           CASE WHEN card_count > 0 THEN NULL WHEN rules.tag_name IS NULL THEN 'no_tag'
                WHEN match_field IN ('keywords', 'card_effect', 'card_type', 'card_sub_type')
                THEN if(match_text != '', 'no_match', 'no_text') ELSE 'unknown_field'
           END AS idle_reason
    FROM synergy_tag_rules rules LEFT JOIN {_MATCHES} USING (rule_id)
    GROUP BY rule_id, rules.tag_name, match_field, match_text"""


def synergy_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card pairs that satisfy each combo rule, per nation."""
    tables = read_tables(
        spark, data_dir, "cards", "synergy_tag_rules", "synergy_combo_rules"
    )
    return combo_pair_counts(*tables.values())


SYNERGY_COMBO_COUNTS_SQL = f"""
    WITH holders AS (
        SELECT combo_id, card_nation, card_id, bool_or(tag_name = first_tag) AS has_first,
               bool_or(tag_name = second_tag) AS has_second
        FROM ({CARD_SYNERGY_TAGS_SQL}) JOIN cards USING (card_id)
        JOIN synergy_combo_rules ON tag_name IN (first_tag, second_tag)
        WHERE card_nation IS NOT NULL GROUP BY ALL),
    kinds AS (
        SELECT combo_id, card_nation, count(*) FILTER (has_first AND NOT has_second) AS only_first,
               count(*) FILTER (has_second AND NOT has_first) AS only_second,
               count(*) FILTER (has_first AND has_second) AS shared
        FROM holders GROUP BY ALL)
    SELECT combo_id, card_nation, only_first + shared AS first_cards,
           only_second + shared AS second_cards,
           only_first * only_second + (only_first + only_second) * shared
               + shared * (shared - 1) // 2 AS pair_count
    FROM kinds WHERE pair_count > 0"""
