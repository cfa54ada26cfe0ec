"""Data quality checks for the child tables that reference the catalogue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.enrich import join_children
from deckstrata.operators.frequent import frequent_values
from deckstrata.operators.integrity import check_relationships, count_duplicates
from deckstrata.operators.projection import union_with_label
from deckstrata.operators.skew import lookup_join
from deckstrata.plans.silver import SILVER_RULES
from deckstrata.schema import CARD_KEY
from deckstrata.session import map_concurrently
from deckstrata.sources.layer import Layer
from deckstrata.sources.parquet import rebalance_for_write
from deckstrata.sources.scratch import store

# Report model relationships: maps each parent key to the foreign keys that reference it.
RELATIONSHIPS = {
    "cards.card_id": (
        "spawnables.card_id",
        "spawnables.child_card_id",
        "exile.card_id",
        "exile.exile_card_id",
    ),
    "synergy_tag_rules.tag_name": ("synergy_combo_rules.first_tag",),
}
RELATED_TABLES = (
    "cards",
    "spawnables",
    "exile",
    "synergy_tag_rules",
    "synergy_combo_rules",
)

# Child tables that Gold joins to the catalogue, mapped to the flag required on the parent card.
JOINED_CHILDREN = {"spawnables": "is_spawnable", "exile": None}
NULL_KEY = "null_key"

# Denormalised spawnables columns, mapped to their source columns on the child card.
DENORMALISED_COLUMNS = {
    "spawn_card_name": "card_name",
    "spawn_card_type": "card_type",
    "spawn_keywords": "keywords",
    "spawn_card_cost": "cost_to_play",
    "spawn_cost_to_operate": "cost_to_operate",
    "spawn_attack": "attack",
    "spawn_hit_point": "hit_point",
    "spawn_card_effect": "card_effect",
}


def check_model_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each relationship for unique, non-null parent keys and referential integrity."""

    def select_key(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables[table].select(column)

    checks = {
        parent: check_relationships(
            select_key(parent), {child: select_key(child) for child in children}
        )
        for parent, children in RELATIONSHIPS.items()
    }
    return union_with_label(checks, "parent_key").drop("parent_key")


def find_unmatched_parents(
    cards: DataFrame, children: DataFrame, flag: str | None = None
) -> DataFrame:
    """Count child rows dropped by a join to cards filtered on ``flag``, by card id and reason."""
    is_eligible = F.lit(True) if flag is None else F.col(flag)
    parents = cards.select(
        CARD_KEY, F.lit(True).alias("is_known"), is_eligible.alias("is_admitted")
    )
    reason = (
        F.when(F.col(CARD_KEY).isNull(), NULL_KEY)
        .when(F.col("is_known").isNull(), "unknown_card")
        .when(F.col("is_admitted").isNull(), "flag_null")
        .when(~F.col("is_admitted"), "flag_false")
    )
    return (
        children.groupBy(CARD_KEY)
        .agg(F.count("*").alias("lost_rows"))
        .join(parents, CARD_KEY, "left")
        .select(CARD_KEY, reason.alias("reason"), "lost_rows")
        .filter(F.col("reason").isNotNull())
    )


def audit_join_losses(tables: Mapping[str, DataFrame], quarantine: Layer) -> DataFrame:
    """Quarantine child rows dropped by the Gold joins and count them by card and reason.

    Unmatched ids are computed from the key columns alone. If that set is small enough, the full
    rows are then selected without a shuffle.
    """

    def audit_table(table: str) -> DataFrame:
        children = tables[table]
        unmatched = store(
            find_unmatched_parents(tables["cards"], children, JOINED_CHILDREN[table])
        )
        joined = lookup_join(
            children,
            unmatched.rows.drop("lost_rows"),
            CARD_KEY,
            unmatched.row_count,
            "left",
        )
        reason = F.when(F.col(CARD_KEY).isNull(), NULL_KEY).otherwise(F.col("reason"))
        rejected = joined.withColumn("reason", reason).filter("reason IS NOT NULL")
        quarantine.publish(table, rebalance_for_write(rejected))
        return unmatched.rows

    return union_with_label(
        map_concurrently(quarantine.spark, audit_table, JOINED_CHILDREN), "child_table"
    )


def find_duplicate_children(spawnables: DataFrame) -> DataFrame:
    """Find parents with duplicate child rows on the Silver columns; Silver does not deduplicate."""
    silver_columns = SILVER_RULES["spawnables"].apply(spawnables).columns
    return (
        count_duplicates(spawnables, CARD_KEY, silver_columns)
        .filter(F.col("most_copies") > 1)
        .withColumnsRenamed(
            {
                "distinct_rows": "distinct_raw_rows",
                "distinct_kept_rows": "distinct_silver_rows",
            }
        )
    )


def find_denormalised_mismatches(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Count spawn rows that differ from the catalogue, by child card and denormalised column."""
    denormalised = spawnables.select("child_card_id", *DENORMALISED_COLUMNS).dropna(
        subset="child_card_id"
    )
    source_cards = cards.select(
        F.col(CARD_KEY).alias("child_card_id"), *DENORMALISED_COLUMNS.values()
    )
    mismatch_counts = [
        F.expr(f"count_if(NOT {spawn_column} <=> {card_column}) AS {spawn_column}")
        for spawn_column, card_column in DENORMALISED_COLUMNS.items()
    ]
    return (
        join_children(source_cards, denormalised, "child_card_id")
        .groupBy("child_card_id")
        .agg(F.count("*").alias("compared_rows"), *mismatch_counts)
        .unpivot(
            ["child_card_id", "compared_rows"], None, "column_name", "differing_rows"
        )
        .filter(F.col("differing_rows") > 0)
        .select("child_card_id", "column_name", "compared_rows", "differing_rows")
    )


def find_hot_parents(
    children: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: card ids making up at least ``min_share`` of a child table's non-null keys."""
    hot_keys = {
        table: frequent_values(
            df.filter(F.col(CARD_KEY).isNotNull()), F.col(CARD_KEY), min_share
        )
        for table, df in children.items()
    }
    return union_with_label(hot_keys, "table_name").select(
        "table_name", F.col("value").alias(CARD_KEY), "table_rows", "estimated_rows"
    )
