"""Data quality checks for the card catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.rows import matching_labels
from deckstrata.operators.drift import schema_drift
from deckstrata.operators.integrity import (
    find_duplicates,
    find_spelling_variants,
    normalise_spellings,
)
from deckstrata.operators.profiling import nulls_by_flag
from deckstrata.operators.quantiles import quantiles
from deckstrata.schema import (
    CARD_ATTRIBUTES,
    CARD_COLUMNS,
    CARD_FLAGS,
    CARD_KEY,
    CARD_LABELS,
    CARD_STATS,
    VETERAN_COLUMNS,
    VETERAN_STATS,
)

PERCENTILES = (25, 50, 75, 99)


def _any_column_sql(columns: tuple[str, ...], predicate: str) -> str:
    return "(" + " OR ".join(f"{name} {predicate}" for name in columns) + ")"


# Maps each rule name to the SQL condition that identifies a violation.
FLAG_RULES = {
    "veteran_without_stats": f"is_veteran AND {_any_column_sql(VETERAN_STATS, 'IS NULL')}",
    "stats_without_veteran": f"NOT is_veteran AND {_any_column_sql(VETERAN_COLUMNS, 'IS NOT NULL')}",
    "spawnable_without_children": "is_spawnable AND has_children IS NULL",
    "children_without_flag": "NOT is_spawnable AND has_children",
    "null_flag": _any_column_sql(CARD_FLAGS, "IS NULL"),
}


def find_flag_violations(cards: DataFrame, spawnables: DataFrame) -> DataFrame:
    """Return one row per card and violated flag consistency rule.

    Gold filters rely solely on the flags, so an incorrect flag wrongly includes or excludes a card.
    """
    parents = (
        spawnables.select(CARD_KEY).distinct().withColumn("has_children", F.lit(True))
    )
    return cards.join(parents, CARD_KEY, "left").select(
        CARD_KEY, F.explode(matching_labels(FLAG_RULES)).alias("rule_name"), "card_name"
    )


def check_veteran_nulls(cards: DataFrame) -> DataFrame:
    """Check whether nulls in the veteran columns are consistent with the veteran flag."""
    return nulls_by_flag(cards, "is_veteran", VETERAN_COLUMNS)


def find_duplicate_cards(cards: DataFrame) -> DataFrame:
    """Find cards that match on every Silver column except the id, which inflates counts."""
    duplicates = find_duplicates(cards, CARD_KEY, CARD_ATTRIBUTES, shown=["card_name"])
    return duplicates.withColumnRenamed("first_key", "first_card_id")


def find_label_variants(cards: DataFrame) -> DataFrame:
    """Find labels with inconsistent spellings, which would split a group in the report."""
    return find_spelling_variants(cards, CARD_LABELS).withColumnRenamed(
        "row_count", "card_count"
    )


def with_conformed_labels(cards: DataFrame) -> DataFrame:
    """Normalise each label to its most frequent spelling so that variants group together."""
    return normalise_spellings(cards, CARD_KEY, CARD_LABELS)


def catalogue_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report schema drift between two catalogue snapshots, flagging changes that affect Silver."""
    affects_silver = F.col("column_name").isin(*CARD_COLUMNS) & (
        F.col("drift") != "same"
    )
    return schema_drift(old, new).withColumn("affects_silver", affects_silver)


def stat_percentiles(cards: DataFrame) -> DataFrame:
    """Compute percentiles of the card stats and effect text length for each card type."""
    measures = {name: F.col(name) for name in CARD_STATS}
    measures["effect_length"] = F.length("card_effect")
    percentiles = quantiles(cards, "card_type", measures, PERCENTILES)
    return percentiles.withColumnRenamed("value", "estimate")
