"""Job that runs all data quality checks and publishes their findings and a summary scorecard."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.projection import union_with_label
from deckstrata.quality import catalogue, children
from deckstrata.session import map_concurrently
from deckstrata.sources import TableReader
from deckstrata.sources.layer import Layer

SCORECARD_TABLE = "quality_scorecard"


class ScorecardMetric(NamedTuple):
    """A metric for ``table``; ``faults`` is SQL for the violation count per ``findings`` row."""

    table: str
    findings: str
    faults: str


def _relationship_metric(
    table: str, relationship: str, count_sql: str
) -> ScorecardMetric:
    return ScorecardMetric(
        table, "relationships", f"IF(relationship = '{relationship}', {count_sql}, 0)"
    )


SCORECARD_METRICS = {
    # Every relationship to cards reports the same parent key counts, so read only one.
    # Duplicate tags are allowed.
    "repeated_card_ids": _relationship_metric(
        "cards", "exile.card_id", "repeated_parent_keys"
    ),
    "null_card_ids": _relationship_metric("cards", "exile.card_id", "null_parent_keys"),
    **{
        f"unknown_{key.replace('.', '_')}": _relationship_metric(
            key.split(".")[0], key, "orphan_children"
        )
        for foreign_keys in children.RELATIONSHIPS.values()
        for key in foreign_keys
    },
    "unexplained_veteran_values": ScorecardMetric(
        "cards", "structural_nulls", "unexpected_count"
    ),
    "broken_flag_rules": ScorecardMetric("cards", "card_flag_violations", "1"),
    "surplus_cards": ScorecardMetric(
        "cards", "duplicate_cards", "IF(card_id = first_card_id, 0, 1)"
    ),
    "misspelled_labels": ScorecardMetric(
        "cards", "label_variants", "IF(spelling = main_spelling, 0, card_count)"
    ),
    "surplus_spawn_rows": ScorecardMetric(
        "spawnables", "repeated_spawn_rows", "row_count - distinct_silver_rows"
    ),
    "miscopied_spawn_values": ScorecardMetric(
        "spawnables", "spawn_copy_mismatch", "differing_rows"
    ),
    "lost_spawn_rows": ScorecardMetric(
        "spawnables", "join_losses", "IF(child_table = 'spawnables', lost_rows, 0)"
    ),
    "lost_exile_rows": ScorecardMetric(
        "exile", "join_losses", "IF(child_table = 'exile', lost_rows, 0)"
    ),
}


def run_quality_checks(
    read_bronze: TableReader, audit: Layer, quarantine: Layer
) -> None:
    """Run all checks, overwrite the findings and scorecard, and quarantine unmatched child rows."""
    tables = map_concurrently(audit.spark, read_bronze, children.RELATED_TABLES)
    cards = tables["cards"]
    spawnables = tables["spawnables"]
    audit.publish_all(
        {
            "structural_nulls": catalogue.check_veteran_nulls(cards),
            "card_flag_violations": catalogue.find_flag_violations(cards, spawnables),
            "duplicate_cards": catalogue.find_duplicate_cards(cards),
            "label_variants": catalogue.find_label_variants(cards),
            "repeated_spawn_rows": children.find_duplicate_children(spawnables),
            "spawn_copy_mismatch": children.find_denormalised_mismatches(
                cards, spawnables
            ),
            "relationships": children.check_model_relationships(tables),
            "join_losses": children.audit_join_losses(tables, quarantine),
        }
    )
    audit.publish(SCORECARD_TABLE, _build_scorecard(audit, tables))


def _build_scorecard(audit: Layer, tables: Mapping[str, DataFrame]) -> DataFrame:
    def compute_metric(metric: ScorecardMetric) -> DataFrame:
        violations = audit.read(metric.findings).select(
            F.lit(metric.table).alias("table_name"),
            F.expr(f"coalesce(sum({metric.faults}), 0) AS faults"),
        )
        return violations.withColumn(
            "table_rows", tables[metric.table].select(F.count("*")).scalar()
        )

    metrics = union_with_label(
        {name: compute_metric(metric) for name, metric in SCORECARD_METRICS.items()},
        "check_name",
    )
    return metrics.withColumn("faults_per_row", F.try_divide("faults", "table_rows"))
