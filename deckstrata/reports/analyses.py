"""Analyses beyond the three visuals, materialized as tables for downstream reports."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from deckstrata.models.archetypes import cluster_units
from deckstrata.models.fair_cost import fair_costs
from deckstrata.models.type_fill import predict_types
from deckstrata.quality.catalogue import with_conformed_labels
from deckstrata.reports import children, nations, spawn_graph, synergy
from deckstrata.session import map_concurrently
from deckstrata.sources.layer import Layer


class Analysis(NamedTuple):
    """An analysis function and the names of its Gold input tables, in argument order."""

    compute: Callable[..., DataFrame]
    tables: Sequence[str]


ANALYSES = {
    "conformed_labels": Analysis(with_conformed_labels, ["cards"]),
    "dominant_nation": Analysis(nations.largest_nation, ["cards"]),
    "veteran_concentration": Analysis(nations.veteran_lift, ["cards"]),
    "catalogue_slices": Analysis(nations.slicer_totals, ["cards"]),
    "spawn_profile_by_nation": Analysis(
        children.spawn_profile, ["cards", "spawnables"]
    ),
    "top_spawners": Analysis(children.busiest_spawners, ["cards", "spawnables"]),
    "exile_usage": Analysis(children.exile_lending, ["cards", "exile"]),
    "card_synergy_tags": Analysis(synergy.card_tags, ["cards", "synergy_tag_rules"]),
    "tag_rule_usage": Analysis(synergy.rule_usage, ["cards", "synergy_tag_rules"]),
    "synergy_combo_counts": Analysis(
        synergy.combo_pair_counts, ["cards", "synergy_tag_rules", "synergy_combo_rules"]
    ),
    "rotation_impact": Analysis(spawn_graph.rotation_risks, ["cards", "spawnables"]),
    "spawn_descendants": Analysis(spawn_graph.descendants, ["cards", "spawnables"]),
    "spawn_families": Analysis(spawn_graph.families, ["cards", "spawnables"]),
    "spawn_loops": Analysis(spawn_graph.endless_spawners, ["cards", "spawnables"]),
    "card_cost_model": Analysis(fair_costs, ["cards"]),
    "card_type_fill": Analysis(predict_types, ["cards"]),
    "card_archetypes": Analysis(cluster_units, ["cards"]),
}


def refresh_analyses(
    gold: Layer, reports: Layer, names: Sequence[str] = tuple(ANALYSES)
) -> None:
    """Recompute the named analyses from Lakehouse or Warehouse Gold and publish them together."""

    def run_analysis(name: str) -> DataFrame:
        analysis = ANALYSES[name]
        return analysis.compute(*map(gold.read, analysis.tables))

    reports.publish_all(map_concurrently(reports.spark, run_analysis, names))
