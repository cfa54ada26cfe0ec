"""Queries for the cost, type and archetype models trained on the card catalogue."""

from pyspark.sql import DataFrame, SparkSession

from deckstrata.models.archetypes import cluster_units
from deckstrata.models.fair_cost import fair_costs
from deckstrata.models.type_fill import predict_types
from deckstrata.queries.inputs import read_table


def card_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's cost with the cost predicted from its stats to find mispriced cards."""
    return fair_costs(read_table(spark, data_dir, "cards"))


def card_type_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every card, as a suggested value where the type is missing."""
    return predict_types(read_table(spark, data_dir, "cards"))


def card_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster units into eight archetypes for use as an additional report slicer."""
    return cluster_units(read_table(spark, data_dir, "cards"))
