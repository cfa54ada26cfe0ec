"""A small synthetic source database for end-to-end job tests."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deckstrata.sources import TableReader
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.layer import Layer
from tests.support.tables import make_raw_df, write_folder

SOURCE = {
    "cards": [
        {
            "card_id": 1,
            "card_nation": "North",
            "is_spawnable": True,
            "is_veteran": True,
        },
        {
            "card_id": 2,
            "card_nation": "South",
            "is_spawnable": False,
            "is_forecastable": True,
        },
        {"card_id": 3, "card_nation": "South", "is_permanent_pool": True},
    ],
    "spawnables": [
        {"card_id": card_id, "spawn_attack": 2} for card_id in (1, 1, 2, 3, 9, None)
    ],
    "forecast": [{"forecast_id": 1}],
    "exile": [{"card_id": card_id, "also_used_by": "East"} for card_id in (2, 9, None)],
    "synergy_tag_rules": [{"rule_id": 1}],
    "synergy_combo_rules": [],
}
NEXT_CARDS = [{"card_id": 9, "card_nation": "West", "is_spawnable": True}]


def make_source_reader(**overrides: DataFrame) -> TableReader:
    """Return a reader for the source tables, with optional per-table overrides."""
    return lambda table: (
        overrides[table] if table in overrides else make_raw_df(table, *SOURCE[table])
    )


def make_landing_folder(folder: Path, **overrides: list[dict]) -> LandingFolder:
    """Create a landing folder containing the source tables, with optional per-table overrides."""
    return LandingFolder(
        SparkSession.active(), write_folder(folder, SOURCE | overrides)
    )


def get_current_versions(layer: Layer) -> dict[str, str]:
    """Return the current version of each table in a layer. Every write changes a table's version."""
    return {table: layer.current_version(table) for table in layer.versions()}
