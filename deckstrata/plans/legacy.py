"""Ingest catalogue snapshots from the legacy export script, which widened their column types."""

from pyspark.sql import DataFrame

from deckstrata.operators.repair import repair_types
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.schema import AUDIT_TYPES, CARD_KEY, CARD_TYPES
from deckstrata.sources.parquet import rebalance_for_write

LEGACY_TABLE = "cards_legacy"


def repair_legacy_snapshot(lakehouse: Lakehouse, snapshot: DataFrame) -> None:
    """Write every row to Silver with the declared types, and quarantine invalid rows as received."""
    result = repair_types(snapshot, CARD_TYPES | AUDIT_TYPES, CARD_KEY)
    lakehouse.quarantine.publish(LEGACY_TABLE, rebalance_for_write(result.rejected))
    lakehouse.silver.publish(LEGACY_TABLE, result.repaired)
