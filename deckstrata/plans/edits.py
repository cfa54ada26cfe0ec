"""Apply the card edit feed, handling late, duplicate and out-of-order edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.history import build_version_history
from deckstrata.operators.merge import latest_per_key
from deckstrata.operators.repair import restore_types
from deckstrata.plans.keyed import KeyedTable
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.schema import (
    AUDIT_TYPES,
    CARD_ATTRIBUTES,
    CARD_COLUMNS,
    CARD_KEY,
    CARD_TYPES,
)
from deckstrata.sources.layer import Layer

CURRENT_TABLE = "cards_current"
HISTORY_TABLE = "card_history"
QUARANTINE_TABLE = "card_edits"

# Versions are ordered by timestamp, then by edit ID. Nulls sort first, so a row from a full export,
# which has no edit ID, is superseded by an edit with the same timestamp.
VERSION_ORDER = ("modified_date", "edit_id")

_IS_VALID_EDIT = "card_id IS NOT NULL AND modified_date IS NOT NULL"


def versions_from_edits(edits: DataFrame) -> DataFrame:
    """Convert edits that have a card ID and a timestamp to card versions."""
    return edits.filter(_IS_VALID_EDIT).selectExpr(
        *CARD_COLUMNS, *VERSION_ORDER, "coalesce(is_deleted, false) AS is_deleted"
    )


def versions_from_export(cards: DataFrame) -> DataFrame:
    """Convert a raw full export to card versions with the same schema as those from edits."""
    return restore_types(cards, CARD_TYPES | AUDIT_TYPES).selectExpr(
        *CARD_COLUMNS,
        "modified_date",
        "CAST(NULL AS bigint) AS edit_id",
        "false AS is_deleted",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each card, which may be a tombstone."""
    return latest_per_key(versions, [CARD_KEY], VERSION_ORDER)


class VersionedCatalogue:
    """A card table that applies inserts, updates and deletes at a cost proportional to the batch.

    ``<name>_versions`` holds each card's latest version, and the view ``<name>`` excludes deleted
    cards. Deletes are kept as tombstones so that a late-arriving older edit cannot restore a card.
    Applying edits is idempotent and order-independent.
    """

    def __init__(self, layer: Layer, name: str):
        self.layer = layer
        self.name = name
        self.versions = KeyedTable(layer, f"{name}_versions", CARD_KEY, VERSION_ORDER)

    def read(self) -> DataFrame:
        """Return the current version of every non-deleted card."""
        return self.layer.read(self.name)

    def upsert(self, latest_df: DataFrame) -> None:
        """Upsert a batch with at most one version per card, creating the table if needed."""
        self.versions.upsert(latest_df)
        if not self.layer.exists(self.name):
            versions_table = self.layer.name_of(self.versions.name)
            self.layer.define_view(
                self.name,
                f"SELECT * EXCEPT (is_deleted) FROM {versions_table} WHERE NOT is_deleted",
            )


def seed_catalogue(lakehouse: Lakehouse, cards: DataFrame) -> None:
    """Seed Silver ``cards_current`` with the raw cards from a full export."""
    VersionedCatalogue(lakehouse.silver, CURRENT_TABLE).upsert(
        versions_from_export(cards)
    )


def apply_edits(lakehouse: Lakehouse, edits: DataFrame) -> None:
    """Merge a batch of edits into Silver ``cards_current`` and quarantine the invalid ones."""
    quarantine_edits(lakehouse.quarantine, edits)
    latest_df = latest_versions(versions_from_edits(edits))
    VersionedCatalogue(lakehouse.silver, CURRENT_TABLE).upsert(latest_df)


def quarantine_edits(quarantine: Layer, edits: DataFrame) -> None:
    """Quarantine edits with a null card ID or timestamp, deduplicating redelivered edits."""
    reason = F.when(F.col(CARD_KEY).isNull(), "null_card_id").otherwise(
        "null_modified_date"
    )
    invalid_df = (
        edits.filter(f"NOT ({_IS_VALID_EDIT})").distinct().withColumn("reason", reason)
    )
    if quarantine.exists(QUARANTINE_TABLE):
        invalid_df = invalid_df.join(
            quarantine.read(QUARANTINE_TABLE), "edit_id", "left_anti"
        )
    quarantine.append(QUARANTINE_TABLE, invalid_df)


def card_history(edits: DataFrame) -> DataFrame:
    """Return every version of each card with its validity period (SCD Type 2)."""
    return build_version_history(
        versions_from_edits(edits),
        CARD_KEY,
        CARD_ATTRIBUTES,
        time="modified_date",
        sequence="edit_id",
        deleted="is_deleted",
    )


def build_card_history(silver: Layer, edits: DataFrame) -> None:
    """Rebuild Silver ``card_history`` from the full edit feed."""
    silver.publish(HISTORY_TABLE, card_history(edits))
