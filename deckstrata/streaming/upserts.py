"""Streaming upserts that track the latest version of each card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckstrata.plans.edits import (
    CURRENT_TABLE,
    VERSION_ORDER,
    VersionedCatalogue,
    latest_versions,
    versions_from_edits,
    versions_from_export,
)
from deckstrata.plans.keyed import KeyedTable
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.schema import CARD_EDIT_SCHEMA, CARD_KEY
from deckstrata.sources.layer import Layer
from deckstrata.sources.scratch import Stored, store
from deckstrata.streaming.inbox import FileStreamSource
from deckstrata.streaming.totals import RunningTotals

NATION_COUNTS_TABLE = "nation_counts_live"


def upsert_current_cards(
    lakehouse: Lakehouse, source: FileStreamSource
) -> StreamingQuery:
    """Upsert incoming edits into Silver ``cards_current``, however late they arrive.

    The target table holds the state, and replaying a batch is idempotent.
    """
    catalogue = VersionedCatalogue(lakehouse.silver, CURRENT_TABLE)
    versions_df = versions_from_edits(source.stream(lakehouse.spark, CARD_EDIT_SCHEMA))
    return source.for_each_batch(
        versions_df,
        lakehouse.checkpoint_of(CURRENT_TABLE),
        lambda batch_df, _: catalogue.upsert(latest_versions(batch_df)),
    )


def maintain_nation_counts(
    lakehouse: Lakehouse, source: FileStreamSource, cards_df: DataFrame
) -> StreamingQuery:
    """Update ``nation_counts_live`` as edits insert cards, change their nation or delete them.

    ``cards_df`` is the raw export used as the initial snapshot. It is read only on the first run.
    """
    counts = NationCounts(lakehouse.reports)
    counts.start_from(cards_df)
    versions_df = versions_from_edits(source.stream(lakehouse.spark, CARD_EDIT_SCHEMA))
    tracked_df = versions_df.select(*NationCounts.TRACKED)
    return source.for_each_batch(
        tracked_df, lakehouse.checkpoint_of(NATION_COUNTS_TABLE), counts.apply
    )


class NationCounts:
    """Card and veteran counts per nation, updated incrementally from each batch's deltas.

    A narrow state table tracks the nation each card is currently counted under.
    """

    TRACKED = (CARD_KEY, "card_nation", "is_veteran", *VERSION_ORDER, "is_deleted")

    def __init__(self, layer: Layer):
        self.totals = RunningTotals(layer, NATION_COUNTS_TABLE, "card_nation")
        self.counted = KeyedTable(
            layer, f"{NATION_COUNTS_TABLE}_cards", CARD_KEY, VERSION_ORDER
        )

    def start_from(self, cards_df: DataFrame) -> None:
        """Initialize the counts from a full export, unless they already exist."""
        if not self.totals.exists():
            versions_df = versions_from_export(cards_df).select(*self.TRACKED)
            self.counted.upsert(versions_df)
            self.totals.add(
                _compute_count_deltas(versions_df.withColumn("weight", F.lit(1))),
                batch_id=-1,
            )

    def apply(self, versions_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Safe to retry after a failure at any point."""
        latest = store(latest_versions(versions_df.select(*self.TRACKED)))
        if not self.totals.include(batch_id):
            self.totals.add(_compute_count_deltas(self._moves(latest)), batch_id)
        self.counted.upsert(latest.rows)

    def _moves(self, latest: Stored) -> DataFrame:
        """Return a changelog with weight 1 for each newer version and -1 for any it replaces."""
        order_sql = f"struct({', '.join(VERSION_ORDER)})"
        state_sql = f"struct({order_sql} AS age, card_nation, is_veteran, is_deleted)"
        incoming_df = latest.rows.selectExpr(CARD_KEY, f"{state_sql} AS new")
        existing_df = self.counted.rows_of(latest).selectExpr(
            CARD_KEY, f"{state_sql} AS old"
        )
        return (
            incoming_df.join(existing_df, CARD_KEY, "left")
            .filter("old IS NULL OR new.age > old.age")
            .selectExpr("stack(2, new, 1, old, -1) AS (card, weight)")
            .select("card.*", "weight")
        )


def _compute_count_deltas(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter("NOT is_deleted").selectExpr(
        "card_nation",
        "weight AS card_count",
        "IF(is_veteran, weight, 0) AS veteran_count",
    )
