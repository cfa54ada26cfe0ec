"""Append-only streaming jobs.

Readers see only committed batches, so an interrupted batch that is replayed appears exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deckstrata.operators.enrich import filter_by_flag
from deckstrata.operators.skew import filter_by_keys
from deckstrata.plans.gold import spawn_chain
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.plans.silver import SILVER_RULES
from deckstrata.schema import CARD_EDIT_SCHEMA, CARD_KEY, SPAWNABLE_SCHEMA
from deckstrata.sources.batches import BATCH_COLUMN, BatchLog
from deckstrata.sources.bucketed import BucketedTable
from deckstrata.sources.scratch import store
from deckstrata.streaming.inbox import FileStreamSource

EDITS_TABLE = "card_edits"
LIVE_CHAIN_TABLE = "spawn_chain_live"


def ingest_edits(lakehouse: Lakehouse, source: FileStreamSource) -> StreamingQuery:
    """Append raw edits to Bronze ``card_edits``, including duplicates and invalid records."""
    bronze = lakehouse.bronze
    edits_df = source.stream(lakehouse.spark, CARD_EDIT_SCHEMA)
    bronze.create_schema()
    return source.writer(edits_df, lakehouse.checkpoint_of(EDITS_TABLE)).toTable(
        bronze.name_of(EDITS_TABLE),
        format=bronze.storage.format,
        **bronze.storage.options,
    )


def extend_spawn_chain(
    lakehouse: Lakehouse,
    source: FileStreamSource,
    cards: DataFrame,
    cards_version: str | None = None,
) -> StreamingQuery:
    """Join incoming raw children to Silver cards and append them to Gold ``spawn_chain_live``.

    Spawnable cards are written to a bucketed table at startup, unless it already exists for this
    ``cards_version``. Each micro-batch filters that table to its own parent keys before joining,
    so the card catalogue is never shuffled and skewed parent keys are handled per batch.
    """
    gold = lakehouse.gold
    children_df = SILVER_RULES["spawnables"].apply(
        source.stream(lakehouse.spark, SPAWNABLE_SCHEMA)
    )
    parents_table = BucketedTable(gold, f"{LIVE_CHAIN_TABLE}_parents", CARD_KEY)
    properties = gold.properties(parents_table.name) if parents_table.exists() else {}
    if cards_version is None or properties.get("cards_version") != cards_version:
        parents_table.create(
            filter_by_flag(cards, "is_spawnable"),
            {"cards_version": cards_version or ""},
        )

    batch_log = BatchLog(gold, f"{LIVE_CHAIN_TABLE}_batches")
    if not gold.exists(LIVE_CHAIN_TABLE):
        batch_log.start_anew(cards.join(children_df, CARD_KEY).schema)
        view_sql = (
            f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM {gold.name_of(batch_log.name)}"
        )
        gold.define_view(LIVE_CHAIN_TABLE, view_sql)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parent_ids = store(batch_df.select(CARD_KEY).distinct())
        batch_parents_df = store(
            filter_by_keys(parents_table.read(), parent_ids, CARD_KEY)
        ).rows
        batch_log.append(spawn_chain(batch_parents_df, batch_df), str(batch_id))

    return source.for_each_batch(
        children_df, lakehouse.checkpoint_of(LIVE_CHAIN_TABLE), append_batch
    )
