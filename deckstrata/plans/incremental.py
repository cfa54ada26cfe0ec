"""Extract changed cards incrementally and merge full exports into a tracked catalogue."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.compare import pair_by_key
from deckstrata.operators.merge import merge_export, init_tracking
from deckstrata.operators.projection import select_columns
from deckstrata.schema import AUDIT_COLUMNS, CARD_ATTRIBUTES, CARD_COLUMNS, CARD_KEY
from deckstrata.sources.bucketed import BucketedTable
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.layer import Layer

CHANGES_TABLE = "card_changes"
WATERMARK_TABLE = "card_changes_mark"
TRACKED_TABLE = "cards_tracked"


def changed_since_predicate(watermark: str | None) -> str:
    """Build a predicate for rows changed at or after the watermark, or with no audit timestamps.

    It uses standard SQL on bare columns, so it can be pushed down to Parquet or the source database.
    """
    if watermark is None:
        return "1 = 1"
    return (
        f"created_date >= '{watermark}' OR modified_date >= '{watermark}'"
        " OR (created_date IS NULL AND modified_date IS NULL)"
    )


def read_watermark(batch_folder: LandingFolder) -> str | None:
    """Return the latest audit timestamp covered by the folder's batches, if any."""
    if batch_folder.standing_run(WATERMARK_TABLE) is None:
        return None
    return batch_folder.read(WATERMARK_TABLE).selectExpr("string(mark)").first()[0]


def extract_changed_cards(
    read_cards: Callable[[str], DataFrame], batch_folder: LandingFolder
) -> DataFrame:
    """Write the cards that changed since the last run as one batch, and return it.

    ``read_cards`` reads the raw cards matching a SQL predicate, pushing the filter down to the
    source. The watermark advances only after the batch is written, so if a run fails in between,
    its rows are extracted again. Keep ``batch_folder`` separate from the full snapshots.
    """
    watermark = read_watermark(batch_folder)
    run = batch_folder.start_run()
    changed_df = read_cards(changed_since_predicate(watermark)).withColumn(
        "changed_at", F.greatest(*AUDIT_COLUMNS)
    )
    batch_folder.write(
        CHANGES_TABLE, select_columns(changed_df, [*CARD_COLUMNS, "changed_at"]), run
    )

    batch_df = batch_folder.read(CHANGES_TABLE)
    new_watermark = F.greatest(
        F.max("changed_at"), F.lit(watermark).cast("timestamp_ntz")
    )
    batch_folder.write(WATERMARK_TABLE, batch_df.agg(new_watermark.alias("mark")), run)
    return batch_df


def find_missed_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the changes between two raw exports that a watermark-based extract would miss.

    These are deletes, and updates or inserts timestamped before the previous export's watermark.
    Their count indicates how often a full export is still needed.
    """
    watermark = previous_df.select(F.max(F.greatest(*AUDIT_COLUMNS))).scalar()
    timestamped_dfs = [
        df.select(*CARD_COLUMNS, F.greatest(*AUDIT_COLUMNS).alias("changed_at"))
        for df in (previous_df, current_df)
    ]
    is_missed = F.col("new").isNull() | (F.col("new.changed_at") < watermark)
    return (
        pair_by_key(*timestamped_dfs, CARD_KEY, CARD_ATTRIBUTES)
        .filter(F.col("change").isNotNull() & is_missed)
        .selectExpr(
            CARD_KEY,
            "change AS change_kind",
            "IF(new IS NULL, old.card_name, new.card_name) AS card_name",
            "new.changed_at",
        )
    )


def merge_catalogue(silver: Layer, cards: DataFrame, run_date: date) -> None:
    """Merge a full export into ``cards_tracked``, soft-deleting missing cards as inactive rows.

    The table is bucketed by card ID, so only the export is shuffled.
    """
    export_df = select_columns(cards, CARD_COLUMNS)
    tracked_table = BucketedTable(silver, TRACKED_TABLE, CARD_KEY)
    if tracked_table.exists():
        tracked_table.rewrite(
            merge_export(tracked_table.read(), export_df, CARD_KEY, run_date)
        )
    else:
        tracked_table.create(init_tracking(export_df, run_date))
