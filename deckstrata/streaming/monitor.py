"""Streaming null check for incoming edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deckstrata.plans.keyed import KeyedTable
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.schema import CARD_EDIT_SCHEMA
from deckstrata.sources.scratch import store
from deckstrata.streaming.inbox import FileStreamSource
from deckstrata.streaming.totals import RunningTotals

MONITOR_TABLE = "edit_nulls_by_day"
MONITORED_COLUMNS = ("card_id", "card_type", "card_nation", "cost_to_play")
LATE_AFTER_HOURS = 24


def monitor_edit_nulls(
    lakehouse: Lakehouse, source: FileStreamSource
) -> StreamingQuery:
    """Incrementally update the audit table ``edit_nulls_by_day``.

    Counts edits, null values and late-shipped edits per edit date, excluding deletes. There is no
    watermark, because edits must be counted on their event date and deduplicated however late they
    arrive. Seen edit IDs are tracked in a table rather than in streaming state.
    """
    totals = RunningTotals(lakehouse.audit, MONITOR_TABLE, "edit_day")
    seen_ids = KeyedTable(
        lakehouse.audit, f"{MONITOR_TABLE}_ids", "edit_id", ["batch_id"]
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments = store(_compute_count_increments(batch_df).distinct())
        if not totals.include(batch_id):
            unseen_df = increments.rows
            if seen_ids.exists():
                unseen_df = unseen_df.join(
                    seen_ids.rows_of(increments), "edit_id", "left_anti"
                )
            totals.add(unseen_df.drop("edit_id"), batch_id)
        seen_ids.upsert(
            increments.rows.selectExpr("edit_id", f"{batch_id}L AS batch_id")
        )

    edits_df = source.stream(lakehouse.spark, CARD_EDIT_SCHEMA)
    return source.for_each_batch(
        edits_df, lakehouse.checkpoint_of(MONITOR_TABLE), update_counts
    )


def _compute_count_increments(edits_df: DataFrame) -> DataFrame:
    """Return each edit's contribution to the daily counts, excluding deletes."""
    metric_conditions = {
        "edit_count": "true",
        **{f"null_{name}": f"{name} IS NULL" for name in MONITORED_COLUMNS},
        "late_count": f"timestampadd(HOUR, -{LATE_AFTER_HOURS}, shipped_at) > modified_date",
    }
    return edits_df.filter("is_deleted IS NOT TRUE").selectExpr(
        "edit_id",
        "CAST(modified_date AS date) AS edit_day",
        *(
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in metric_conditions.items()
        ),
    )
