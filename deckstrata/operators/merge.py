"""Deduplicate incoming rows and upsert them into existing tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote, quote_all
from deckstrata.operators.compare import pair_by_key

TRACKING_COLUMNS = ("is_active", "last_action", "changed_on")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order_by`` columns, with nulls sorting first.

    Uses an aggregation rather than a window, so each task shuffles at most one row per hot key.
    """
    cols = [name for name in df.columns if name.lower() not in map(str.lower, keys)]
    latest = F.expr(
        f"max_by(struct({quote_all(cols)}), struct({quote_all(order_by)})) AS _latest"
    )
    key_cols = [column(name) for name in keys]
    deduplicated = df.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")
    return deduplicated.selectExpr(*map(quote, df.columns))


def init_tracking(export: DataFrame, run_date: date) -> DataFrame:
    """Add tracking columns to an initial export so it can be the target of ``merge_export``."""
    return export.withColumns(
        {
            "is_active": F.lit(True),
            "last_action": F.lit("inserted"),
            "changed_on": F.lit(run_date),
        }
    )


def merge_export(
    target: DataFrame, export: DataFrame, key: str, run_date: date
) -> DataFrame:
    """Upsert a full export into a tracked table. ``key`` must be non-null and unique in both.

    New keys, including previously deleted ones, are marked 'inserted' and changed keys 'updated'.
    Missing keys are soft-deleted: they keep their values and are marked 'deleted'. All other rows
    are unchanged, so the merge is idempotent.
    """
    value_cols = [
        name for name in target.columns if name not in (key, *TRACKING_COLUMNS)
    ]
    is_active = F.coalesce(F.col("old.is_active"), F.lit(False))
    action = (
        F.when(F.col("change") == "removed", F.when(is_active, "deleted"))
        .when(~is_active, "inserted")
        .when(F.col("change") == "changed", "updated")
    )
    paired = pair_by_key(target, export, key, value_cols).withColumn("action", action)
    return paired.selectExpr(
        quote(key),
        *(
            f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in map(quote, value_cols)
        ),
        "new IS NOT NULL AS is_active",
        "coalesce(action, old.last_action) AS last_action",
        f"IF(action IS NULL, old.changed_on, DATE '{run_date.isoformat()}') AS changed_on",
    )
