"""Update Gold incrementally by replacing only the rows of changed cards.

Gold holds copies of the Silver tables it was derived from. Changed cards are detected by comparing
row hashes between those copies and the current Silver tables. Joins and filters are recomputed only
for those cards; all other rows are carried over unchanged, regardless of how many cards changed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.operators.compare import changes_by_key
from deckstrata.operators.projection import union_with_label
from deckstrata.operators.sieve import sparse_lookup_join
from deckstrata.plans.gold import GOLD_TABLES, gold_table
from deckstrata.plans.gold_runs import record_gold_run
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.schema import CARD_KEY, FLAG_TABLES
from deckstrata.session import map_concurrently
from deckstrata.sources import TableReader
from deckstrata.sources.layer import Layer
from deckstrata.sources.scratch import Stored, store

CHANGE_LIST_TABLE = "gold_changes"

# The Silver source tables of each derived table. All of them share the card ID as join key.
TABLE_DEPENDENCIES = {
    "spawn_chain": ("cards", "spawnables"),
    "exile_data": ("cards", "exile"),
    **dict.fromkeys(FLAG_TABLES, ("cards",)),
}
UPDATED_TABLES = ("cards", "spawnables", "exile", *TABLE_DEPENDENCIES)


class ColumnsChangedError(RuntimeError):
    """Stored rows cannot be carried over, because their table now has other columns."""

    def __init__(self, table: str):
        super().__init__(
            f"the columns of {table} have changed; Gold needs a full build"
        )


class _Update(NamedTuple):
    changes: Stored
    rows: DataFrame


def update_gold(
    lakehouse: Lakehouse,
    run_id: str,
    read_silver: TableReader | None = None,
    tables: Sequence[str] = UPDATED_TABLES,
) -> DataFrame:
    """Apply Silver changes to Gold and return the change list for this call.

    The list has ``table_name``, ``card_id``, ``rows_removed``, ``rows_added`` and ``rows_after``.
    It is appended to the ``gold_changes`` audit table under ``run_id`` before the new versions are
    published, so it survives failures and reruns. Unchanged tables are not rewritten, and nothing
    is published unless all writes succeed.

    ``tables`` must include every existing table derived from a table it lists. Silver tables that
    are not listed are assumed to be unchanged.
    """
    spark, gold = lakehouse.spark, lakehouse.gold
    read_silver = read_silver or lakehouse.silver.read
    existing_dfs = gold.read_all(tables)

    copy_updates = map_concurrently(
        spark,
        lambda table: _update_copy(table, existing_dfs[table], read_silver(table)),
        [table for table in tables if table not in TABLE_DEPENDENCIES],
    )
    derived_updates = map_concurrently(
        spark,
        lambda table: _update_derived(
            table, existing_dfs[table], read_silver, copy_updates
        ),
        [table for table in tables if table in TABLE_DEPENDENCIES],
    )
    updates = copy_updates | derived_updates
    changes_df = union_with_label(
        {table: update.changes.rows for table, update in updates.items()}, "table_name"
    )

    new_versions = gold.write_versions(
        {
            table: update.rows
            for table, update in updates.items()
            if update.changes.row_count
        }
    )
    _append_change_list(lakehouse.audit, run_id, changes_df)
    # Publish the Silver copies last: until they are switched, a rerun detects the same changes.
    for group in (derived_updates, copy_updates):
        gold.switch(
            {table: new_versions[table] for table in group if table in new_versions}
        )
    if gold.versions().keys() >= set(GOLD_TABLES):
        current_versions = map_concurrently(spark, gold.current_version, GOLD_TABLES)
        record_gold_run(lakehouse, run_id, current_versions)
    return changes_df


def _update_copy(table: str, existing_df: DataFrame, silver_df: DataFrame) -> _Update:
    """Diff a copy against Silver. Unchanged rows are identical, so reuse Silver to avoid a join."""
    if existing_df.dtypes != silver_df.dtypes:
        raise ColumnsChangedError(table)
    return _Update(store(changes_by_key(existing_df, silver_df, CARD_KEY)), silver_df)


def _update_derived(
    table: str,
    existing_df: DataFrame,
    read_silver: TableReader,
    copy_updates: Mapping[str, _Update],
) -> _Update:
    source_changes = [
        copy_updates[source].changes
        for source in TABLE_DEPENDENCIES[table]
        if source in copy_updates
    ]
    rebuilt_df = store(
        gold_table(
            lambda source: _filter_by_card_ids(read_silver(source), source_changes),
            table,
        )
    ).rows
    changes = store(
        changes_by_key(
            _filter_by_card_ids(existing_df, source_changes), rebuilt_df, CARD_KEY
        )
    )
    unchanged_df = _filter_by_card_ids(existing_df, [changes], listed=False)
    return _Update(
        changes, unchanged_df.unionByName(_filter_by_card_ids(rebuilt_df, [changes]))
    )


def _filter_by_card_ids(
    df: DataFrame, change_lists: Sequence[Stored], listed: bool = True
) -> DataFrame:
    """Keep rows whose card ID is in any of the change lists, or in none if ``listed`` is false."""
    # Wrap the ID in a struct to make the join null-safe.
    join_key = F.struct(CARD_KEY).alias("_card")
    ids_df = reduce(
        DataFrame.union, (changes.rows.select(join_key) for changes in change_lists)
    )
    id_count = sum(changes.row_count for changes in change_lists)
    how = "left_semi" if listed else "left_anti"
    return sparse_lookup_join(
        df.select("*", join_key), ids_df, "_card", id_count, how
    ).drop("_card")


def _append_change_list(audit: Layer, run_id: str, changes_df: DataFrame) -> None:
    """Append the change list, skipping entries written by an earlier attempt of the same run."""
    entries_df = changes_df.select(F.lit(run_id).alias("run_id"), "*")
    if audit.exists(CHANGE_LIST_TABLE):
        audit.refresh(CHANGE_LIST_TABLE)
        entries_df = entries_df.subtract(
            audit.read(CHANGE_LIST_TABLE).filter(F.col("run_id") == run_id)
        )
    audit.append(CHANGE_LIST_TABLE, entries_df)
