"""Skew-resistant joins and group aggregates for tables dominated by a few keys.

Adaptive query execution (AQE) splits a shuffle partition only after it has been written and exceeds
a size threshold, and only in some plan shapes. These joins detect hot keys up front by scanning
only the key column, then salt their rows across many tasks. Matching rows on the other side are
replicated once per salt value. The choice of hot keys never affects the result.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.functions.names import column, quote, quote_all
from deckstrata.operators.frequent import NUM_MERGE_TASKS, frequent_values
from deckstrata.session import get_shuffle_partitions
from deckstrata.sources.scratch import Stored, store

# Keys below this fraction of rows are left to AQE. This caps the number of hot keys at 2,000.
MIN_HOT_SHARE = 0.001

# A key with fewer rows cannot overload a task, regardless of its share of the table.
MIN_HOT_ROWS = 1000

# Broadcast limits for narrow tables (a few fixed-width columns) and wide tables (free text).
# Larger tables get a sort-merge join hint, because Spark's own estimate is based on file size,
# and millions of repetitive rows can compress to a few megabytes.
BROADCAST_ROWS = 500_000
WIDE_BROADCAST_ROWS = 10_000
WIDE_BROADCAST_BYTES = 16 * 2**20

# Maximum number of keys pushed down as a scan filter for bucket pruning and page skipping.
FILTER_KEYS = 1000

PIECE = "_piece"


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot values of ``key``, indexed by their hash when cast to ``key_type``."""

    key: str
    pieces: Mapping[int, int]
    read_by_few_tasks: bool = False
    key_type: str | None = None

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def deal(self, rows: DataFrame, name: str = PIECE) -> DataFrame:
        """Add a salt column that is deterministic across task retries.

        The salt is derived from the row's values and partition ID, which also spreads exact
        duplicates. If there are too few tasks for that, rows are sorted and their position is used too.
        """
        if not self:
            return rows.withColumn(name, F.lit(0))
        hashable_cols = [
            quote(c)
            for c, dtype in rows.dtypes
            if not re.search(r"\b(map<|variant)", dtype)
        ]
        hash_args = ", ".join(f"{c}, {c} IS NULL" for c in hashable_cols)
        row_hash = F.expr(
            f"IF({self._pieces_sql} IS NULL, NULL, xxhash64({hash_args}))"
        )
        hashed_df = rows.withColumn(name, row_hash)
        position_sql = "spark_partition_id()"
        if self.read_by_few_tasks:
            hashed_df = hashed_df.sortWithinPartitions(name)
            position_sql = "monotonically_increasing_id()"
        salt_sql = f"coalesce(int(pmod(xxhash64({name}, {position_sql}), {self._pieces_sql})), 0)"
        return hashed_df.withColumn(name, F.expr(salt_sql))

    def repeat(self, rows: DataFrame, name: str = PIECE) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        if not self:
            return rows.withColumn(name, F.lit(0))
        explode_salts_sql = f"explode(sequence(0, coalesce({self._pieces_sql}, 1) - 1))"
        return rows.withColumn(name, F.expr(explode_salts_sql))

    @property
    def _pieces_sql(self) -> str:
        """SQL expression for the salt count of a row's key, or null if the key is not hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.pieces.items()
        )
        return (
            f"try_element_at(map({entries}), {_key_hash_sql(self.key, self.key_type)})"
        )


def find_hot_keys(
    rows: DataFrame, key: str, other_df: DataFrame | None = None
) -> HotKeys:
    """Find the keys, including null, that would each fill a quarter of a shuffle partition.

    If the join key has a different type in ``other_df``, both sides are hashed as the wider type.
    """
    key_type = None
    if other_df is not None and _key_type(rows, key) != _key_type(other_df, key):
        key_type = _key_type(
            rows.select(column(key)).union(other_df.select(column(key))), key
        )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_share = max(0.25 / num_partitions, MIN_HOT_SHARE)
    frequent_keys = frequent_values(
        rows, F.expr(_key_hash_sql(key, key_type)), min_share
    ).collect()
    # Target 1/16 of a partition per salt, so tasks stay balanced even if several hash to one task.
    salt_counts = {
        row.value: ceil(16 * num_partitions * row.estimated_rows / row.table_rows)
        for row in frequent_keys
        if row.estimated_rows >= MIN_HOT_ROWS
    }
    return HotKeys(
        key,
        salt_counts,
        any(row.sketches < NUM_MERGE_TASKS for row in frequent_keys),
        key_type,
    )


def find_large_groups(rows: DataFrame, key: str) -> Stored:
    """Find all keys that would fill a quarter of a shuffle partition (at most four per partition).

    Unlike ``find_hot_keys``, this uses exact counts and has no minimum share. It is intended for
    window functions, whose partitions AQE cannot split.
    """
    threshold = rows.select(
        F.count("*") / (4 * get_shuffle_partitions(rows.sparkSession))
    ).scalar()
    counts_df = rows.groupBy(column(key)).agg(F.count("*").alias("_rows"))
    is_large = F.col("_rows") >= F.greatest(threshold, F.lit(MIN_HOT_ROWS))
    return store(counts_df.filter(is_large).drop("_rows"))


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join on a key that may be skewed in ``df``. Supports inner, left, left_semi and left_anti.

    Unless ``lookup_df`` has a join hint, Spark chooses the strategy from its size estimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the repeated rows of the other side")
    if hot_keys is None:
        hot_keys = find_hot_keys(df, key, lookup_df)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    if how in ("inner", "left_semi"):
        df = df.filter(column(key).isNotNull())
    return (
        hot_keys.deal(df)
        .join(hot_keys.repeat(lookup_df), [key, PIECE], how)
        .drop(PIECE)
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on either side. Keys hot on both get two salts."""
    hot_left = find_hot_keys(left, key, right)
    hot_right = find_hot_keys(right, key, left)
    left = hot_right.repeat(hot_left.deal(left, "_left"), "_right")
    right = hot_left.repeat(hot_right.deal(right, "_right"), "_left")
    return left.join(right.hint("merge"), [key, "_left", "_right"]).drop(
        "_left", "_right"
    )


def is_broadcastable(rows: int, wide: bool = False) -> bool:
    """Return whether a table with this row count is small enough to broadcast."""
    return rows <= (WIDE_BROADCAST_ROWS if wide else BROADCAST_ROWS)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table with free text is within the broadcast row and string byte limits.

    The scan stops as soon as the row limit is exceeded, so the check is cheap at any table size.
    """
    string_cols = [column(name) for name, dtype in rows.dtypes if dtype == "string"]
    row_sizes = rows.select(F.octet_length(F.concat_ws("", *string_cols))).take(
        WIDE_BROADCAST_ROWS + 1
    )
    text_bytes = sum(size for (size,) in row_sizes)
    return (
        is_broadcastable(len(row_sizes), wide=True)
        and text_bytes <= WIDE_BROADCAST_BYTES
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_lookup_rows: int,
    how: str = "inner",
    measured: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow lookup table: broadcast if ``max_lookup_rows`` is small, else salt hot keys.

    Pass ``measured`` to detect hot keys from a DataFrame that is cheaper to scan than ``df``.
    """
    if is_broadcastable(max_lookup_rows):
        return df.join(F.broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(df if measured is None else measured, key, lookup_df)
    return join_many_to_one(df, lookup_df.hint("merge"), key, how, hot_keys)


def filter_by_keys(rows: DataFrame, keys: Stored, key: str) -> DataFrame:
    """Keep rows whose integer key is in ``keys``. A table bucketed by that key is never shuffled."""
    keys_df = keys.rows.select(column(key)).dropna()
    if keys.row_count <= FILTER_KEYS:
        in_list = ", ".join(f"{value}L" for (value,) in keys_df.collect())
        return rows.filter(f"{quote(key)} IN ({in_list})" if in_list else "false")
    strategy = "broadcast" if is_broadcastable(keys.row_count) else "merge"
    return rows.join(keys_df.hint(strategy), key, "left_semi")


def with_group_totals(
    rows: DataFrame, group: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Add group aggregates to every row, like a window but without forcing a group into one task.

    Groups are aggregated before the shuffle and joined back with hot groups salted. This takes
    three passes, so the input is materialized first. Null is treated as a regular group.
    """
    materialized = store(rows)
    keyed_df = materialized.rows.selectExpr(
        "*", f"struct({quote_all(group)}) AS _group"
    )
    totals_df = keyed_df.groupBy("_group").agg(*agg_exprs)
    if is_broadcastable(materialized.row_count, wide=True):
        return keyed_df.join(F.broadcast(totals_df), "_group").drop("_group")
    # AQE splits the smaller skewed groups only if both sides of the join are plain shuffles.
    return join_many_to_one(
        keyed_df, store(totals_df).rows.hint("merge"), "_group"
    ).drop("_group")


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if most cores would be idle, e.g. on a file with few row groups.

    This is only worthwhile before expensive per-row work. The check itself reads no columns.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if len(rows.inputFiles()) >= num_cores:
        return rows
    nonempty_partitions = rows.select(F.spark_partition_id()).distinct().count()
    return (
        rows.repartition(num_cores, column(key))
        if 2 * nonempty_partitions <= num_cores
        else rows
    )


def _key_hash_sql(key: str, key_type: str | None) -> str:
    return (
        f"xxhash64(CAST({quote(key)} AS {key_type}))"
        if key_type
        else f"xxhash64({quote(key)})"
    )


def _key_type(rows: DataFrame, key: str) -> str | None:
    return {name.lower(): dtype for name, dtype in rows.dtypes}.get(key.lower())
