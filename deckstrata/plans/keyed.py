"""A merge-on-read table with one current row per key and upsert cost proportional to the batch.

Files are immutable, so each batch is appended to a small delta table. Reads merge the delta with a
bucketed base table, shuffling only the delta. The delta is compacted into the base once it reaches
a fraction of the base's size, which bounds write amplification regardless of batch sizes.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame

from deckstrata.functions.names import column, quote, quote_all
from deckstrata.operators.merge import latest_per_key
from deckstrata.operators.skew import filter_by_keys
from deckstrata.sources.batches import BatchLog
from deckstrata.sources.bucketed import BucketedTable
from deckstrata.sources.layer import Layer
from deckstrata.sources.parquet import rebalance_for_write
from deckstrata.sources.scratch import Stored

MAX_DELTA_SHARE = 0.2

# A delta below this size adds negligible read overhead, even if the base is small.
HARMLESS_DELTA_BYTES = 32 * 2**20


class KeyedTable:
    """A table whose view ``name`` returns the latest row per integer ``key``, by ``order_by``.

    Applying batches is idempotent and order-independent.
    """

    def __init__(self, layer: Layer, name: str, key: str, order_by: Sequence[str]):
        self.layer = layer
        self.name = name
        self.key = key
        self.order = order_by
        self.base = BucketedTable(layer, f"{name}_base", key)
        self.delta = BatchLog(layer, f"{name}_delta")
        self._size_of_base = lru_cache(maxsize=1)(layer.size_in_bytes)

    def exists(self) -> bool:
        """Return whether at least one batch has been applied."""
        return self.layer.exists(self.name)

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self.layer.read(self.name)

    def rows_of(self, keys: Stored) -> DataFrame:
        """Return the current rows for the given distinct keys, without shuffling or merging others."""
        filtered_dfs = [
            filter_by_keys(table.read(), keys, self.key)
            for table in (self.delta, self.base)
        ]
        return latest_per_key(
            DataFrame.unionByName(*filtered_dfs), [self.key], self.order
        )

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert a batch with at most one row per key, creating the table if needed."""
        if not self.exists():
            self.base.create(rows)
            self._start_delta()
            return
        # Sort by key, like the base, so that point lookups can skip most pages.
        self.delta.append(
            rebalance_for_write(rows).sortWithinPartitions(column(self.key))
        )
        delta_bytes = self.layer.size_in_bytes(
            self.layer.current_version(self.delta.name)
        )
        if delta_bytes > HARMLESS_DELTA_BYTES:
            base_bytes = self._size_of_base(self.layer.current_version(self.base.name))
            if delta_bytes > MAX_DELTA_SHARE * base_bytes:
                # A failure between these two steps is safe: reapplying the delta is idempotent.
                self.base.rewrite(self.read(), delta_bytes)
                self._start_delta()

    def _start_delta(self) -> None:
        schema = self.base.read().schema
        self.delta.start_anew(schema)
        key = quote(self.key)
        all_cols = quote_all(schema.names)
        order_cols = quote_all(self.order)
        # Reference the delta first, so a reader that sees it emptied also sees the new base. It has at
        # most one row per key per batch, and is partitioned like the base to avoid shuffling the base.
        self.layer.define_view(
            self.name,
            f"""SELECT standing.* FROM (
                    SELECT IF(old IS NULL OR new_age > old_age, new, old) AS standing
                    FROM (SELECT {key}, max_by(struct({all_cols}), struct({order_cols})) AS new,
                                 max(struct({order_cols})) AS new_age
                          FROM (SELECT /*+ REPARTITION({self.base.bucket_count()}, {key}) */ *
                                FROM {self.layer.name_of(self.delta.name)})
                          GROUP BY {key})
                    FULL JOIN (SELECT {key}, struct({all_cols}) AS old, struct({order_cols}) AS old_age
                               FROM {self.layer.name_of(self.base.name)}) USING ({key}))""",
        )
