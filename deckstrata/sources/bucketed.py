"""Tables bucketed by key, for jobs that join to them repeatedly."""

from pyspark.sql import DataFrame

from deckstrata.functions.names import column
from deckstrata.session import get_shuffle_partitions
from deckstrata.sources.layer import Layer

# One task processes each bucket, so the bucket count doubles when the average size exceeds this.
MAX_BUCKET_BYTES = 256 * 2**20


class BucketedTable:
    """A table in a layer that can be joined or grouped by ``key`` without being shuffled.

    All rows for a key go to the same bucket, so each key must have few rows. The initial bucket
    count equals the session's number of shuffle partitions.
    """

    def __init__(self, layer: Layer, name: str, key: str):
        self.layer = layer
        self.name = name
        self.key = key

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.layer.exists(self.name)

    def read(self) -> DataFrame:
        """Read the table's current version."""
        return self.layer.read(self.name)

    def bucket_count(self) -> int:
        """Return the table's current number of buckets."""
        return self.layer.describe(self.layer.current_version(self.name))["num_buckets"]

    def create(self, rows: DataFrame, properties: dict[str, str] | None = None) -> None:
        """Create or replace the table, repartitioning ``rows`` by the bucket key."""
        num_buckets = get_shuffle_partitions(self.layer.spark)
        self._publish(
            rows.repartition(num_buckets, column(self.key)), num_buckets, properties
        )

    def rewrite(self, rows: DataFrame, added_bytes: int = 0) -> None:
        """Atomically replace the table with the result of joining or grouping it by its key.

        Such a result already has one partition per bucket, so it is repartitioned only if the
        current table size plus the estimated ``added_bytes`` requires more buckets.
        """
        total_bytes = (
            self.layer.size_in_bytes(self.layer.current_version(self.name))
            + added_bytes
        )
        buckets = current_buckets = self.bucket_count()
        while total_bytes > buckets * MAX_BUCKET_BYTES:
            buckets *= 2
        df = (
            rows
            if buckets == current_buckets
            else rows.repartition(buckets, column(self.key))
        )
        self._publish(df, buckets)

    def _publish(
        self,
        rows: DataFrame,
        num_buckets: int,
        properties: dict[str, str] | None = None,
    ) -> None:
        writer = (
            self.layer.storage.writer(rows)
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        self.layer.publish_built({self.name: writer.saveAsTable}, properties)
