"""Persistent running totals, updated exactly once per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckstrata.sources.layer import Layer


class RunningTotals:
    """A table of sums per ``group``, committed together with the ID of the last applied batch.

    A job that tracks counted records in a state table must update the totals before that state.
    After a failure, either the totals already include the batch or the state is still unchanged.
    """

    def __init__(self, layer: Layer, name: str, group: str):
        self.layer = layer
        self.name = name
        self.group = group

    def exists(self) -> bool:
        """Return whether the totals table exists."""
        return self.layer.exists(self.name)

    def include(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last applied batch, which indicates a replay."""
        return self.exists() and self.layer.properties(self.name)["batch_id"] == str(
            batch_id
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add all other columns of ``parts`` to their group. One whose sums are all 0 goes."""
        if self.exists():
            df = df.unionByName(self.layer.read(self.name))
        metric_columns = [name for name in df.columns if name != self.group]
        sums_df = df.groupBy(self.group).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )
        nonzero_df = sums_df.filter(
            " OR ".join(f"{name} != 0" for name in metric_columns)
        )
        self.layer.publish(self.name, nonzero_df, {"batch_id": str(batch_id)})
