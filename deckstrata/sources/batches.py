"""Append-only tables with atomic batch writes."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deckstrata.functions.names import column, text_literal
from deckstrata.sources.layer import Layer

BATCH_COLUMN = "_batch"


class BatchLog:
    """A table that appends each batch atomically.

    Each batch is written to its own folder and registered as a partition only once the write
    completes. Readers never see files from a failed job, and existing files are never modified.
    """

    def __init__(self, layer: Layer, name: str):
        self.layer = layer
        self.name = name

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.layer.read(self.name).drop(BATCH_COLUMN)

    def start_anew(self, schema: StructType) -> None:
        """Replace the table with an empty one that has the given schema."""
        columns_ddl = f"{schema.toNullable().toDDL()}, {BATCH_COLUMN} string"
        ddl = f"({columns_ddl}) {self.layer.storage.using_sql} PARTITIONED BY ({BATCH_COLUMN})"
        self.layer.publish_built(
            {
                self.name: lambda version: self.layer.spark.sql(
                    f"CREATE TABLE {version} {ddl}"
                )
            }
        )

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, matching columns by name. Idempotent when ``batch_id`` is given."""
        version = self.layer.current_version(self.name)
        attempt_id = uuid.uuid4().hex
        folder = f"{self.layer.location_of(version)}/{attempt_id}"
        aligned_cols = [
            column(field.name).cast(field.dataType) for field in self.read().schema
        ]
        self.layer.storage.writer(df.select(aligned_cols)).save(folder)
        self.layer.spark.sql(
            f"ALTER TABLE {self.layer.name_of(version)} ADD IF NOT EXISTS"
            f" PARTITION ({BATCH_COLUMN} = {text_literal(batch_id or attempt_id)})"
            f" LOCATION {text_literal(folder)}"
        )
