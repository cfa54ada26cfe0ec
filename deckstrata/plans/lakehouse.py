"""The set of schemas used by one instance of the pipeline."""

import uuid

from pyspark.sql import SparkSession

from deckstrata.sources.filesystem import qualify_path
from deckstrata.sources.layer import Layer
from deckstrata.sources.scratch import create_scratch_folder
from deckstrata.sources.storage import StorageConfig


class Lakehouse:
    """Schemas named ``<prefix><layer>``, each stored in a folder of the same name under ``root``.

    Lakehouses with different prefixes are fully isolated. Each schema is created on first write
    and keeps its original location.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        keep_versions: int = 1,
        storage: StorageConfig = StorageConfig(),
    ):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self.layers: list[Layer] = []

        def add_layer(name: str) -> Layer:
            schema = prefix + name
            location = f"{self.root}/{prefix}{name}"
            self.layers.append(Layer(spark, schema, location, keep_versions, storage))
            return self.layers[-1]

        self.bronze = add_layer("bronze")
        self.silver = add_layer("silver")
        self.gold = add_layer("gold")
        self.warehouse = add_layer("warehouse_gold")
        self.reports = add_layer("reports")
        self.audit = add_layer("audit")
        self.quarantine = add_layer("quarantine")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared checkpoint folder, kept until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def checkpoint_of(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/{self.prefix}checkpoints/{stream_name}"
