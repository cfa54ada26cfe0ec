"""File source for streaming jobs, with its input path, rate limit and trigger settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deckstrata.sources.filesystem import escape_glob
from deckstrata.sources.scratch import short_lived_stores


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files, or a single Parquet file.

    With an ``interval`` such as ``"1 minute"``, the query keeps polling for new files. Without
    one, it processes the available files and stops, which suits scheduled runs.
    """

    path: str
    max_files_per_batch: int = 1000
    interval: str | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.schema(schema).parquet(self._pattern(), recursiveFileLookup=True)

    def arrived(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the currently available files as a batch DataFrame."""
        return spark.read.schema(schema).parquet(
            self._pattern(), recursiveFileLookup=True
        )

    def writer(self, df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer with this source's trigger and the given checkpoint location."""
        writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def for_each_batch(
        self,
        df: DataFrame,
        checkpoint_dir: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch and its ID.

        An interrupted batch is replayed on restart.
        """
        return (
            self.writer(df, checkpoint_dir)
            .foreachBatch(short_lived_stores()(batch_fn))
            .start()
        )

    def _pattern(self) -> str:
        # Streaming reads require a literal path to be a directory, but a glob can match a file.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{escape_glob(parent)}{separator}{{{escape_glob(name)}}}"
