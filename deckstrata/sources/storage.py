"""File format and catalog configuration for lakehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

from deckstrata.functions.names import quote, text_literal
from deckstrata.sources.parquet import WRITE_OPTIONS


@dataclass(frozen=True)
class StorageConfig:
    """A Spark file ``format`` and a ``catalog`` that supports both tables and views."""

    format: str = "parquet"
    catalog: str = "spark_catalog"

    @property
    def options(self) -> dict[str, str]:
        """The write options. Formats other than Parquet use the session configuration."""
        return WRITE_OPTIONS if self.format.lower() == "parquet" else {}

    @property
    def using_sql(self) -> str:
        """The ``USING`` clause for ``CREATE TABLE``, including any write options."""
        options = ", ".join(
            " ".join(map(text_literal, option)) for option in self.options.items()
        )
        return f"USING {quote(self.format)}" + (
            f" OPTIONS ({options})" if options else ""
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with the format and write options."""
        return df.write.format(self.format).options(**self.options)
