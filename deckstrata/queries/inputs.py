"""Helpers for reading input tables from a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.plans.silver import make_silver_reader, build_silver
from deckstrata.schema import SOURCE_TABLES
from deckstrata.session import map_concurrently
from deckstrata.sources import TableReader
from deckstrata.sources.landing import LandingFolder

# Export dates of `cards_previous` and `cards`.
PREVIOUS_EXPORT_DATE = date(2025, 5, 25)
EXPORT_DATE = date(2025, 6, 1)


def get_landing_folder(
    spark: SparkSession, data_dir: str, cards: str = "cards"
) -> LandingFolder:
    """Return ``data_dir`` as a landing folder, with ``cards`` naming the catalogue export."""
    return LandingFolder(spark, data_dir, delivered_as={"cards": cards})


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table."""
    return get_landing_folder(spark, data_dir).read(table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read raw tables into a dict keyed by name, preserving the given order."""
    return map_concurrently(spark, get_landing_folder(spark, data_dir).read, tables)


def silver_reader(
    spark: SparkSession, data_dir: str, cards: str = "cards"
) -> TableReader:
    """Return a reader that applies the Silver rules directly to the tables in ``data_dir``."""
    return make_silver_reader(get_landing_folder(spark, data_dir, cards).read)


def build_silver_lakehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = SOURCE_TABLES,
    cards: str = "cards",
) -> Lakehouse:
    """Create a scratch lakehouse and build Silver, using the tables in ``data_dir`` as Bronze."""
    lakehouse = Lakehouse.scratch(spark)
    build_silver(
        get_landing_folder(spark, data_dir, cards).read, lakehouse.silver, tables
    )
    return lakehouse
