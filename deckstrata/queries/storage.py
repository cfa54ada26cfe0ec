"""Individual reads and writes. These return the stored rows; the build queries return counts."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from deckstrata.plans.bronze import land_snapshots
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.plans.silver import build_silver
from deckstrata.plans.warehouse import (
    TablesExistError,
    create_warehouse,
    refresh_warehouse,
)
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    build_silver_lakehouse,
    read_table,
    get_landing_folder,
)
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.scratch import create_scratch_folder


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``exile`` landing snapshot using its embedded Parquet schema."""
    return read_table(spark, data_dir, "exile")


SCAN_PARQUET_SQL = "SELECT * FROM exile"


def snapshot_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the previous ``cards`` snapshot with the current export and read it back."""
    landing = LandingFolder(spark, create_scratch_folder(spark))
    for run_number, source_table in enumerate(("cards_previous", "cards"), start=1):
        landing.write("cards", read_table(spark, data_dir, source_table), run_number)
    return landing.read("cards")


SNAPSHOT_PARQUET_SQL = "SELECT * FROM cards"


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``EXILE`` into Bronze and read it back case-insensitively as ``exile``."""
    bronze = Lakehouse.scratch(spark).bronze
    land_snapshots(get_landing_folder(spark, data_dir), bronze, ["EXILE"])
    return bronze.read("exile")


TABLE_SCAN_SQL = "SELECT * FROM exile"


def cross_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver ``exile`` by its fully qualified name, as SQL outside the lakehouse would."""
    silver = build_silver_lakehouse(spark, data_dir, ["exile"]).silver
    return spark.sql(f"SELECT * FROM {silver.name_of('exile')}")


CROSS_CATALOG_SCAN_SQL = f"SELECT * FROM {sql.SILVER['exile']}"


def ctas_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Warehouse ``exile_data`` after a rejected second create leaves its rows unchanged."""
    lakehouse = _build_stale_warehouse(spark, data_dir)
    with suppress(TablesExistError):
        create_warehouse(lakehouse.silver, lakehouse.warehouse, tables=["exile_data"])
    return lakehouse.warehouse.read("exile_data")


CTAS_ONCE_SQL = f"SELECT * FROM {sql.PREVIOUS_GOLD['exile_data']}"


def truncate_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Warehouse ``exile_data`` after a full refresh overwrites it with current rows."""
    lakehouse = _build_stale_warehouse(spark, data_dir)
    refresh_warehouse(lakehouse.silver, lakehouse.warehouse, tables=["exile_data"])
    return lakehouse.warehouse.read("exile_data")


TRUNCATE_INSERT_SQL = f"SELECT * FROM {sql.GOLD['exile_data']}"


def _build_stale_warehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Build Warehouse ``exile_data`` from the previous export, then bring Silver up to date."""
    lakehouse = build_silver_lakehouse(
        spark, data_dir, ["cards", "exile"], cards="cards_previous"
    )
    create_warehouse(lakehouse.silver, lakehouse.warehouse, tables=["exile_data"])
    build_silver(get_landing_folder(spark, data_dir).read, lakehouse.silver, ["cards"])
    return lakehouse
