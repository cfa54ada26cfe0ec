"""Queries that create, refresh and validate Warehouse Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstrata.operators.profiling import refresh_summary, table_summary
from deckstrata.plans.gold import build_gold
from deckstrata.plans.silver import build_silver
from deckstrata.plans.warehouse import (
    BUILD_DATE,
    WAREHOUSE_TABLES,
    TablesExistError,
    compare_gold_layers,
    create_warehouse,
    refresh_warehouse,
)
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import (
    EXPORT_DATE,
    PREVIOUS_EXPORT_DATE,
    build_silver_lakehouse,
    get_landing_folder,
)


def spawn_chain_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Warehouse ``spawn_chain``, with its fixed column list and build date."""
    lakehouse = build_silver_lakehouse(spark, data_dir, ["cards", "spawnables"])
    create_warehouse(
        lakehouse.silver, lakehouse.warehouse, EXPORT_DATE, ["spawn_chain"]
    )
    return lakehouse.warehouse.read("spawn_chain")


SPAWN_CHAIN_STAMPED_SQL = f"""
    SELECT * EXCLUDE (child_card_id), child_card_id, DATE '2025-06-01' AS created_date
    FROM {sql.GOLD["spawn_chain"]}"""

_WAREHOUSE_SUMMARY = sql.build_summary_sql(
    {**sql.GOLD, "spawn_chain": f"({SPAWN_CHAIN_STAMPED_SQL})"}
)


def warehouse_gold_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the eleven Warehouse tables, attempt a second create, and profile the stored data."""
    lakehouse = build_silver_lakehouse(spark, data_dir)
    create_warehouse(lakehouse.silver, lakehouse.warehouse, EXPORT_DATE)
    try:
        create_warehouse(lakehouse.silver, lakehouse.warehouse, EXPORT_DATE)
        rejected_tables = ()
    except TablesExistError as exc:
        rejected_tables = exc.tables
    status = F.when(F.col("table_name").isin(*rejected_tables), "refused").otherwise(
        "created"
    )
    summary = table_summary(lakehouse.warehouse.read_all(WAREHOUSE_TABLES))
    return summary.withColumn("second_create", status)


WAREHOUSE_GOLD_CREATE_SQL = (
    f"SELECT *, 'refused' AS second_create FROM ({_WAREHOUSE_SUMMARY})"
)


def warehouse_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stale Warehouse from the current export and profile each table before and after."""
    lakehouse = build_silver_lakehouse(spark, data_dir, cards="cards_previous")
    silver = lakehouse.silver
    warehouse = lakehouse.warehouse
    create_warehouse(silver, warehouse, PREVIOUS_EXPORT_DATE)
    tables_before = warehouse.read_all(WAREHOUSE_TABLES)

    build_silver(get_landing_folder(spark, data_dir).read, silver, ["cards"])
    refresh_warehouse(silver, warehouse, EXPORT_DATE)
    tables_after = warehouse.read_all(WAREHOUSE_TABLES)

    min_build_date = tables_after["spawn_chain"].select(F.min(BUILD_DATE)).scalar()
    build_date = F.when(F.col("table_name") == "spawn_chain", min_build_date)
    return refresh_summary(tables_before, tables_after).withColumn(
        "build_date", build_date
    )


WAREHOUSE_GOLD_REFRESH_SQL = f"""
    SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
           later.null_cells,
           CASE WHEN table_name = 'spawn_chain' AND later.row_count > 0
                THEN DATE '2025-06-01' END AS build_date
    FROM ({sql.build_summary_sql(sql.PREVIOUS_GOLD)}) earlier
    JOIN ({_WAREHOUSE_SUMMARY}) later USING (table_name)"""


def gold_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current Lakehouse Gold row by row with a Warehouse that missed a refresh."""
    lakehouse = build_silver_lakehouse(spark, data_dir, cards="cards_previous")
    create_warehouse(lakehouse.silver, lakehouse.warehouse, PREVIOUS_EXPORT_DATE)
    build_silver(get_landing_folder(spark, data_dir).read, lakehouse.silver, ["cards"])
    build_gold(lakehouse.silver.read, lakehouse.gold)
    return compare_gold_layers(lakehouse.gold, lakehouse.warehouse)


GOLD_PARITY_SQL = sql.union_all(
    f"""WITH later AS {current_sql}, earlier AS {sql.PREVIOUS_GOLD[name]}
        SELECT *, only_lakehouse + only_warehouse = 0 AS is_equal
        FROM (SELECT '{name}' AS table_name,
                     {sql.row_count("later")} AS lakehouse_rows,
                     {sql.row_count("earlier")} AS warehouse_rows,
                     {sql.row_count("(FROM later EXCEPT ALL FROM earlier)")} AS only_lakehouse,
                     {sql.row_count("(FROM earlier EXCEPT ALL FROM later)")} AS only_warehouse)"""
    for name, current_sql in sql.GOLD.items()
)
