"""End-to-end pipeline runs covering success, restart, failure and rollback."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstrata.operators.compare import compare_tables
from deckstrata.operators.profiling import refresh_summary, table_summary
from deckstrata.operators.projection import union_with_label
from deckstrata.plans.flows import new_run_id, run_daily_refresh, run_medallion
from deckstrata.plans.gold import GOLD_TABLES
from deckstrata.plans.gold_runs import roll_back_gold
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.plans.run_log import RunLog, StepFailedError
from deckstrata.queries import plain_sql as sql
from deckstrata.queries.inputs import EXPORT_DATE, get_landing_folder
from deckstrata.schema import SOURCE_TABLES
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.layer import Layer

# Maps each result column to the Gold table whose rows it counts after a daily run.
COUNTED_TABLES = {
    "card_rows": "cards",
    "spawn_chain_rows": "spawn_chain",
    "exile_data_rows": "exile_data",
}


def medallion_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline from snapshots to Gold and summarise all 23 output tables."""
    lakehouse = Lakehouse.scratch(spark)
    run_medallion(lakehouse, get_landing_folder(spark, data_dir), new_run_id())
    summaries = {
        "bronze": table_summary(lakehouse.bronze.read_all(SOURCE_TABLES)),
        "silver": table_summary(lakehouse.silver.read_all(SOURCE_TABLES)),
        "gold": table_summary(lakehouse.gold.read_all(GOLD_TABLES)),
    }
    return union_with_label(summaries, "layer")


MEDALLION_BATCH_SQL = sql.union_all(
    f"SELECT '{layer}' AS layer, * FROM ({sql.build_summary_sql(tables)})"
    for layer, tables in {
        "bronze": sql.BRONZE,
        "silver": sql.SILVER,
        "gold": sql.GOLD,
    }.items()
)


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the current run after Silver, then resume it without the source snapshots.

    The result summarises each Gold table as visible to readers before and after the restart.
    """
    lakehouse = Lakehouse.scratch(spark)
    run_medallion(
        lakehouse,
        get_landing_folder(spark, data_dir, cards="cards_previous"),
        new_run_id(),
    )

    run_id = new_run_id()
    run_medallion(
        lakehouse, get_landing_folder(spark, data_dir), run_id, stop_after="silver"
    )
    before_restart = lakehouse.gold.read_all(GOLD_TABLES)
    run_medallion(
        lakehouse, LandingFolder(spark, f"{lakehouse.root}/no_snapshots"), run_id
    )

    summary = refresh_summary(before_restart, lakehouse.gold.read_all(GOLD_TABLES))
    return summary.withColumnRenamed("rows_before", "rows_at_stop")


MEDALLION_RESTART_SQL = f"""
    SELECT table_name, earlier.row_count AS rows_at_stop, later.row_count AS rows_after,
           later.null_cells
    FROM ({sql.build_summary_sql(sql.PREVIOUS_GOLD)}) earlier
    JOIN ({sql.build_summary_sql(sql.GOLD)}) later USING (table_name)"""


def daily_refresh_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on valid snapshots, then on a catalogue missing a Silver column.

    The result shows each activity's logged status and Gold row counts after each run.
    """
    lakehouse = Lakehouse.scratch(spark)
    gold_layers = {"medallion": lakehouse.gold, "warehouse": lakehouse.warehouse}
    runs = {}
    for run_number, cards_table in enumerate(("cards", "cards_legacy"), start=1):
        run_log = RunLog(lakehouse.audit, new_run_id())
        with suppress(StepFailedError):
            landing = get_landing_folder(spark, data_dir, cards_table)
            run_daily_refresh(lakehouse, landing, run_log.run_id, EXPORT_DATE)
        statuses = run_log.statuses()
        outcomes = {
            name: _summarise_outcome(statuses[name], gold)
            for name, gold in gold_layers.items()
        }
        runs[run_number] = union_with_label(outcomes, "activity")
    return union_with_label(runs, "run_number")


DAILY_REFRESH_FLOW_SQL = f"""
    SELECT *, {sql.row_count("cards")} AS card_rows,
           {sql.row_count(sql.GOLD["spawn_chain"])} AS spawn_chain_rows,
           {sql.row_count(sql.GOLD["exile_data"])} AS exile_data_rows
    FROM (VALUES (1, 'medallion', 'succeeded'), (1, 'warehouse', 'succeeded'),
                 (2, 'medallion', 'failed'), (2, 'warehouse', 'skipped'))
         AS outcomes(run_number, activity, status)"""


def gold_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the previous and current batches, roll Gold back to the first and summarise the diff."""
    lakehouse = Lakehouse.scratch(spark)
    first_run_id = new_run_id()
    run_medallion(
        lakehouse,
        get_landing_folder(spark, data_dir, cards="cards_previous"),
        first_run_id,
    )
    run_medallion(lakehouse, get_landing_folder(spark, data_dir), new_run_id())

    before = lakehouse.gold.read_all(GOLD_TABLES)
    roll_back_gold(lakehouse, first_run_id)
    after = lakehouse.gold.read_all(GOLD_TABLES)
    diff = compare_tables(
        {table: (before[table], after[table]) for table in GOLD_TABLES}
    )
    return diff.join(table_summary(after), "table_name").selectExpr(
        "table_name",
        "left_rows AS rows_before",
        "right_rows AS rows_after",
        "only_left AS rows_withdrawn",
        "only_right AS rows_restored",
        "null_cells",
    )


GOLD_ROLLBACK_SQL = sql.union_all(
    f"""SELECT table_name, {sql.row_count(sql.GOLD[table])} AS rows_before, row_count AS rows_after,
               {sql.row_count(f"({sql.GOLD[table]} EXCEPT ALL {restored})")} AS rows_withdrawn,
               {sql.row_count(f"({restored} EXCEPT ALL {sql.GOLD[table]})")} AS rows_restored,
               null_cells
        FROM ({sql.build_summary_sql({table: restored})})"""
    for table, restored in sql.PREVIOUS_GOLD.items()
)


def _summarise_outcome(status: str, gold: Layer) -> DataFrame:
    tables = gold.read_all(COUNTED_TABLES.values())
    combined = union_with_label(
        {table: df.select() for table, df in tables.items()}, "table_name"
    )
    return combined.agg(
        F.lit(status).alias("status"),
        *(
            F.count_if(F.col("table_name") == table).alias(name)
            for name, table in COUNTED_TABLES.items()
        ),
    )
