"""Commands for source exports and full refreshes of the layers."""

from argparse import Namespace

from pyspark.sql import SparkSession

from deckstrata.cli.options import (
    LAKEHOUSE_OPTIONS,
    Command,
    open_database,
    open_lakehouse,
)
from deckstrata.plans import flows, warehouse
from deckstrata.plans.export import export_tables
from deckstrata.plans.gold_runs import restorable_runs, roll_back_gold
from deckstrata.sources.landing import LandingFolder

PARITY_TABLE = "gold_parity"


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the source tables to snapshots."""
    landing = LandingFolder(spark, args.landing)
    results = export_tables(open_database(spark, args).read, landing, args.tables)
    if failed_tables := [result.table_name for result in results if result.is_stale]:
        raise RuntimeError(f"not exported: {', '.join(failed_tables)}")


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the Lakehouse batch and, if it succeeds, refresh the Warehouse."""
    landing = LandingFolder(spark, args.landing)
    flows.run_daily_refresh(
        open_lakehouse(spark, args),
        landing,
        _resolve_run_id(args),
        args.run_date,
        args.allow_stale,
    )


def medallion(spark: SparkSession, args: Namespace) -> None:
    """Run only the Lakehouse batch, from snapshots to Gold."""
    landing = LandingFolder(spark, args.landing)
    flows.run_medallion(
        open_lakehouse(spark, args),
        landing,
        _resolve_run_id(args),
        args.stop_after,
        args.allow_stale,
    )


def direct_copy(spark: SparkSession, args: Namespace) -> None:
    """Build a separate lakehouse directly from the source database."""
    source = open_database(spark, args)
    flows.run_direct_copy(
        open_lakehouse(spark, args), source.read, _resolve_run_id(args)
    )


def create_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create Warehouse Gold from Silver (one-time setup)."""
    lakehouse = open_lakehouse(spark, args)
    warehouse.create_warehouse(lakehouse.silver, lakehouse.warehouse, args.run_date)


def refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Reload Warehouse Gold from Silver."""
    lakehouse = open_lakehouse(spark, args)
    warehouse.refresh_warehouse(lakehouse.silver, lakehouse.warehouse, args.run_date)


def compare_golds(spark: SparkSession, args: Namespace) -> None:
    """Publish a parity report for Lakehouse Gold and Warehouse Gold, and fail if they differ."""
    lakehouse = open_lakehouse(spark, args)
    parity_df = warehouse.compare_gold_layers(lakehouse.gold, lakehouse.warehouse)
    lakehouse.audit.publish(PARITY_TABLE, parity_df)
    if (
        mismatches := lakehouse.audit.read(PARITY_TABLE)
        .filter("NOT is_equal")
        .collect()
    ):
        table_names = ", ".join(sorted(row.table_name for row in mismatches))
        raise RuntimeError(f"the Golds differ in: {table_names}")


def gold_runs(spark: SparkSession, args: Namespace) -> None:
    """Print the ids of the runs that Gold can be rolled back to."""
    for run_id in restorable_runs(open_lakehouse(spark, args)):
        print(run_id)


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back all Lakehouse Gold tables to an earlier run."""
    roll_back_gold(open_lakehouse(spark, args), args.to_run)


def expired_versions(spark: SparkSession, args: Namespace) -> None:
    """Print DROP TABLE statements for table versions beyond the retention limit."""
    for layer in open_lakehouse(spark, args).layers:
        for version in layer.expired_versions():
            print(f"DROP TABLE {version};")


def replaced_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Print the snapshot folders superseded by a later export."""
    landing = LandingFolder(spark, args.landing)
    for table in args.tables:
        for folder in landing.replaced_folders(table):
            print(folder)


def _resolve_run_id(args: Namespace) -> str:
    return args.run_id or flows.new_run_id()


COMMANDS = (
    Command(export, ["--landing", "--readers", "--tables"]),
    Command(
        daily,
        [*LAKEHOUSE_OPTIONS, "--landing", "--run-id", "--run-date", "--allow-stale"],
    ),
    Command(
        medallion,
        [*LAKEHOUSE_OPTIONS, "--landing", "--run-id", "--stop-after", "--allow-stale"],
    ),
    Command(
        direct_copy,
        [*LAKEHOUSE_OPTIONS, "--readers", "--run-id"],
        {"prefix": "direct_"},
    ),
    Command(create_warehouse, [*LAKEHOUSE_OPTIONS, "--run-date"]),
    Command(refresh_warehouse, [*LAKEHOUSE_OPTIONS, "--run-date"]),
    Command(compare_golds, LAKEHOUSE_OPTIONS),
    Command(gold_runs, LAKEHOUSE_OPTIONS),
    Command(roll_back, [*LAKEHOUSE_OPTIONS, "--to-run"]),
    Command(expired_versions, LAKEHOUSE_OPTIONS),
    Command(replaced_snapshots, ["--landing", "--tables"]),
)
