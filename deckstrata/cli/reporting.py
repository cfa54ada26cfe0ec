"""Commands for data quality checks and reporting."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckstrata.cli.options import (
    LAKEHOUSE_OPTIONS,
    Command,
    resolve_gold_layer,
    open_lakehouse,
)
from deckstrata.plans.gold import define_flag_filters
from deckstrata.quality.scorecard import SCORECARD_TABLE, run_quality_checks
from deckstrata.queries.registry import get_all_queries
from deckstrata.reports.analyses import refresh_analyses
from deckstrata.reports.slicing import Measure, Slice, answer
from deckstrata.reports.visuals import refresh_visuals

MAX_DISPLAY_ROWS = 100


def check(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on Bronze, and store the results and the scorecard."""
    lakehouse = open_lakehouse(spark, args)
    run_quality_checks(lakehouse.bronze.read, lakehouse.audit, lakehouse.quarantine)
    scorecard_df = lakehouse.audit.read(SCORECARD_TABLE).orderBy(
        "table_name", "check_name"
    )
    scorecard_df.show(MAX_DISPLAY_ROWS, truncate=False)
    if args.max_faults_per_row is None:
        return
    if failed_checks := scorecard_df.filter(
        F.col("faults_per_row") > args.max_faults_per_row
    ).collect():
        raise RuntimeError(
            f"too many faults: {', '.join(row.check_name for row in failed_checks)}"
        )


def report(spark: SparkSession, args: Namespace) -> None:
    """Refresh the report tables and filters from the selected Gold layer."""
    lakehouse = open_lakehouse(spark, args)
    gold = resolve_gold_layer(lakehouse, args)
    refresh_visuals(gold, lakehouse.reports)
    define_flag_filters(gold, lakehouse.reports)


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored rankings, tags, spawn graphs and models from the selected Gold layer."""
    lakehouse = open_lakehouse(spark, args)
    refresh_analyses(resolve_gold_layer(lakehouse, args), lakehouse.reports, args.only)


def ask(spark: SparkSession, args: Namespace) -> None:
    """Group and aggregate a Gold table, propagating filters through the card relationship."""
    measures = {
        f"{agg_func}_{col_name}": Measure(agg_func, col_name)
        for agg_func, col_name in args.measure
    }
    filters = {}
    for table, condition in args.filter:
        filters[table] = filters.get(table, F.lit(True)) & F.expr(condition)
    request = Slice(args.table, {"row_count": Measure(), **measures}, args.by, filters)
    gold = resolve_gold_layer(open_lakehouse(spark, args), args)
    _write_or_show(answer(gold.read, request), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query over a folder of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS)


COMMANDS = (
    Command(check, [*LAKEHOUSE_OPTIONS, "--max-faults-per-row"]),
    Command(report, [*LAKEHOUSE_OPTIONS, "--gold"]),
    Command(analyse, [*LAKEHOUSE_OPTIONS, "--gold", "--only"]),
    Command(
        ask,
        [
            "table",
            *LAKEHOUSE_OPTIONS,
            "--gold",
            "--by",
            "--measure",
            "--filter",
            "--output",
        ],
    ),
    Command(query, ["name", "--data", "--output"]),
)
