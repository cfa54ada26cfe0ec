"""Shared CLI option definitions and helpers that build objects from parsed arguments."""

from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from deckstrata.plans.flows import MEDALLION_STEPS
from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.queries.registry import get_all_queries
from deckstrata.reports.analyses import ANALYSES
from deckstrata.reports.slicing import AGGREGATES
from deckstrata.schema import SOURCE_TABLES
from deckstrata.sources.jdbc import Connection, Database
from deckstrata.sources.layer import Layer
from deckstrata.sources.storage import StorageConfig

OPTIONS = {
    "--root": {"required": True, "help": "folder of the lakehouse"},
    "--prefix": {
        "default": "",
        "help": "start of the lakehouse's schema and folder names",
    },
    "--keep-versions": {
        "type": int,
        "default": 1,
        "help": "replaced versions to keep per table; a run drops only the surplus that it wrote"
        " itself, and expired-versions lists that of earlier runs",
    },
    "--format": {"default": StorageConfig.format, "help": "file format of the tables"},
    "--catalog": {
        "default": StorageConfig.catalog,
        "help": "catalog that holds the schemas",
    },
    "--to-run": {"required": True, "help": "id of a run that gold-runs lists"},
    "--landing": {"required": True, "help": "folder of the snapshots"},
    "--allow-stale": {
        "action": "store_true",
        "help": "land snapshots whose last export failed",
    },
    "--run-id": {
        "help": "id of a stopped run to finish; by default a new run is started"
    },
    "--run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD; by default today"},
    "--export-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "day of Bronze cards",
    },
    "--stop-after": {
        "choices": MEDALLION_STEPS,
        "default": "gold",
        "help": "last step to run",
    },
    "--readers": {"type": int, "default": 8, "help": "database connections per table"},
    "--tables": {"nargs": "+", "default": SOURCE_TABLES, "help": "by default all six"},
    "--batches": {"required": True, "help": "folder of the batches of changed rows"},
    "--input": {"required": True, "help": "Parquet file or folder to read"},
    "--interval": {
        "help": "keep running, with a batch every interval such as '1 minute'"
    },
    "--gold": {"choices": ("lakehouse", "warehouse"), "default": "lakehouse"},
    "--max-faults-per-row": {
        "type": float,
        "help": "fail if any check finds more than this",
    },
    "--only": {
        "nargs": "+",
        "choices": ANALYSES,
        "default": tuple(ANALYSES),
        "metavar": "NAME",
        "help": "by default all of: %(choices)s",
    },
    "--by": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "columns to group by",
    },
    "--measure": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FUNCTION", "COLUMN"),
        "help": f"besides the row count; one of {', '.join(AGGREGATES)}; may be repeated",
    },
    "--filter": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "CONDITION"),
        "help": "an SQL condition on this or a related table; may be repeated",
    },
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--output": {
        "help": "new folder for the whole result; by default its first rows are shown"
    },
    "table": {"choices": SOURCE_TABLES, "help": "the table whose rows are measured"},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
LAKEHOUSE_OPTIONS = ("--root", "--prefix", "--keep-versions", "--format", "--catalog")


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: its handler, accepted options and default overrides."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[str]
    defaults: Mapping[str, str] = field(default_factory=dict)


def open_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    """Return the lakehouse configured by the CLI arguments."""
    storage = StorageConfig(args.format, args.catalog)
    return Lakehouse(spark, args.root, args.prefix, args.keep_versions, storage)


def resolve_gold_layer(lakehouse: Lakehouse, args: Namespace) -> Layer:
    """Return the Gold layer selected by ``--gold``."""
    return lakehouse.gold if args.gold == "lakehouse" else lakehouse.warehouse


def open_database(spark: SparkSession, args: Namespace) -> Database:
    """Return the source database configured by environment variables."""
    return Database(spark, Connection.from_environment(), args.readers)
