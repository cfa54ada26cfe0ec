"""Commands that apply incremental changes to tables, in batch or streaming mode."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deckstrata.cli.options import (
    LAKEHOUSE_OPTIONS,
    Command,
    open_database,
    open_lakehouse,
)
from deckstrata.plans import edits, gold_update, incremental
from deckstrata.plans.flows import new_run_id
from deckstrata.plans.legacy import repair_legacy_snapshot
from deckstrata.reports.trends import daily_nation_counts
from deckstrata.schema import CARD_EDIT_SCHEMA
from deckstrata.sources.landing import LandingFolder
from deckstrata.streaming.appends import extend_spawn_chain, ingest_edits
from deckstrata.streaming.inbox import FileStreamSource
from deckstrata.streaming.monitor import monitor_edit_nulls
from deckstrata.streaming.upserts import upsert_current_cards, maintain_nation_counts


def extract_changes(spark: SparkSession, args: Namespace) -> None:
    """Export only the cards inserted or updated since the last extract."""
    database = open_database(spark, args)
    incremental.extract_changed_cards(
        lambda condition: database.read("cards", where=condition),
        LandingFolder(spark, args.batches),
    )


def merge_export(spark: SparkSession, args: Namespace) -> None:
    """Merge a full export of the catalogue into Silver cards_tracked."""
    silver = open_lakehouse(spark, args).silver
    cards_df = spark.read.parquet(args.input)
    incremental.merge_catalogue(silver, cards_df, args.run_date or date.today())


def update_gold(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update Gold from Silver cards and children, and record which cards changed."""
    gold_update.update_gold(open_lakehouse(spark, args), args.run_id or new_run_id())


def repair_legacy(spark: SparkSession, args: Namespace) -> None:
    """Convert a legacy catalogue snapshot to the declared schema and store it."""
    repair_legacy_snapshot(open_lakehouse(spark, args), spark.read.parquet(args.input))


def seed_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Seed Silver cards_current from Bronze cards (one-time setup)."""
    lakehouse = open_lakehouse(spark, args)
    edits.seed_catalogue(lakehouse, lakehouse.bronze.read("cards"))


def apply_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of edits into Silver cards_current."""
    edits.apply_edits(open_lakehouse(spark, args), _read_edits(spark, args))


def build_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver card_history from the full edit feed."""
    edits.build_card_history(
        open_lakehouse(spark, args).silver, _read_edits(spark, args)
    )


def build_trend(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the report table nation_counts_by_day from Bronze cards and subsequent edits."""
    lakehouse = open_lakehouse(spark, args)
    cards_df = lakehouse.bronze.read("cards")
    counts_df = daily_nation_counts(
        cards_df, _read_edits(spark, args), args.export_date
    )
    lakehouse.reports.publish("nation_counts_by_day", counts_df)


def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Append incoming edit files to Bronze card_edits."""
    ingest_edits(open_lakehouse(spark, args), _open_inbox(args)).awaitTermination()


def stream_cards(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming edit files into Silver cards_current."""
    upsert_current_cards(
        open_lakehouse(spark, args), _open_inbox(args)
    ).awaitTermination()


def stream_spawn_chain(spark: SparkSession, args: Namespace) -> None:
    """Join incoming child records to Silver cards and append to Gold spawn_chain_live."""
    lakehouse = open_lakehouse(spark, args)
    version = lakehouse.silver.current_version("cards")
    cards_df = lakehouse.silver.read(version)
    extend_spawn_chain(
        lakehouse, _open_inbox(args), cards_df, version
    ).awaitTermination()


def stream_nation_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts per nation, seeded from Bronze cards."""
    lakehouse = open_lakehouse(spark, args)
    maintain_nation_counts(
        lakehouse, _open_inbox(args), lakehouse.bronze.read("cards")
    ).awaitTermination()


def stream_null_monitor(spark: SparkSession, args: Namespace) -> None:
    """Count nulls and late-arriving records in the edit stream, per edit date."""
    monitor_edit_nulls(
        open_lakehouse(spark, args), _open_inbox(args)
    ).awaitTermination()


def _read_edits(spark: SparkSession, args: Namespace) -> DataFrame:
    return FileStreamSource(args.input).arrived(spark, CARD_EDIT_SCHEMA)


def _open_inbox(args: Namespace) -> FileStreamSource:
    return FileStreamSource(args.input, interval=args.interval)


_STREAM_OPTIONS = (*LAKEHOUSE_OPTIONS, "--input", "--interval")

COMMANDS = (
    Command(extract_changes, ["--batches", "--readers"]),
    Command(merge_export, [*LAKEHOUSE_OPTIONS, "--input", "--run-date"]),
    Command(update_gold, [*LAKEHOUSE_OPTIONS, "--run-id"]),
    Command(repair_legacy, [*LAKEHOUSE_OPTIONS, "--input"]),
    Command(seed_catalogue, LAKEHOUSE_OPTIONS),
    Command(apply_edits, [*LAKEHOUSE_OPTIONS, "--input"]),
    Command(build_history, [*LAKEHOUSE_OPTIONS, "--input"]),
    Command(build_trend, [*LAKEHOUSE_OPTIONS, "--input", "--export-date"]),
    Command(stream_edits, _STREAM_OPTIONS),
    Command(stream_cards, _STREAM_OPTIONS),
    Command(stream_spawn_chain, _STREAM_OPTIONS),
    Command(stream_nation_counts, _STREAM_OPTIONS),
    Command(stream_null_monitor, _STREAM_OPTIONS),
)
