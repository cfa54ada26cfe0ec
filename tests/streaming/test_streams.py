"""Test each streaming job with out-of-order input, restarts and a replayed micro-batch."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deckstrata.operators import skew
from deckstrata.plans.edits import CURRENT_TABLE
from deckstrata.plans.keyed import KeyedTable
from deckstrata.plans.silver import SILVER_RULES
from deckstrata.queries import streams
from deckstrata.streaming import appends, monitor, upserts
from deckstrata.streaming.inbox import FileStreamSource
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, values
from tests.support.plans import get_plan_operators, get_physical_plan
from tests.support.tables import make_raw_df, write_file, write_folder


class StreamFeeder:
    """Feeds one edge-case table to a file stream source, split across three files."""

    def __init__(self, base_dir: Path, table: str):
        tables = generate_edge_case_tables()
        self.table = table
        self.cards = make_raw_df("cards", *tables["cards"])
        self.whole_tables = write_folder(base_dir / "tables", tables)
        self.inbox = FileStreamSource(str(base_dir / "inbox"), max_files_per_batch=1)
        self._records = Random(1).sample(tables[table], len(tables[table]))

    def deliver(self, *parts: int) -> None:
        for part in parts:
            path = Path(self.inbox.path) / f"part-{part}.parquet"
            write_file(path, self.table, self._records[part::3])


@pytest.fixture
def edits(tmp_path):
    return StreamFeeder(tmp_path, "card_edits")


@pytest.fixture
def check_restarts(lakehouse):
    def check(start_query, feeder, layer, table, expected_sql):
        feeder.deliver(0, 1)
        start_query().awaitTermination()
        # Simulate a crash after the second batch is written but before its checkpoint commit.
        commits_dir = Path(urlparse(lakehouse.checkpoint_of(table)).path) / "commits"
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        feeder.deliver(2)
        start_query().awaitTermination()
        start_query().awaitTermination()
        layer.refresh(table)
        assert_matches_sql(layer.read(table), expected_sql, feeder.whole_tables)

    return check


def test_ingest_writes_each_row_exactly_once(lakehouse, edits, check_restarts):
    check_restarts(
        lambda: appends.ingest_edits(lakehouse, edits.inbox),
        edits,
        lakehouse.bronze,
        appends.EDITS_TABLE,
        "SELECT * FROM card_edits",
    )


def test_streaming_spawn_chain_matches_batch_result(
    lakehouse, tmp_path, check_restarts
):
    feeder = StreamFeeder(tmp_path, "spawnables")
    cards_df = SILVER_RULES["cards"].apply(feeder.cards)
    check_restarts(
        lambda: appends.extend_spawn_chain(lakehouse, feeder.inbox, cards_df),
        feeder,
        lakehouse.gold,
        appends.LIVE_CHAIN_TABLE,
        streams.STREAM_SPAWN_CHAIN_SQL,
    )


def test_upsert_keeps_latest_edit_per_card(lakehouse, edits, check_restarts):
    check_restarts(
        lambda: upserts.upsert_current_cards(lakehouse, edits.inbox),
        edits,
        lakehouse.silver,
        CURRENT_TABLE,
        streams.STREAM_LATEST_CARDS_SQL,
    )


def test_each_card_is_counted_once_under_its_latest_nation(
    lakehouse, edits, check_restarts
):
    check_restarts(
        lambda: upserts.maintain_nation_counts(lakehouse, edits.inbox, edits.cards),
        edits,
        lakehouse.reports,
        upserts.NATION_COUNTS_TABLE,
        streams.STREAM_NATION_COUNTS_SQL,
    )


def test_null_monitor_counts_each_edit_once_including_late_data(
    lakehouse, edits, check_restarts
):
    check_restarts(
        lambda: monitor.monitor_edit_nulls(lakehouse, edits.inbox),
        edits,
        lakehouse.audit,
        monitor.MONITOR_TABLE,
        streams.STREAM_NULL_MONITOR_SQL,
    )


@pytest.mark.parametrize("job", ["nation counts", "null monitor"])
def test_counts_recover_from_failure_between_writes(lakehouse, edits, monkeypatch, job):
    def run_job():
        if job == "null monitor":
            monitor.monitor_edit_nulls(lakehouse, edits.inbox).awaitTermination()
            return (
                lakehouse.audit.read(monitor.MONITOR_TABLE),
                streams.STREAM_NULL_MONITOR_SQL,
            )
        upserts.maintain_nation_counts(
            lakehouse, edits.inbox, edits.cards
        ).awaitTermination()
        return (
            lakehouse.reports.read(upserts.NATION_COUNTS_TABLE),
            streams.STREAM_NATION_COUNTS_SQL,
        )

    def fail_upsert(*args):
        raise OSError("made-up outage")

    edits.deliver(0)
    run_job()
    edits.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        run_job()
    assert_matches_sql(*run_job(), edits.whole_tables)


@pytest.mark.usefixtures("as_if_large")
def test_parent_key_skewed_after_startup_is_spread_across_tasks(
    lakehouse, tmp_path, monkeypatch
):
    stored_dfs, original_store = [], appends.store
    monkeypatch.setattr(skew, "FILTER_KEYS", 0)
    monkeypatch.setattr(
        appends, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    parents_df = make_raw_df(
        "cards", *({"card_id": card_id, "is_spawnable": True} for card_id in range(50))
    )
    (input_dir := tmp_path / "inbox").mkdir()
    child_records = [
        {"card_id": card_id if card_id < 50 else 7} for card_id in range(4000)
    ]

    source = FileStreamSource(str(input_dir), interval="0.1 seconds")
    query = appends.extend_spawn_chain(
        lakehouse, source, SILVER_RULES["cards"].apply(parents_df)
    )
    try:
        write_file(input_dir / "_arriving.parquet", "spawnables", child_records)
        (input_dir / "_arriving.parquet").rename(input_dir / "arrived.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    chain_df = lakehouse.gold.read(appends.LIVE_CHAIN_TABLE)
    rows_per_task = values(chain_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 1600
    # The parent lookup shuffles only the IDs in the micro-batch.
    assert get_plan_operators(stored_dfs[-1]).count("Exchange") == 1
    assert "Bucketed: true" in get_physical_plan(stored_dfs[-1])


def test_parents_are_materialized_once_per_cards_version(lakehouse, tmp_path):
    feeder = StreamFeeder(tmp_path, "spawnables")
    parent_versions = []
    feeder.deliver(0)
    cards_df = SILVER_RULES["cards"].apply(feeder.cards)
    for version in ("first", "first", "second"):
        appends.extend_spawn_chain(
            lakehouse, feeder.inbox, cards_df, version
        ).awaitTermination()
        parent_versions.append(
            lakehouse.gold.current_version(f"{appends.LIVE_CHAIN_TABLE}_parents")
        )
    assert parent_versions[0] == parent_versions[1] != parent_versions[2]


def test_job_with_trigger_interval_keeps_ingesting_new_files(lakehouse, edits):
    Path(edits.inbox.path).mkdir()
    query = appends.ingest_edits(
        lakehouse, FileStreamSource(edits.inbox.path, interval="0.1 seconds")
    )
    try:
        for file_number in (1, 2):
            staging_path = Path(edits.inbox.path) / f"_{file_number}.parquet"
            write_file(staging_path, "card_edits", [{"edit_id": file_number}])
            staging_path.rename(staging_path.with_name(f"{file_number}.parquet"))
            query.processAllAvailable()
            query.processAllAvailable()
            lakehouse.bronze.refresh(appends.EDITS_TABLE)
            assert lakehouse.bronze.read(appends.EDITS_TABLE).count() == file_number
    finally:
        query.stop()
