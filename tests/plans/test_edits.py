from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PySparkException

from deckstrata.plans import keyed
from deckstrata.plans.edits import (
    CURRENT_TABLE,
    QUARANTINE_TABLE,
    VersionedCatalogue,
    apply_edits,
    seed_catalogue,
    versions_from_edits,
)
from deckstrata.queries.changes import CARD_EDIT_UPSERT_SQL
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, values
from tests.support.plans import get_plan_operators
from tests.support.tables import make_raw_df, with_failing_task, write_folder


@pytest.fixture(params=["with a delta", "compacted"])
def catalogue(request, lakehouse, monkeypatch):
    if request.param == "compacted":
        monkeypatch.setattr(keyed, "HARMLESS_DELTA_BYTES", 0)
        monkeypatch.setattr(keyed, "MAX_DELTA_SHARE", 0)
    return VersionedCatalogue(lakehouse.silver, CURRENT_TABLE)


def versions(day, cards=range(40), **overrides):
    """Build one version per card from an edit made on the given day of June 2025."""
    edit = {"edit_id": day, "modified_date": datetime(2025, 6, day), **overrides}
    return versions_from_edits(
        make_raw_df("card_edits", *(edit | {"card_id": card_id} for card_id in cards))
    )


def test_apply_edits_is_idempotent_and_independent_of_order_and_batching(
    lakehouse, catalogue, tmp_path
):
    tables = generate_edge_case_tables()
    edits = Random(1).sample(tables["card_edits"], len(tables["card_edits"]))
    seed_catalogue(lakehouse, make_raw_df("cards", *tables["cards"]))
    for batch in (edits[:50], edits[150:], edits[:50], edits[40:150]):
        apply_edits(lakehouse, make_raw_df("card_edits", *batch))

    tables_dir = write_folder(tmp_path / "tables", tables)
    assert_matches_sql(catalogue.read(), CARD_EDIT_UPSERT_SQL, tables_dir)
    invalid_edits = {
        (
            edit["edit_id"],
            "null_card_id" if edit["card_id"] is None else "null_modified_date",
        )
        for edit in edits
        if None in (edit["card_id"], edit["modified_date"])
    }
    quarantined_df = lakehouse.quarantine.read(QUARANTINE_TABLE)
    assert_same_rows(quarantined_df.select("edit_id", "reason"), invalid_edits)


def test_tombstone_survives_compaction_until_superseded_by_newer_edit(catalogue):
    for batch_df in (versions(1), versions(5, is_deleted=True), versions(2)):
        catalogue.upsert(batch_df)
    assert catalogue.versions.read().count() == 40

    catalogue.upsert(versions(4))
    assert catalogue.read().isEmpty()
    catalogue.upsert(versions(6, cards=[7]))
    assert values(catalogue.read(), "card_id") == [7]


def test_failed_upsert_leaves_catalogue_unchanged(catalogue):
    catalogue.upsert(versions(1))
    with pytest.raises(PySparkException):
        catalogue.upsert(with_failing_task(versions(2)))
    assert values(catalogue.read(), "edit_id") == [1] * 40


def test_catalogue_read_shuffles_only_delta(catalogue):
    catalogue.upsert(versions(1))
    catalogue.upsert(versions(2))
    operators = [
        name
        for name in get_plan_operators(catalogue.read())
        if name in ("Scan", "Exchange")
    ]
    assert operators == ["Scan", "Exchange", "Scan"]
