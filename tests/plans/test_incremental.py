from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from deckstrata.plans import incremental
from deckstrata.sources.landing import LandingFolder
from deckstrata.sources.layer import PublishError
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_raw_df, with_failing_task

EARLY = datetime(2025, 3, 9, 2, 30)
LATE = datetime(2025, 3, 9, 2, 30, 0, 1)
TODAY = date(2025, 6, 1)
TOMORROW = date(2025, 6, 2)


@pytest.fixture
def batches(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "batches"))


def extract_changed_ids(batches, *cards):
    return values(
        incremental.extract_changed_cards(make_raw_df("cards", *cards).where, batches),
        "card_id",
    )


def test_watermark_persists_across_runs_and_never_decreases(batches):
    cards = [
        {"card_id": 1, "created_date": EARLY},
        {"card_id": 2, "created_date": LATE, "modified_date": EARLY},
        {"card_id": 3},
    ]
    assert extract_changed_ids(batches, *cards) == [1, 2, 3]
    assert extract_changed_ids(batches, *cards) == [2, 3]
    assert extract_changed_ids(batches, cards[0]) == []
    assert incremental.read_watermark(batches) == str(LATE)


def test_failed_batch_does_not_advance_watermark(batches):
    extract_changed_ids(batches, {"card_id": 1, "created_date": EARLY})
    modified_df = make_raw_df("cards", {"card_id": 1, "modified_date": LATE})
    with pytest.raises(PySparkException):
        incremental.extract_changed_cards(
            lambda condition: with_failing_task(modified_df), batches
        )
    assert incremental.read_watermark(batches) == str(EARLY)


def test_merge_catalogue_is_atomic_and_idempotent(lakehouse):
    silver = lakehouse.silver
    export_df = make_raw_df("cards", {"card_id": 1}, {"card_id": 2})
    incremental.merge_catalogue(silver, export_df, TODAY)
    expected_rows = silver.read(incremental.TRACKED_TABLE).collect()

    with pytest.raises(PublishError):
        incremental.merge_catalogue(
            silver, with_failing_task(export_df.limit(1)), TOMORROW
        )
    assert_same_rows(silver.read(incremental.TRACKED_TABLE), expected_rows)
    incremental.merge_catalogue(silver, export_df, TOMORROW)
    assert_same_rows(silver.read(incremental.TRACKED_TABLE), expected_rows)
