import pytest
from pyspark.errors import PySparkException

from deckstrata.sources.landing import LandingFolder, SnapshotError
from tests.support.compare import values
from tests.support.tables import with_failing_task, write_file


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


def test_read_returns_latest_complete_run(spark, landing):
    assert landing.write("t", spark.range(2), run=1) == 2
    assert landing.write("T", spark.range(3), run=2) == 3
    with pytest.raises(PySparkException):
        landing.write("t", with_failing_task(spark.range(9)), run=3)
    assert (landing.standing_run("t"), landing.started_runs()) == (2, {1, 2, 3})
    assert values(landing.read("t"), "id") == [0, 1, 2]
    assert landing.read_all_runs("t").count() == 5
    assert landing.replaced_folders("t") == [landing.complete_runs("t")[1]]


def test_failed_run_can_be_retried_but_complete_run_cannot_be_overwritten(
    spark, landing
):
    with pytest.raises(PySparkException):
        landing.write("t", with_failing_task(spark.range(9)), run=1)
    landing.write("t", spark.range(2), run=1)
    with pytest.raises(SnapshotError, match="exists already"):
        landing.write("t", spark.range(5), run=1)
    assert landing.read("t").count() == 2


def test_empty_table_preserves_schema(spark, landing):
    assert landing.write("t", spark.range(0), run=1) == 0
    assert landing.read("t").dtypes == [("id", "bigint")]


def test_file_lookup_is_case_insensitive_and_handles_glob_characters_in_path(
    spark, tmp_path
):
    landing_dir = tmp_path / "drop [1] {a,b}"
    write_file(landing_dir / "EXILE.parquet", "exile", [{"card_id": 1}])
    assert LandingFolder(spark, str(landing_dir)).read("Exile").count() == 1


def test_missing_snapshot_error_includes_table_name(landing):
    with pytest.raises(SnapshotError, match="snapshot of exile is missing"):
        landing.read("exile")


def test_corrupt_snapshot_error_includes_table_name(landing, tmp_path):
    # Simulate a corrupt snapshot with a deliberately invalid Parquet file.
    (tmp_path / "exile.parquet").write_text("no Parquet in here")
    with pytest.raises(SnapshotError, match="snapshot of exile .* cannot be read"):
        landing.read("exile")
