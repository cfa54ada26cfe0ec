from concurrent.futures import ThreadPoolExecutor

import pytest

from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.sources import layer as layers
from deckstrata.sources.layer import Layer, PublishError
from tests.support.compare import assert_same_rows, values
from tests.support.plans import (
    get_largest_task_share,
    get_physical_plan,
    get_scanned_columns,
)
from tests.support.tables import make_df, with_failing_task


@pytest.fixture
def layer(lakehouse):
    return lakehouse.gold


def test_publish_overwrites_rows_and_schema(layer):
    layer.publish("t", make_df("a int, b string", (1, "x")))
    layer.publish("t", make_df("b bigint, c boolean, d string", (2, True, None)))
    assert layer.read("t").dtypes == [
        ("b", "bigint"),
        ("c", "boolean"),
        ("d", "string"),
    ]
    assert_same_rows(layer.read("t"), [(2, True, None)])


def test_failed_publish_reports_table_name_and_leaves_table_unchanged(spark, layer):
    layer.publish("t", spark.range(3))
    versions_before = layer.versions()
    with pytest.raises(PublishError, match=f"{layer.schema}.t"):
        layer.publish("t", with_failing_task(spark.range(10, 20)))
    assert values(layer.read("t"), "id") == [0, 1, 2]
    assert layer.versions() == versions_before


def test_failed_first_publish_does_not_create_table(spark, layer):
    with pytest.raises(PublishError):
        layer.publish("t", with_failing_task(spark.range(3)))
    assert not layer.exists("t")


def test_publish_all_leaves_tables_unchanged_if_any_write_fails(spark, layer):
    layer.publish_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PublishError):
        layer.publish_all({"a": spark.range(5), "b": with_failing_task(spark.range(5))})
    assert [layer.read(table).count() for table in "ab"] == [1, 1]


def test_reader_sees_consistent_snapshot_during_concurrent_publish(spark, layer):
    writer_layer = Layer(spark, layer.schema, layer.location, keep_versions=10)
    writer_layer.publish("t", spark.range(100).selectExpr("0 AS version"))

    def publish_versions():
        for version in range(1, 8):
            writer_layer.publish(
                "t", spark.range(100).selectExpr(f"{version} AS version")
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(publish_versions)
        while not future.done():
            assert values(layer.read("t").groupBy("version").count(), "count") == [100]
    future.result()


def test_view_always_exists_during_concurrent_redefinition(layer):
    layer.define_view("v", "SELECT 0 AS n")

    def redefine_view():
        for i in range(150):
            layer.define_view("v", f"SELECT {i} AS n")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(redefine_view)
        while not future.done():
            assert layer.exists("v")
    future.result()


def test_dataframe_is_pinned_to_version_at_read_time(spark, layer):
    layer.publish("t", spark.range(2))
    previous_df = layer.read("t")
    layer.publish("t", previous_df.selectExpr("id + 10 AS id"))
    assert values(previous_df, "id") == [0, 1]
    assert values(layer.read("t"), "id") == [10, 11]


@pytest.mark.parametrize("kept", [0, 2])
def test_retention_deletes_expired_versions_and_their_files(
    spark, layer, tmp_path, kept
):
    retention_layer = Layer(
        spark, layer.schema, str(tmp_path / "layer"), keep_versions=kept
    )
    for num_rows in range(1, 5):
        retention_layer.publish("t", spark.range(num_rows))
    stored_versions = retention_layer.versions()["t"]
    assert [
        retention_layer.read(version).count() for version in stored_versions
    ] == list(range(4 - kept, 5))
    assert (
        sorted(path.name for path in (tmp_path / "layer").iterdir()) == stored_versions
    )


def test_retention_limit_applies_across_layer_instances_in_same_run(spark, layer):
    other_run_version = f"t__v{'0' * 20}_abcdef"
    layer.create_schema()
    spark.range(9).write.saveAsTable(layer.name_of(other_run_version))
    for num_rows in range(4):
        Layer(spark, layer.schema, layer.location, keep_versions=1).publish(
            "t", spark.range(num_rows)
        )
    assert [layer.read(version).count() for version in layer.versions()["t"]] == [
        9,
        2,
        3,
    ]


def test_expired_versions_from_previous_runs_are_listed_but_not_deleted(
    spark, layer, monkeypatch
):
    for num_rows in range(4):
        # Simulate publishing each version from a separate process.
        monkeypatch.setattr(layers, "_WRITTEN_HERE", set())
        Layer(spark, layer.schema, layer.location).publish("t", spark.range(num_rows))
    stored_versions = layer.versions()["t"]
    assert len(stored_versions) == 4
    assert layer.expired_versions() == [
        layer.name_of(version) for version in stored_versions[:2]
    ]


def test_new_layer_has_no_tables_or_expired_versions(layer):
    assert not layer.exists("t")
    assert layer.expired_versions() == []


def test_table_properties_update_atomically_with_data(spark, layer):
    layer.publish("t", spark.range(1), {"batch": "it's 1"})
    with pytest.raises(PublishError):
        layer.publish("t", with_failing_task(spark.range(2)), {"batch": "2"})
    assert layer.properties("t") == {"batch": "it's 1"}
    layer.publish("t", spark.range(3))
    assert layer.properties("t") == {}


def test_table_names_are_case_insensitive(spark, layer):
    layer.publish("EXILE", spark.range(1))
    layer.publish("Exile", spark.range(2))
    assert layer.read("exile").count() == 2


def test_read_supports_predicate_pushdown_and_column_pruning(layer):
    layer.publish("t", make_df("a int, b int, c string", (1, 2, "x")))
    query = layer.read("t").filter("a = 1").select("b")
    assert "EqualTo(a,1)" in get_physical_plan(query)
    assert get_scanned_columns(query) == [{"a", "b"}]


def test_single_partition_output_can_be_read_in_parallel(spark, layer, configure):
    layer.publish("t", spark.range(400_000, numPartitions=1))
    configure("spark.sql.files.openCostInBytes", "0")
    assert get_largest_task_share(layer.read("t")) <= 0.5


def test_lakehouses_with_different_prefixes_are_isolated(spark, lakehouse):
    other_lakehouse = Lakehouse(
        spark, lakehouse.root, prefix=f"other_{lakehouse.prefix}"
    )
    lakehouse.gold.publish("t", spark.range(1))
    assert not other_lakehouse.gold.exists("t")
    assert other_lakehouse.gold.location != lakehouse.gold.location
    assert other_lakehouse.checkpoint_of("edits") != lakehouse.checkpoint_of("edits")


def test_root_path_supports_special_characters(spark, lakehouse, tmp_path):
    root = tmp_path / "it's a lake 100%"
    gold = Lakehouse(spark, str(root), lakehouse.prefix).gold
    gold.publish("t", spark.range(2))
    assert gold.read("t").count() == 2
    assert list(root.glob("*/*/*.parquet"))
