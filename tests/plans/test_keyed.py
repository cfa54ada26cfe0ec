import pytest
from pyspark.errors import PySparkException

from deckstrata.plans import keyed
from deckstrata.plans.keyed import KeyedTable
from deckstrata.sources import bucketed
from deckstrata.sources.scratch import store
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators, get_physical_plan
from tests.support.tables import with_failing_task

KEY_COUNT = 100_000


def rows(spark, start, end, age):
    return spark.range(start, end).selectExpr(
        "id", f"{age} AS age", "md5(string(id)) AS filling"
    )


@pytest.fixture
def table(spark, lakehouse, monkeypatch):
    monkeypatch.setattr(keyed, "HARMLESS_DELTA_BYTES", 0)
    keyed_table = KeyedTable(lakehouse.silver, "t", "id", ["age"])
    keyed_table.upsert(rows(spark, 0, KEY_COUNT, age=1))
    return keyed_table


def test_small_upserts_write_one_delta_file_each_without_rewriting_base(spark, table):
    base_version = table.layer.current_version(table.base.name)
    for batch in range(50):
        table.upsert(rows(spark, 10 * batch, 10 * batch + 10, age=2 * (batch % 2)))
    assert table.layer.current_version(table.base.name) == base_version
    assert len(table.delta.read().inputFiles()) == 50
    assert_same_rows(
        table.read().groupBy("age").count(), [(1, KEY_COUNT - 250), (2, 250)]
    )


def test_large_delta_triggers_compaction_and_can_increase_bucket_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_BUCKET_BYTES", 300_000)
    table.upsert(rows(spark, KEY_COUNT // 2, 2 * KEY_COUNT, age=2))
    assert table.delta.read().isEmpty()
    assert len(table.base.read().inputFiles()) == table.base.bucket_count() > 4
    assert_same_rows(
        table.read().groupBy("age").count(),
        [(1, KEY_COUNT // 2), (2, 3 * KEY_COUNT // 2)],
    )
    assert get_plan_operators(table.read()).count("Exchange") == 1


@pytest.mark.parametrize("partitions", ["3", "16"])
def test_read_shuffles_only_delta(spark, table, configure, partitions):
    table.upsert(rows(spark, 0, 10, age=2))
    configure("spark.sql.shuffle.partitions", partitions)
    operators = [
        name
        for name in get_plan_operators(table.read())
        if name in ("Scan", "Exchange")
    ]
    assert operators == ["Scan", "Exchange", "Scan"]


def test_small_key_lookup_uses_bucket_pruning(spark, table):
    table.upsert(rows(spark, 7, 9, age=2))
    matched_df = table.rows_of(store(spark.range(7, 8)))
    assert_same_rows(matched_df.select("id", "age"), [(7, 2)])
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(matched_df)


def test_uncommitted_batch_is_not_visible(spark, table, monkeypatch):
    with pytest.raises(PySparkException):
        table.upsert(with_failing_task(rows(spark, 0, 10, age=2)))

    def fail_before_commit(statement, original_sql=spark.sql):
        if "ADD IF NOT EXISTS" in statement:
            raise OSError("made-up outage")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(spark, "sql", fail_before_commit)
        table.upsert(rows(spark, 0, 10, age=2))
    table.layer.refresh(table.delta.name)
    assert table.read().filter("age = 2").isEmpty()
