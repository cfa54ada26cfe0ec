from deckstrata.plans.lakehouse import Lakehouse
from deckstrata.sources.batches import BatchLog
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def test_append_resolves_columns_by_name_and_is_idempotent_per_batch_id(lakehouse):
    log = BatchLog(lakehouse.gold, "t")
    batch_df = make_df("a bigint, b string", (1, "x"))
    log.start_anew(batch_df.schema)
    for batch_id in ("it's 0", "it's 0", None):
        log.append(batch_df, batch_id)
    log.append(make_df("b string, a int", ("y", 2)))
    assert_same_rows(log.read(), [(1, "x"), (1, "x"), (2, "y")])

    log.start_anew(batch_df.schema)
    assert log.read().isEmpty()


def test_batches_are_written_under_table_path_with_special_characters_in_root(
    spark, lakehouse, tmp_path
):
    root = tmp_path / "it's a lake 100%"
    log = BatchLog(Lakehouse(spark, str(root), lakehouse.prefix).gold, "t")
    log.start_anew(spark.range(2).schema)
    log.append(spark.range(2))
    assert log.read().count() == 2
    assert list(root.glob("*/t__v*/*/*.parquet"))
    assert log.layer.size_in_bytes(log.layer.current_version("t")) > 0
