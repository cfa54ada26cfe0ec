import pytest

from deckstrata.operators.enrich import filter_by_flag, join_children
from deckstrata.operators.projection import DuplicateColumnsError
from deckstrata.operators.skew import WIDE_BROADCAST_ROWS, fits_broadcast
from deckstrata.sources.scratch import store
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators
from tests.support.tables import make_df


def test_filter_excludes_false_and_null_flags():
    df = make_df("id int, flag boolean", (1, True), (2, False), (3, None))
    assert_same_rows(filter_by_flag(df, "flag"), [(1, True)])


@pytest.mark.usefixtures("at_any_size")
def test_join_returns_one_row_per_matched_child():
    parents_df = make_df(
        "name string, id int", ("twins", 1), ("childless", 2), ("keyless", None)
    )
    children_df = make_df(
        "ID int, child string", (1, "a"), (1, "a"), (9, "orphan"), (None, "keyless")
    )
    joined_df = join_children(parents_df, children_df, "id")
    assert joined_df.columns == ["name", "id", "child"]
    assert_same_rows(joined_df, [("twins", 1, "a")] * 2)


@pytest.mark.parametrize(
    ("beyond", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_parent_broadcast_depends_on_row_count_not_file_size(spark, beyond, join):
    parents_df = spark.range(WIDE_BROADCAST_ROWS + beyond).selectExpr(
        "id", "repeat('a', 999) AS text"
    )
    assert join in get_plan_operators(
        join_children(store(parents_df).rows, spark.range(9), "id")
    )


def test_join_rejects_duplicate_non_key_columns():
    with pytest.raises(DuplicateColumnsError, match="created_date"):
        join_children(
            make_df("id int, created_date int"),
            make_df("id int, Created_Date int"),
            "id",
        )


def test_few_parents_with_long_texts_are_not_broadcast(spark):
    parents_df = spark.range(2000).selectExpr("id", "repeat('x', 10000) AS effect")
    joined_df = join_children(parents_df, spark.range(5), "id")
    assert "BroadcastExchange" not in get_plan_operators(joined_df)


def test_broadcast_size_check_avoids_full_table_scan(spark):
    text_expr = "IF(id < 900000, 'a', raise_error('read too far')) AS text"
    assert not fits_broadcast(
        spark.range(1_000_000, numPartitions=20).selectExpr("id", text_expr)
    )
