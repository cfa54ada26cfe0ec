import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deckstrata.operators.skew import (
    BROADCAST_ROWS,
    repartition_for_parallelism,
    find_hot_keys,
    join_many_to_many,
    join_many_to_one,
    lookup_join,
    with_group_totals,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_largest_task_share, get_plan_operators
from tests.support.tables import make_df


def make_skewed_df(spark, num_rows, hot_key="7L", num_partitions=32):
    """Build a DataFrame in which a third of the rows are exact duplicates with one hot key."""
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, nullif(id % 500, 1)) AS key",
        "IF(id % 3 = 0, 0, id) AS value",
    )


@pytest.fixture
def parents(spark):
    return spark.range(450).selectExpr("id AS key", "-id AS looked_up")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7L", "499L", "NULL"])
def test_salted_join_matches_plain_join(spark, parents, how, hot):
    skewed_df = make_skewed_df(spark, 900, hot)
    assert find_hot_keys(skewed_df, "key")
    assert_same_rows(
        join_many_to_one(skewed_df, parents, "key", how),
        skewed_df.join(parents, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot", ["7L", "NULL"])
@pytest.mark.parametrize("tasks", [1, 32, 200])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, parents, configure, hot, tasks
):
    configure("spark.sql.shuffle.partitions", "16")
    skewed_df = make_skewed_df(spark, 30_000, hot, tasks)
    assert get_largest_task_share(skewed_df.join(parents, "key", "left")) > 1 / 3
    assert (
        get_largest_task_share(join_many_to_one(skewed_df, parents, "key", "left"))
        < 2 / 16
    )


@pytest.mark.usefixtures("as_if_large")
def test_salting_is_independent_of_row_order_within_partition():
    rows = [(7 if i % 2 else i, i % 5) for i in range(200)]
    forward_df, reversed_df = (
        make_df("key int, value int", *ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    hot_keys = find_hot_keys(forward_df, "key")
    assert hot_keys.read_by_few_tasks
    assert_same_rows(hot_keys.deal(forward_df), hot_keys.deal(reversed_df))
    # The sort-merge join adds two sorts. The third makes salting deterministic and must not be optimised away.
    joined_df = join_many_to_one(forward_df, make_df("key int", (7,)), "key")
    assert get_plan_operators(joined_df).count("Sort") == 3


def test_join_many_to_one_rejects_full_outer_join(spark, parents):
    with pytest.raises(ValueError):
        join_many_to_one(make_skewed_df(spark, 9), parents, "key", "full")


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_handles_different_join_key_types(spark, parents):
    skewed_df = make_skewed_df(spark, 900).withColumn("key", F.col("key").cast("int"))
    assert find_hot_keys(skewed_df, "key", parents)
    assert_same_rows(
        join_many_to_one(skewed_df, parents, "key"), skewed_df.join(parents, "key")
    )


def test_small_input_has_no_hot_keys(spark):
    assert not find_hot_keys(make_skewed_df(spark, 900), "key")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_on_the_right", ["7L", "8L"])
def test_join_many_to_many_handles_skew_on_both_sides(spark, hot_on_the_right):
    left_df = make_skewed_df(spark, 150)
    right_df = make_skewed_df(spark, 120, hot_on_the_right).withColumnRenamed(
        "value", "other"
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_lookup_join_broadcasts_only_within_row_threshold(spark, parents):
    skewed_df = make_skewed_df(spark, 9)
    assert "BroadcastExchange" in get_plan_operators(
        lookup_join(skewed_df, parents, "key", BROADCAST_ROWS)
    )
    over_threshold_df = lookup_join(skewed_df, parents, "key", BROADCAST_ROWS + 1)
    assert "BroadcastExchange" not in get_plan_operators(over_threshold_df)


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_match_window_aggregate_without_skew(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 500) AS key")
    actual_df = with_group_totals(df, ["key"], [F.sum("id").alias("total")])
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(actual_df, expected_df)
    assert get_largest_task_share(actual_df) < 2 / 16


def test_repartitions_only_when_cores_would_be_idle(spark):
    assert (
        get_largest_task_share(
            repartition_for_parallelism(spark.range(999, numPartitions=1), "id")
        )
        < 0.3
    )
    assert "Exchange" not in get_plan_operators(
        repartition_for_parallelism(spark.range(999, numPartitions=4), "id")
    )
