import pytest

from deckstrata.session import map_concurrently


def test_results_are_keyed_by_item_in_input_order(spark):
    assert list(map_concurrently(spark, str.upper, "cab").items()) == list(
        zip("cab", "CAB")
    )


def test_exception_is_raised_after_all_items_are_processed(spark):
    results = []

    def invert(number):
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, invert, [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_worker_threads_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert map_concurrently(spark, sc.getLocalProperty, ["owner"]) == {
            "owner": "nightly"
        }
    finally:
        sc.setLocalProperty("owner", None)
