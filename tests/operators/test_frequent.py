from collections import Counter

import pytest
from pyspark.sql import functions as F

from deckstrata.operators.frequent import frequent_values

ROW_COUNT = 200_000


@pytest.mark.parametrize(
    "value",
    [
        pytest.param(
            "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 END", id="spread"
        ),
        pytest.param(
            "CASE WHEN id < 2000 THEN -1 WHEN id < 2999 THEN -2 END", id="in one task"
        ),
        pytest.param(
            "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN -id % 90 END", id="many"
        ),
    ],
)
@pytest.mark.parametrize("partitions", [1, 100])
def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(
    spark, value, partitions
):
    df = spark.range(ROW_COUNT, numPartitions=partitions).selectExpr(
        f"coalesce({value}, id) AS v"
    )
    exact_counts = Counter(dict(df.groupBy("v").count().filter("count > 1").collect()))
    estimates = {
        row.value: row for row in frequent_values(df, F.col("v"), 0.01).collect()
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * ROW_COUNT
    } <= set(estimates)
    assert -1 in estimates
    for key, row in estimates.items():
        assert exact_counts[key] >= 0.005 * ROW_COUNT
        assert abs(row.estimated_rows - exact_counts[key]) <= 0.0025 * ROW_COUNT
        assert row.table_rows == ROW_COUNT


def test_empty_table_has_no_frequent_values(spark):
    assert frequent_values(spark.range(0), F.col("id"), 0.01).collect() == []
