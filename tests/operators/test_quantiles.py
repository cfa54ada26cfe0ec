from math import ceil
from random import Random

from pyspark.sql import functions as F

from deckstrata.operators.quantiles import quantiles
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

PERCENTS = (1, 50, 99, 100)


def test_percentiles_are_exact_within_and_across_buckets():
    rng = Random(1)
    groups = {
        "few values": [rng.randrange(-2, 5) for _ in range(500)],
        "many bands": [rng.randrange(-(2**31), 2**31) for _ in range(500)],
        "band borders": [-(2**31), -65537, -65536, -1, 0, 65535, 65536, 2**31 - 1],
        None: [3],
    }
    rows_with_values = [
        (group, value) for group, values in groups.items() for value in values
    ]
    df = make_df(
        "kind string, n int",
        *rows_with_values,
        ("few values", None),
        ("only nulls", None)
    )
    expected = [
        (
            group,
            "n",
            percent,
            len(values),
            sorted(values)[ceil(percent * len(values) / 100) - 1],
        )
        for group, values in groups.items()
        for percent in PERCENTS
    ]
    assert_same_rows(quantiles(df, "kind", {"n": F.col("n")}, PERCENTS), expected)
