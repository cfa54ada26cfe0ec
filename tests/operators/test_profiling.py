from math import nan

from deckstrata.operators.profiling import column_profile, null_counts, table_summary
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

SCHEMA = "`a.b` string, `it's {x}` double, count boolean"


def test_null_counts_handles_special_column_names():
    counts_df = null_counts(
        make_df(SCHEMA, ("", nan, False), (None, None, None), (None, 0.0, True))
    )
    assert counts_df.first().asDict() == {"a.b": 2, "it's {x}": 1, "count": 1}


def test_empty_table_has_zero_nulls():
    assert_same_rows(null_counts(make_df(SCHEMA)), [(0, 0, 0)])


def test_null_counts_handles_wide_table(spark):
    wide_df = spark.range(300).selectExpr(
        *(f"IF(id < {n}, NULL, id) AS c{n}" for n in range(150))
    )
    assert list(null_counts(wide_df).first()) == list(range(150))


def test_profile_supports_grouping_and_custom_aggregates():
    df = make_df(SCHEMA, ("x", 1.0, True), ("x", None, True), (None, 2.0, None))
    assert_same_rows(
        column_profile(df, by=["count"], filled="count({value})"),
        [
            (True, "a.b", 1, "string", 2, 0, 2),
            (True, "it's {x}", 2, "double", 2, 1, 1),
            (None, "a.b", 1, "string", 1, 1, 0),
            (None, "it's {x}", 2, "double", 1, 0, 1),
        ],
    )


def test_summary_includes_empty_tables():
    tables = {"filled": make_df(SCHEMA, ("", None, None)), "empty": make_df("a int")}
    assert_same_rows(table_summary(tables), [("filled", 1, 3, 2), ("empty", 0, 1, 0)])
