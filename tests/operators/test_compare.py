from deckstrata.operators.compare import compare_tables, diff_by_key
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

SCHEMA = "id int, name string, cost int, picture string"


def test_diff_lists_changed_columns_in_schema_order():
    old_df = make_df(
        SCHEMA, (1, "a", None, "x"), (2, "b", 1, None), (3, None, None, None)
    )
    new_df = make_df(
        SCHEMA, (1, "a", None, "y"), (2, "B", None, None), (4, None, None, None)
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, "id", ["name", "cost"]),
        [(2, "changed", "name,cost"), (3, "removed", None), (4, "added", None)],
    )


def test_compares_tables_as_multisets_by_column_name():
    left_df = make_df("a int, b string", (1, None), (1, None), (1, None), (2, "x"))
    pairs = {
        "reordered": (left_df, left_df.selectExpr("b AS B", "a")),
        "same count": (
            left_df,
            make_df("a int, b string", (1, None), (2, "x"), (2, "x"), (2, "X")),
        ),
        "other columns": (left_df, left_df.toDF("a", "c")),
        "empty": (left_df.limit(0), left_df.limit(0)),
    }
    assert_same_rows(
        compare_tables(pairs),
        [
            ("reordered", 4, 4, 0, 0, True),
            ("same count", 4, 4, 2, 2, False),
            ("other columns", 4, 4, 4, 4, False),
            ("empty", 0, 0, 0, 0, True),
        ],
    )
