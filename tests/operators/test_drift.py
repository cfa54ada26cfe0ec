from math import nan

from deckstrata.operators.drift import null_drift, schema_drift
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


def test_schema_drift_matches_columns_by_name_not_position():
    old_df = make_df("Name string, cost double, gone int", ("", nan, None))
    new_df = make_df("cost int, name string, fresh boolean", (None, "a", False))
    assert_same_rows(
        schema_drift(old_df, new_df),
        [
            ("name", 1, 2, "string", "string", 1, 1, "same"),
            ("cost", 2, 1, "double", "int", 1, 0, "retyped"),
            ("gone", 3, None, "int", None, 0, None, "removed"),
            ("fresh", None, 3, None, "boolean", None, 1, "added"),
        ],
    )


def test_null_drift_counts_transitions_only_for_matching_keys():
    previous_df = make_df(
        "id int, `a.b` string", (1, "x"), (2, "x"), (3, None), (4, None)
    )
    current_df = make_df(
        "`a.b` string, id int", (None, 1), (None, 2), ("", 3), (None, 5), ("x", 6)
    )
    assert_same_rows(
        null_drift(previous_df, current_df, "id"),
        [("a.b", 2, 3, 0.5, 0.6, 2, 1), ("id", 0, 0, 0.0, 0.0, 0, 0)],
    )
