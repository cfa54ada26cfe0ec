from datetime import date

from deckstrata.operators.merge import latest_per_key, merge_export, init_tracking
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators
from tests.support.tables import make_df

FIRST, SECOND, THIRD = (date(2025, 6, day) for day in (1, 2, 3))


def make_export_df(*rows):
    return make_df("id int, name string", *rows)


def test_latest_per_key_returns_full_row_and_orders_nulls_first():
    df = make_df(
        "name string, id int, time int, serial int",
        ("a", 1, None, 9),
        ("b", 1, 5, None),
        (None, 1, 5, 1),
        ("c", 2, None, None),
    )
    latest_df = latest_per_key(df, ["id"], ["time", "serial"])
    assert_same_rows(latest_df, [(None, 1, 5, 1), ("c", 2, None, None)])
    assert "Window" not in get_plan_operators(latest_df)


def test_merge_records_change_type_and_is_idempotent():
    target_df = init_tracking(make_export_df((1, None), (2, "b"), (3, "c")), FIRST)
    source_df = make_export_df((1, None), (2, None), (4, "d"))
    merged_df = merge_export(target_df, source_df, "id", SECOND)
    assert_same_rows(
        merged_df,
        [
            (1, None, True, "inserted", FIRST),
            (2, None, True, "updated", SECOND),
            (3, "c", False, "deleted", SECOND),
            (4, "d", True, "inserted", SECOND),
        ],
    )
    assert_same_rows(merge_export(merged_df, source_df, "id", THIRD), merged_df)


def test_merge_reactivates_soft_deleted_row():
    deleted_df = merge_export(
        init_tracking(make_export_df((1, "a")), FIRST), make_export_df(), "id", SECOND
    )
    reactivated_df = merge_export(deleted_df, make_export_df((1, "a")), "id", THIRD)
    assert_same_rows(reactivated_df, [(1, "a", True, "inserted", THIRD)])
