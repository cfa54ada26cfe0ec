import pytest

from deckstrata.operators.projection import (
    MissingColumnsError,
    DuplicateColumnsError,
    cast_columns,
    drop_columns,
    select_columns,
    with_null_flags,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df


@pytest.fixture
def rows():
    return make_df("ID int, `a.b` string, flag int", (1, "", 0), (None, None, 1))


def test_select_columns_uses_requested_order_and_case(rows):
    assert select_columns(rows, ["a.b", "id"]).columns == ["a.b", "id"]


def test_select_columns_reports_all_missing_columns(rows):
    with pytest.raises(MissingColumnsError, match="attack, status"):
        select_columns(rows, ["attack", "id", "status"])


def test_drop_columns_is_case_insensitive_and_logs_missing_columns(rows, caplog):
    assert drop_columns(rows, ["A.B", "absent"]).columns == ["ID", "flag"]
    assert "absent" in caplog.text


def test_cast_columns_preserves_column_order(rows):
    cast_df = cast_columns(rows, {"flag": "boolean", "ID": "bigint"})
    assert cast_df.dtypes == [("ID", "bigint"), ("a.b", "string"), ("flag", "boolean")]


def test_null_flags_are_appended_in_order_and_true_only_for_nulls(rows):
    flagged_df = with_null_flags(rows, ["flag", "a.b"])
    assert flagged_df.columns[3:] == ["flag_is_null", "a.b_is_null"]
    assert_same_rows(
        flagged_df, [(1, "", 0, False, False), (None, None, 1, False, True)]
    )


def test_null_flags_reject_missing_columns_and_name_collisions(rows):
    with pytest.raises(MissingColumnsError):
        with_null_flags(rows, ["unknown"])
    with pytest.raises(DuplicateColumnsError, match="id_is_null"):
        with_null_flags(with_null_flags(rows, ["id"]), ["ID"])
