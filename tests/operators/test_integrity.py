import pytest

from deckstrata.operators.integrity import (
    check_relationships,
    count_duplicates,
    find_duplicates,
    find_spelling_variants,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_largest_task_share
from tests.support.tables import make_df


def keys(*key_values):
    return make_df("key int", *((key,) for key in key_values))


def test_counts_each_type_of_referential_integrity_violation():
    report_df = check_relationships(
        keys(1, 1, 2, 2, 2, 3, None), {"some": keys(1, 9, 9, None), "none": keys()}
    )
    assert_same_rows(
        report_df, [("some", 2, 1, 1, 2, 4, False), ("none", 2, 1, 0, 0, 6, False)]
    )


def test_duplicate_matching_is_exact_and_null_safe():
    df = make_df(
        "id int, name string", (5, None), (3, None), (1, "a"), (2, "A"), (4, "")
    )
    assert_same_rows(find_duplicates(df, "id", ["name"]), [(3, 3, 2), (5, 3, 2)])


@pytest.mark.usefixtures("as_if_large")
def test_large_duplicate_group_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS content")
    duplicates_df = find_duplicates(df, "id", ["content"])
    assert_same_rows(duplicates_df, [(key, 0, 3000) for key in range(0, 9000, 3)])
    assert get_largest_task_share(duplicates_df) < 2 / 16


def test_counts_duplicates_before_and_after_projection():
    df = make_df(
        "parent int, child string, picture string",
        *[(None, "a", "x")] * 2,
        (None, "a", "y"),
        (None, "b", "x"),
        (1, "a", "x"),
    )
    assert_same_rows(
        count_duplicates(df, "parent", ["parent", "child"]),
        [(None, 4, 3, 2, 3), (1, 1, 1, 1, 1)],
    )


def test_spelling_variants_differ_only_by_case_and_surrounding_spaces():
    spellings = ["élan", "Élan ", "élan\t", "elan", "", " ", " ", None]
    df = make_df("label string", *((spelling,) for spelling in spellings))
    assert_same_rows(
        find_spelling_variants(df, ["label"]).drop("column_name"),
        [
            ("élan", "élan", 1, "Élan "),
            ("Élan ", "élan", 1, "Élan "),
            ("", "", 1, " "),
            (" ", "", 2, " "),
        ],
    )
