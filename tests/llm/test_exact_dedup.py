from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from deckstrata.llm import exact_dedup
from deckstrata.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from deckstrata.operators import sieve
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_same_rows

LONG_TEXT = "word " * 300_000

# Input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (1, "same", 3, 3, False),
    (3, "same", 3, 3, True),
    (None, "same", 3, 3, False),
    (4, "Same", 4, 1, True),
    (5, "same ", 5, 1, True),
    (6, "", 7, 2, False),
    (7, None, 7, 2, True),
    (8, "twice", 8, 2, True),
    (8, "twice", 8, 2, False),
    (8, "é", 8, 1, True),
    (None, "nameless", None, 2, True),
    (None, "nameless", None, 2, False),
    (9, LONG_TEXT + "a", 11, 2, False),
    (10, LONG_TEXT + "b", 10, 1, True),
    (11, LONG_TEXT + "a", 11, 2, True),
]


@pytest.mark.parametrize("salted", [1, 1000], ids=["unsalted", "salted"])
@pytest.mark.parametrize(
    "digest", [F.xxhash64, F.length], ids=["hash", "colliding digest"]
)
def test_deduplicates_only_identical_texts(monkeypatch, salted, digest):
    monkeypatch.setattr(exact_dedup, "MAX_SALTED_DIGESTS", salted)
    docs_df = with_conflicting_columns(documents(case[:2] for case in CASES))
    assert_same_rows(
        find_exact_duplicates(docs_df, digest=digest),
        [
            (doc_id, *expected, sha256((text or "").encode()).hexdigest())
            for doc_id, text, *expected in CASES
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df, digest=digest)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_rows = [(*case[:2], "extra") for case in CASES if case[-1]]
    assert_same_rows(deduped_df.select("doc_id", "text", "rank"), expected_rows)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_text_is_preaggregated_to_one_row_per_task_and_salt(spark, monkeypatch):
    partial_dfs = []
    original_fn = exact_dedup._overall_winners

    def capture_partial_results(partial_df, merges):
        partial_dfs.append(partial_df)
        return original_fn(partial_df, merges)

    monkeypatch.setattr(exact_dedup, "_overall_winners", capture_partial_results)
    text_sql = "IF(id % 3 = 0, 'hot', string(id)) AS text"
    docs_df = spark.range(30_000, numPartitions=12).selectExpr("id AS doc_id", text_sql)
    duplicate_groups = (
        find_exact_duplicates(docs_df)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )
    assert_same_rows(
        duplicate_groups.count(),
        [(29_997, 10_000, True, 1), (29_997, 10_000, False, 9999)],
    )
    assert (
        partial_dfs[0].select("salt").distinct().count() == partial_dfs[0].count() == 12
    )


@pytest.mark.parametrize(
    ("limits", "fewest", "most"),
    [({}, 400, 450), ({"MAX_BLOCKS": 2}, 451, 1999), ({"USEFUL_KEYS": 2}, 2000, 2000)],
    ids=["sharp sieve", "crowded sieve", "no sieve"],
)
def test_prefilter_skips_unique_texts_without_missing_duplicates(
    spark, monkeypatch, limits, fewest, most
):
    candidate_counts = []
    original_fn = exact_dedup._salt_winners

    def capture_candidate_count(texts_df, *args):
        candidate_counts.append(texts_df.count())
        return original_fn(texts_df, *args)

    monkeypatch.setattr(exact_dedup, "_salt_winners", capture_candidate_count)
    for name, limit in limits.items():
        monkeypatch.setattr(sieve, name, limit)
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "string(id % 1800) AS text")
    assert_same_rows(
        find_exact_duplicates(docs_df).filter("kept").select("doc_id"),
        spark.range(200, 2000),
    )
    assert_same_rows(drop_exact_duplicates(docs_df), docs_df.filter("doc_id >= 200"))
    assert fewest <= min(candidate_counts) <= max(candidate_counts) <= most


def test_tie_breaking_is_independent_of_row_order():
    rows = [(1, "same", lang) for lang in ("de", "en", "fr", None)]
    assert_same_rows(
        *(drop_exact_duplicates(documents(order)) for order in (rows, rows[::-1]))
    )


def test_empty_input_returns_empty_result():
    assert find_exact_duplicates(documents([])).isEmpty()
    assert drop_exact_duplicates(documents([])).isEmpty()
