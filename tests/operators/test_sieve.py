import pytest

from deckstrata.operators import sieve as sieve_module
from deckstrata.operators.sieve import sparse_lookup_join, prefilter_by_keys
from tests.support.compare import assert_same_rows
from tests.support.plans import get_plan_operators


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("int(id) AS id", "1 AS block", "2 AS word_0")
    candidate_df, excluded_df = prefilter_by_keys(
        df, spark.range(0, 100_000, 10), "id", 10_000
    )
    assert candidate_df.filter("id % 10 = 0").count() == 10_000
    assert candidate_df.count() == 100_000 - excluded_df.count() < 10_500
    assert candidate_df.dtypes == excluded_df.dtypes == df.dtypes
    assert "Exchange" not in get_plan_operators(candidate_df) + get_plan_operators(
        excluded_df
    )


def test_prefilter_with_no_keys_excludes_all_rows(spark):
    candidate_df, excluded_df = prefilter_by_keys(
        spark.range(9), spark.range(0), "id", 0
    )
    assert (candidate_df.count(), excluded_df.count()) == (0, 9)


@pytest.mark.parametrize("limit", ["MAX_BLOCKS", "USEFUL_KEYS"])
def test_prefilter_keeps_all_matches_when_keys_exceed_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(sieve_module, limit, 2)
    df = spark.range(1000)
    candidate_df, excluded_df = prefilter_by_keys(df, df.filter("id < 200"), "id", 200)
    assert candidate_df.filter("id < 200").count() == 200
    assert_same_rows(candidate_df.union(excluded_df), df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(sieve_module, "MAX_BLOCKS", 1)
    fact_df = spark.range(900).selectExpr(
        "id % 2 AS value", "IF(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(100).selectExpr(
        "nullif(int(id), 2) AS key", "-id AS looked_up"
    )
    assert_same_rows(
        sparse_lookup_join(fact_df, lookup_df, "key", 100, how),
        fact_df.join(lookup_df, "key", how),
    )
