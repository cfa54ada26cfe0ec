from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deckstrata.llm.mixing import plan_mix, assign_cyclic_weights
from deckstrata.llm.running import with_running_total
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_largest_task_share
from tests.support.tables import make_df

SOURCES = ["big"] * 7 + ["mid", "mid", None]
ROWS = [(n, "word " * (1 + n % 9), "en", SOURCES[n % 10]) for n in range(900)]


def weights(**by_source):
    rows = [
        (None if source == "null" else source, weight)
        for source, weight in by_source.items()
    ]
    return make_df("source string, weight int", *rows)


@pytest.fixture(scope="module")
def mix():
    return plan_mix(
        documents(ROWS), weights(big=1, mid=2, null=3), budget_share=1.5, max_epochs=2
    )


def test_redistributes_unused_budget_of_exhausted_sources(mix):
    usage = mix.usage().collect()
    targets = {(row.source, row.source_size): row.target for row in usage}
    assert targets == {("big", 3150): 4050, ("mid", 900): 1800, (None, 450): 900}
    for (source, _), target in targets.items():
        assert 0 <= target - sum(row.taken for row in usage if row.source == source) < 9
    assert {row.taken / row.size for row in usage} == {1, 2}


def test_every_prefix_of_mix_matches_target_proportions(mix):
    rows = sorted(mix.documents().collect(), key=lambda row: row.position)
    sizes = [len(row.text.split()) for row in rows]
    assert [row.position for row in rows] == [0, *accumulate(sizes)][:-1]
    words_by_source = Counter()
    for row, size in zip(rows, sizes):
        words_by_source[row.source] += size
        assert (
            abs(words_by_source["big"] - words_by_source.total() * 4050 / 6750) < 2 * 9
        )
    epochs = [row.epoch for row in rows if row.source == "big"]
    assert epochs == sorted(epochs)
    expected_counts = {
        row.doc_id: row.taken / row.size for row in mix.usage().collect()
    }
    assert Counter(row.doc_id for row in rows) == expected_counts


@pytest.mark.usefixtures("as_if_large")
def test_mix_depends_on_seed_but_not_row_order_or_partitioning(mix):
    def collect_usage(seed):
        docs_df = documents(ROWS[::-1]).repartition(3)
        return (
            plan_mix(docs_df, weights(big=1, mid=2, null=3), 1.5, 2, seed)
            .usage()
            .collect()
        )

    assert_same_rows(collect_usage(seed=0), mix.usage())
    assert set(collect_usage(seed=1)) != set(mix.usage().collect())


def test_handles_edge_case_rows():
    rows = [
        (1, None),
        (2, ""),
        (3, "a\xa0b\tc"),
        (3, "a\xa0b\tc"),
        (None, "w " * 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents([*rows, (4, "no weight", None, "other")])
    )
    mix = plan_mix(
        docs_df.withColumn("Epoch", F.lit("old")), weights(null=1), 5, max_epochs=2
    )
    assert_same_rows(
        mix.usage().select("doc_id", "size", "taken"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 4),
            (3, 2, 4),
            (None, 200_000, 400_000),
            (4, 2, 0),
        ],
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == [*docs_df.columns, "epoch", "position"]
    assert_same_rows(
        mixed_df.select("doc_id", "key"), [(3, "extra")] * 4 + [(None, "extra")] * 2
    )


def test_empty_input_returns_empty_mix():
    mix = plan_mix(documents([]), assign_cyclic_weights(documents([]), [1]))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_weights_cycle_over_sources_in_code_point_order():
    docs_df = documents(
        (1, "", None, source) for source in [None, "é", "b", "😀", "￿", "B", "b"]
    )
    expected = zip(["B", "b", "é", "￿", "😀", None], [3, 1, 2, 3, 1, 2])
    assert_same_rows(assign_cyclic_weights(docs_df, (3, 1, 2)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_total_distributes_skewed_group_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", "16")
    df = spark.range(4000).selectExpr("id", "IF(id % 10 = 0, id % 3, NULL) AS part")
    result_df = with_running_total(df, "total", F.col("id"), ["id"], group=["part"])
    window_sum = F.sum("id").over(Window.partitionBy("part").orderBy("id"))
    assert_same_rows(result_df, df.withColumn("total", window_sum))
    assert get_largest_task_share(result_df.filter("total >= 0")) < 0.35
