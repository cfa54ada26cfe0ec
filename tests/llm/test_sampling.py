from collections import Counter

from deckstrata.llm.sampling import SampleLimits, sample_labelled_texts
from tests.llm.corpus import (
    documents,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df


def sample(docs_df, labels, limits):
    labels_df = make_df("doc_id long, good int", *labels)
    return sample_labelled_texts(docs_df, labels_df, "good", limits, "doc_id", "text")


def test_sample_respects_limits_and_stratifies_by_label():
    docs_df = make_docs_df(generate_text(seed, 20) for seed in range(2000))
    labels = [(doc_id, int(doc_id % 100 == 0)) for doc_id in range(2000)]
    row_limited_sample = sample(docs_df, labels, SampleLimits(rows=100, chars=10**6))
    assert Counter((e.label, e.weight) for e in row_limited_sample) == {
        (0, 1980 / 50): 50,
        (1, 1.0): 20,
    }
    assert (
        sample(docs_df.repartition(3), labels[::-1], SampleLimits(100, 10**6))
        == row_limited_sample
    )
    assert (
        1500
        < sum(len(e.text) for e in sample(docs_df, labels, SampleLimits(100, 2000)))
        <= 2000
    )


def test_sample_excludes_invalid_and_duplicate_rows():
    rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (3, ""),
        (4, "c"),
        (5, "d"),
        (None, "e"),
        (6, "f" * 300),
    ]
    labels = [
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 0),
        (6, 0),
    ]
    examples = sample(
        with_conflicting_columns(documents(rows)), labels, SampleLimits(10, 1000)
    )
    assert [example.text for example in examples] == ["a"]
