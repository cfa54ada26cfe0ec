import pytest

from deckstrata.llm.quality import fit_quality_model
from tests.llm.corpus import (
    apply_to_texts,
    documents,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df

# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", "~~ "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(10)),
]


def make_labelled_texts(seeds):
    return [
        (
            (TEXT_CORRUPTIONS[seed % 3](generate_text(seed, 60)), 0)
            if seed % 4 == 0
            else (generate_text(seed, 60), 1)
        )
        for seed in seeds
    ]


def fit(texts, labels):
    docs_df = with_conflicting_columns(make_docs_df(texts))
    return fit_quality_model(docs_df, make_df("doc_id long, quality int", *labels))


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(
        *make_labelled_texts(range(200)), (None, 1), (" ", 0), ("unlabelled", None)
    )
    return fit(texts, [*enumerate(labels), (0, labels[0]), (None, 1), (999, 0)])


def test_classifies_held_out_texts_correctly(model):
    texts, labels = zip(*make_labelled_texts(range(1000, 1200)))
    assert [int(score >= 0.3) for score in apply_to_texts(model.score, texts)] == list(
        labels
    )


def test_score_uses_full_text_and_is_deterministic(model):
    text_with_corrupt_tail = (
        f"{generate_text(1, 2000)} {generate_text(2, 200_000).upper()}"
    )
    texts = [text_with_corrupt_tail, "ba", None, "", "\n", "ba"]
    corrupt_score, first_score, *blank_scores, second_score = apply_to_texts(
        model.score, texts
    )
    assert (
        corrupt_score < 0.3
        and first_score == second_score
        and blank_scores == [0.0] * 3
    )


def test_fits_with_zero_or_one_label():
    assert apply_to_texts(fit(["some text"], []).score, ["other"]) == [0.5]
    assert apply_to_texts(fit(["some text"], [(0, 1)]).score, ["other"])[0] > 0.5
    assert documents([]).select(fit([], []).score("text")).isEmpty()
