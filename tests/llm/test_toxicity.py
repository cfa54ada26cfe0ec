"""Toxicity model tests, using synthetic nonsense words in place of real insults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckstrata.llm import convolution
from deckstrata.llm.sampling import Example
from deckstrata.llm.toxicity import (
    ToxicityModel,
    find_best_threshold,
    fit_toxicity_model,
)
from tests.llm.corpus import (
    apply_to_texts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df

INSULTS = {"en": "grumphx", "de": "knorzw"}


def make_labelled_rows(seeds):
    for seed in seeds:
        lang = ("en", "de")[seed % 2]
        is_toxic = seed % 5 == 0
        insult = f"{INSULTS[lang]}{generate_text(-seed, 1)}!" if is_toxic else ""
        text = (
            f"{generate_text(seed, seed % 90)} {insult} {generate_text(seed + 5000, 9)}"
        )
        yield seed, text, lang, int(is_toxic)


def fit(rows):
    labels_df = make_df("doc_id long, toxic int", *((row[0], row[3]) for row in rows))
    return fit_toxicity_model(
        with_conflicting_columns(documents(row[:3] for row in rows)), labels_df
    )


@pytest.fixture(scope="module")
def model():
    edge_cases = [
        (900, None, None, 1),
        (901, "?!", "en", 0),
        (902, "b", None, None),
        (None, "a", "en", 1),
    ]
    return fit([*make_labelled_rows(range(500)), *make_labelled_rows([0]), *edge_cases])


def test_detects_unseen_insult_variants(model):
    rows = list(make_labelled_rows(range(1000, 1300)))
    scores = apply_to_texts(model.score, [row[1] for row in rows])
    assert [int(score >= 0.3) for score in scores] == [row[3] for row in rows]
    assert model.thresholds.keys() == {"de", "en"}


def test_detects_single_toxic_word_in_long_text(model):
    long_text = generate_text(1, 150_000)
    scores = apply_to_texts(
        model.score, [f"{long_text} KNORZWAL", long_text, long_text, None, "", "..."]
    )
    assert scores[0] > 0.3 > scores[1] == scores[2] and scores[3:] == [0.0] * 3


def test_wide_filters_capture_word_order_across_chunk_boundaries(monkeypatch):
    def make_text(seed):
        return f"{generate_text(seed, seed % 5)} {('away you', 'you away')[seed % 2]} {generate_text(-seed, 3)}"

    encoded_texts = convolution.encode([make_text(seed) for seed in range(700)])
    network = convolution.train(
        encoded_texts[:600], [seed % 2 == 1 for seed in range(600)]
    )
    scores = [network.probability(encoded) for encoded in encoded_texts[600:]]
    assert np.mean((np.array(scores) > 0.5) == np.arange(100) % 2) >= 0.95
    monkeypatch.setattr(convolution, "SLAB_WORDS", 2)
    assert [
        network.probability(encoded) for encoded in encoded_texts[600:]
    ] == pytest.approx(scores, abs=1e-5)


def test_best_threshold_separates_clean_and_toxic_scores():
    def make_scored_examples(clean_score, toxic_score, count=5):
        return [
            (Example("", 0, None, 1.0), clean_score),
            (Example("", 1, None, 1.0), toxic_score),
        ] * count

    assert find_best_threshold(make_scored_examples(0.6, 0.9), default=0.3) == 0.61
    assert find_best_threshold(make_scored_examples(0.05, 0.2), default=0.3) == 0.2
    assert find_best_threshold(make_scored_examples(0.1, 0.9), default=0.3) == 0.3
    assert (
        find_best_threshold(make_scored_examples(0.6, 0.9, count=4), default=0.3) == 0.3
    )


def test_unknown_languages_fall_back_to_common_threshold(model):
    threshold = ToxicityModel(
        model.network, {"en": 0.6}, common_threshold=0.4
    ).threshold
    assert apply_to_texts(threshold, ["en", "fi", None]) == [0.6, 0.4, 0.4]


def test_model_fitted_without_labels_predicts_non_toxic():
    untrained_model = fit([])
    assert apply_to_texts(
        untrained_model.score, [generate_text(1, 500)]
    ) < apply_to_texts(untrained_model.threshold, ["en"])
    assert documents([]).select(untrained_model.score(F.col("text"))).isEmpty()
