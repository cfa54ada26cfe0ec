"""Toxicity scoring with a convolutional network and per-language thresholds.

A single network scores all languages, but its accuracy varies by language, so scores are not
directly comparable. Part of the sample is held out as a calibration set and used to choose the
threshold that maximises F1 for each language.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckstrata.llm.convolution import Network, encode, train
from deckstrata.llm.sampling import Example, SampleLimits, sample_labelled_texts
from deckstrata.llm.tasks import make_text_udf

# Every Nth example of each label is held out from training for calibration.
CALIBRATION_STEP = 5

# Languages with fewer toxic or clean calibration examples fall back to the common threshold.
MIN_CALIBRATION_EXAMPLES = 5

DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with per-language ``thresholds`` and a fallback for other languages."""

    network: Network
    thresholds: Mapping[str, float]
    common_threshold: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text, or 0 if it is null or has no words."""
        return make_text_udf(self._scores, "double")(text)

    def threshold(self, lang: Column) -> Column:
        """Return the minimum score classified as toxic for ``lang``, which may be null."""
        entries = [F.lit(part) for entry in self.thresholds.items() for part in entry]
        lang_threshold = (
            F.try_element_at(F.create_map(entries), lang) if entries else F.lit(None)
        )
        return F.coalesce(lang_threshold, F.lit(self.common_threshold))

    def _scores(self, texts: Sequence[str]) -> list[float]:
        return [self.network.probability(features) for features in encode(texts)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_limits: SampleLimits = SampleLimits(rows=10_000, chars=24_000_000),
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents labelled 0 (clean) or 1 (toxic).

    Language is used only for thresholds and does not affect scores. The minority class is
    overrepresented in the sample, so the output bias is corrected to compensate. If there are no
    toxic examples, all scores stay below the threshold.
    """
    examples = sample_labelled_texts(
        docs, labels, label_column, sample_limits, id_column, text_column, lang_column
    )
    encoded = [(example, *encode([example.text])) for example in examples]
    train_set = sorted(
        (pair for pair in encoded if pair[1].size), key=lambda pair: pair[0].label
    )
    calibration_slice = slice(CALIBRATION_STEP - 1, None, CALIBRATION_STEP)
    calibration_set = train_set[calibration_slice]
    del train_set[calibration_slice]

    network = train(
        [features for _, features in train_set], [bool(e.label) for e, _ in train_set]
    )
    for is_toxic, weight in {
        bool(example.label): example.weight for example in examples
    }.items():
        network.output_bias += log(weight) if is_toxic else -log(weight)

    scored = [
        (example, network.probability(features))
        for example, features in calibration_set
    ]
    fallback = find_best_threshold(scored, DEFAULT_THRESHOLD)
    thresholds = {
        lang: find_best_threshold(
            [pair for pair in scored if pair[0].group == lang], fallback
        )
        for lang in sorted({example.group for example, _ in scored} - {None})
    }
    return ToxicityModel(network, thresholds, fallback)


def find_best_threshold(
    scored: Sequence[tuple[Example, float]], default: float
) -> float:
    """Return the threshold that maximises sample-weighted F1, searching in steps of 0.01.

    Ties are broken by distance to ``default``.
    """
    is_toxic = np.array([bool(example.label) for example, _ in scored], bool)
    if min(is_toxic.sum(), (~is_toxic).sum()) < MIN_CALIBRATION_EXAMPLES:
        return default
    weights = np.array([example.weight for example, _ in scored])
    thresholds = np.array(
        sorted(np.arange(1, 100) / 100, key=lambda t: abs(t - default))
    )
    is_flagged = np.array([score for _, score in scored]) >= thresholds[:, None]
    f1 = (
        2
        * (is_flagged & is_toxic)
        @ weights
        / (is_flagged @ weights + is_toxic @ weights)
    )
    return float(thresholds[f1.round(9).argmax()])
