"""Hierarchical language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear support vector machine (SVM). Within a family, one-vs-one SVMs
vote on the language. Each is trained only on its two languages, so its weights concentrate on the
few features that distinguish closely related languages.

The features are the hashed words and character n-grams of a text's distinct words. The SVMs are
trained on chunks of a few words, so they also work on short texts.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame

from deckstrata.functions.names import column
from deckstrata.llm.sampling import Example, SampleLimits, sample_labelled_texts
from deckstrata.llm.tasks import make_text_udf
from deckstrata.llm.words import Bag, Words, alphabetic, run_indices

UNDETERMINED = "und"

# Groups of closely related languages, by their ISO 639-1 codes.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

FEATURE_BITS = 17
GRAM_SIZES = (1, 2, 3, 4)
CHUNK_WORDS = 8
SVM_COST = 30.0
SVM_EPOCHS = 4

# Gives a confidence of 0.95 at the edge of the SVM margin and 0.5 on the decision boundary.
CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM weights (``machine``) and one-vs-one weights per language pair."""

    name: str
    languages: tuple[str, ...]
    machine: np.ndarray
    pair_machines: Mapping[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The family classifiers (empty without training data) and the characters seen in training."""

    families: tuple[FamilyClassifier, ...]
    alphabet: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict a struct of ``lang``, ``family`` and ``score`` from the full text alone.

        The score is the product of the family confidence, the language confidence and the fraction
        of letters seen in training. It is about 0.25 for an even mix of languages, and 0 for an
        unseen script. Null texts and texts without letters get ``und``, a null family and score 0,
        as does every text if the model has no languages. Tied votes are broken by the largest
        minimum margin, then alphabetically.
        """
        return make_text_udf(self._predict, "lang string, family string, score double")(
            text
        )

    def _predict(self, texts: Sequence[str]) -> list[tuple[str, str | None, float]]:
        results = [(UNDETERMINED, None, 0.0)] * len(texts)
        if not self.families:
            return results
        features = _Features(texts)
        margins = np.stack(
            [features.margins(family.machine) for family in self.families]
        )
        sorted_margins = np.sort(margins, axis=0)
        family_margins = (
            (sorted_margins[-1] - sorted_margins[-2]) / 2
            if len(sorted_margins) > 1
            else np.full(len(texts), np.inf)
        )
        family_indices = np.where(features.counts > 0, margins.argmax(axis=0), -1)
        base_scores = _margin_to_confidence(
            family_margins
        ) * features.share_of_letters_in(self.alphabet)
        for family_index, family in enumerate(self.families):
            if len(text_indices := np.flatnonzero(family_indices == family_index)):
                language_indices, language_margins = _vote(family, features)
                scores = base_scores * _margin_to_confidence(language_margins)
                for i in text_indices:
                    results[i] = (
                        family.languages[language_indices[i]],
                        family.name,
                        scores[i],
                    )
        return results


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample: SampleLimits = SampleLimits(rows=4000, chars=2_400_000),
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded ``sample`` of the documents of every non-null language.

    A language not listed in ``families`` forms its own family. Region and script subtags, as in
    ``pt-BR``, are ignored when looking up the family.
    """
    examples = sample_labelled_texts(
        docs, docs, lang_column, sample, id_column, text_column
    )
    chunks = _chunk_by_language(examples)
    characters = set().union(*(example.text.lower() for example in examples))
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(chunks):
        code = re.split("[-_]", language.lower())[0]
        languages_by_family.setdefault(family_by_code.get(code, code), []).append(
            language
        )

    def fit_binary(positive: Sequence[str], negative: Sequence[str]) -> np.ndarray:
        return _fit_svm(
            *(
                [chunk for lang in langs for chunk in chunks[lang]]
                for langs in (positive, negative)
            )
        )

    def fit_family(name: str, languages: Sequence[str]) -> FamilyClassifier:
        pair_weights = {
            (a, b): fit_binary([languages[a]], [languages[b]])
            for a, b in combinations(range(len(languages)), 2)
        }
        return FamilyClassifier(
            name,
            tuple(languages),
            fit_binary(languages, sorted(chunks.keys() - languages)),
            pair_weights,
        )

    classifiers = tuple(
        fit_family(name, languages)
        for name, languages in sorted(languages_by_family.items())
    )
    return LanguageModel(classifiers, np.array(sorted(map(ord, characters)), np.uint32))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` in a known language.

    The default threshold rejects unseen scripts but keeps texts that mix known languages. Null
    texts and texts without letters are always dropped. A model with no languages drops only those.
    """
    text = column(text_column)
    if not model.families:
        return docs.filter(text.rlike(r"\p{L}"))
    prediction = model.predict(text)
    return docs.filter(prediction.family.isNotNull() & (prediction.score >= min_score))


class _Features:
    """Features for a batch of texts, computed once per distinct word in the batch."""

    def __init__(self, texts: Sequence[str]):
        words = _tokenize(texts)
        self._vocabulary, word_ids = words.vocabulary()
        self._feature_word, self._feature = self._vocabulary.subwords(
            GRAM_SIZES, FEATURE_BITS
        )
        text_word_keys = np.sort((run_indices(words.counts) << 32) | word_ids)
        distinct_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
        self._text = distinct_keys >> 32
        self._word = distinct_keys & 0xFFFFFFFF
        self._texts = len(texts)
        self.counts = self._per_text(np.bincount(self._feature_word))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's SVM margin, the mean weight of its features."""
        per_word = np.bincount(self._feature_word, weights[self._feature])
        return self._per_text(per_word) / np.maximum(self.counts, 1)

    def share_of_letters_in(self, alphabet: np.ndarray) -> np.ndarray:
        """Return the fraction of letters in each text's distinct words that are in ``alphabet``."""
        lengths = np.diff(self._vocabulary.bounds)
        per_word = np.bincount(
            run_indices(lengths), np.isin(self._vocabulary.letters, alphabet)
        )
        return self._per_text(per_word) / np.maximum(self._per_text(lengths), 1)

    def _per_text(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, per_word[self._word], self._texts)


def _tokenize(texts: Sequence[str]) -> Words:
    return Words.split([text.lower() for text in texts], alphabetic)


def _vote(
    family: FamilyClassifier, features: _Features
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the index and minimum margin of the language with the most votes."""
    shape = (len(family.languages), len(features.counts))
    votes = np.zeros(shape)
    min_margins = np.full(shape, np.inf)
    for pair, weights in family.pair_machines.items():
        margins = features.margins(weights)
        for language, margin in zip(pair, (margins, -margins)):
            votes[language] += margin > 0
            min_margins[language] = np.minimum(min_margins[language], margin)
    candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
    return candidate_margins.argmax(axis=0), candidate_margins.max(axis=0)


def _margin_to_confidence(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(CONFIDENCE_SLOPE * margin / 2)) / 2


def _chunk_by_language(examples: Sequence[Example]) -> dict[str, list[Bag]]:
    """Split each sampled text into consecutive word chunks and group their features by language."""
    chunks: dict[str, list[Bag]] = {}
    for example in examples:
        word_indices, features = _tokenize([example.text]).subwords(
            GRAM_SIZES, FEATURE_BITS
        )
        if len(word_indices):
            chunk_ids = word_indices // CHUNK_WORDS
            chunk_features = np.split(
                features[np.argsort(chunk_ids)], np.cumsum(np.bincount(chunk_ids))[:-1]
            )
            chunks.setdefault(str(example.label), []).extend(
                map(Bag.of, chunk_features)
            )
    return chunks


def _fit_svm(positive: Sequence[Bag], negative: Sequence[Bag]) -> np.ndarray:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    bags = [*positive, *negative]
    labels = [1.0] * len(positive) + [-1.0] * len(negative)
    squared_norms = [float(bag.shares @ bag.shares) for bag in bags]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(bags)
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for i in rng.permutation(len(bags)).tolist():
            (features, values), label, dual = bags[i], labels[i], duals[i]
            residual = 1 - label * float(weights.take(features) @ values)
            duals[i] = min(max(dual + residual / squared_norms[i], 0.0), SVM_COST)
            if duals[i] != dual:
                weights[features] += (duals[i] - dual) * label * values
    return weights
