"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed into an embedding table. A document is represented by
the mean of its embeddings, which a softmax layer maps to the probability of high quality. The
embeddings and the layer are trained jointly with stochastic gradient descent.

Case and punctuation are preserved because they are strong quality signals. Mean pooling ignores
word order, so consecutive repeated words are counted as a separate feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from deckstrata.llm.sampling import Example, SampleLimits, sample_labelled_texts
from deckstrata.llm.tasks import make_text_udf
from deckstrata.llm.words import Bag, Words, not_ascii_space, run_indices

FEATURE_BITS = 18
GRAM_SIZES = (2, 3, 4)
DIMENSIONS = 16

# The repeat feature uses the row after the hashed features and weighs as much as a short word.
REPEAT_FEATURE = 1 << FEATURE_BITS
REPEAT_COUNT = 8

LEARNING_RATE = 0.5
EPOCHS = 4
MIN_STEPS = 6000


@dataclass(frozen=True)
class QualityModel:
    """Feature ``embeddings`` and a softmax layer over the low- and high-quality classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality, or 0 if null or blank."""
        # Pooling and the output layer are linear, so tasks only need one log-odds per feature.
        weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return make_text_udf(
            partial(_scores, weights, self.bias[1] - self.bias[0]), "double"
        )(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample: SampleLimits = SampleLimits(rows=6000, chars=12_000_000),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on a bounded ``sample`` of documents labelled 0 (low quality) or 1 (high quality).

    Sampling favours the minority class, and the bias term is corrected to compensate. With no
    labelled text, every non-blank text scores 0.5. With only one class, all scores skew towards it.
    """
    examples = sample_labelled_texts(
        docs, labels, label_column, sample, id_column, text_column
    )
    return _train_sgd([example for example in examples if example.text.strip()])


def _scores(weights: np.ndarray, bias: float, texts: Sequence[str]) -> np.ndarray:
    words = Words.split(texts, not_ascii_space)
    vocabulary, token_ids = words.vocabulary()
    vocab_ids, features = vocabulary.subwords(GRAM_SIZES, FEATURE_BITS)
    text_ids = run_indices(words.counts)
    is_repeat = (token_ids[1:] == token_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    repeats = REPEAT_COUNT * np.bincount(text_ids[1:][is_repeat], minlength=len(texts))

    total = np.bincount(
        text_ids, np.bincount(vocab_ids, weights[features])[token_ids], len(texts)
    )
    count = np.bincount(text_ids, np.bincount(vocab_ids)[token_ids], len(texts))
    logit = (total + repeats * weights[REPEAT_FEATURE]) / np.maximum(
        count + repeats, 1
    ) + bias
    return np.where(count > 0, (1 + np.tanh(logit / 2)) / 2, 0.0)


def _featurize(text: str) -> Bag:
    words = Words.split([text], not_ascii_space)
    repeats = REPEAT_COUNT * np.count_nonzero(np.diff(words.hashes()[0]) == 0)
    features = words.subwords(GRAM_SIZES, FEATURE_BITS)[1]
    return Bag.of(np.append(features, np.full(repeats, REPEAT_FEATURE)))


def _train_sgd(examples: Sequence[Example]) -> QualityModel:
    """Run SGD with one document per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((REPEAT_FEATURE + 1, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not examples:
        return QualityModel(embeddings, output, bias)

    bags = [_featurize(example.text) for example in examples]
    epochs = max(EPOCHS, MIN_STEPS // len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, index in enumerate(order):
        (features, freqs), lr = bags[index], LEARNING_RATE * (1 - step / len(order))
        vectors = embeddings.take(features, axis=0)
        doc_vector = freqs @ vectors
        logits = doc_vector @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[int(bool(examples[index].label))] -= 1
        # Normalize the update so the mean embedding moves equally for long and short documents.
        embeddings[features] = vectors - np.outer(
            lr * freqs / (freqs @ freqs), output @ error
        )
        output -= 0.1 * lr * np.outer(doc_vector, error)
        bias -= 0.1 * lr * error

    for label, weight in {
        bool(example.label): example.weight for example in examples
    }.items():
        bias[int(label)] += np.log(weight)
    return QualityModel(embeddings, output, bias)
