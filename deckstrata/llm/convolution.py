"""A small convolutional neural network for binary text classification (based on Kim, 2014).

Each word vector is the sum of the hashed embeddings of the word and its stems, so that
out-of-vocabulary forms stay close to related words. Filters of several widths are convolved over
the words, followed by global max pooling and a logistic output. A phrase therefore contributes
equally regardless of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from deckstrata.llm.words import Words, alphanumeric, mix64

FEATURE_BITS = 20
STEM_LETTERS = (4, 5, 6)
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Long texts are likely to contain a hash collision with a predictive word. Hashing each feature to
# several embedding rows keeps a single collision too weak to dominate max pooling.
ROWS_PER_FEATURE = 2

# Chunk size, in words, for convolving long texts.
SLAB_WORDS = 20_000

LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.15
EPOCHS = 4
MIN_STEPS = 6000


def encode(texts: Sequence[str]) -> list[np.ndarray]:
    """Encode each text as a matrix of word and stem embedding indices, one column per word."""
    words = Words.split([text.lower() for text in texts], alphanumeric)
    hashes = np.repeat(words.hashes(STEM_LETTERS), ROWS_PER_FEATURE, axis=0)
    salts = np.arange(len(hashes), dtype=np.uint64)[:, None]
    rows = (mix64(hashes + salts) >> (64 - FEATURE_BITS)).astype(np.int32)
    return np.split(rows, words.offsets[1:-1], axis=1)


@dataclass
class Network:
    """Text CNN. ``kernels`` has axes (offset, dimension, filter); narrow filters end in zeros."""

    embeddings: np.ndarray
    kernels: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    def probability(self, rows: np.ndarray) -> float:
        """Return the predicted probability for one encoded text, or 0 if it has no words."""
        return self._forward(rows)[0] if rows.size else 0.0

    def learn(self, rows: np.ndarray, label: bool, lr_scale: float) -> None:
        """Take one SGD step on the log loss. Gradients reach only each filter's argmax window."""
        probability, pooled, max_positions = self._forward(rows)
        logit_grad = lr_scale * (probability - label)
        filter_grad = logit_grad * self.output * (pooled > 0)
        for offset, kernel in enumerate(self.kernels):
            active = np.flatnonzero(
                (offset < _filter_widths()) & (max_positions + offset < rows.shape[1])
            )
            active_rows = rows[:, max_positions[active] + offset]
            embedding_grad = filter_grad[active, None] * kernel.T[active]
            kernel[:, active] -= (
                LEARNING_RATE * filter_grad[active] * self._vectors(active_rows).T
            )
            np.subtract.at(
                self.embeddings, active_rows, EMBEDDING_RATE * embedding_grad
            )
        self.filter_bias -= LEARNING_RATE * filter_grad
        self.output -= LEARNING_RATE * logit_grad * pooled
        self.output_bias -= LEARNING_RATE * logit_grad

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).sum(axis=0)

    def _forward(self, rows: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the probability, max-pooled ReLU activations and each filter's argmax position."""
        filters = np.arange(len(self.output))
        maxima = np.full(len(filters), -np.inf, np.float32)
        max_positions = np.zeros_like(filters)
        for start in range(0, rows.shape[1], SLAB_WORDS):
            vectors = self._vectors(
                rows[:, start : start + SLAB_WORDS + len(self.kernels) - 1]
            )
            responses = vectors @ self.kernels[0]
            for offset in range(1, len(self.kernels)):
                responses[:-offset] += vectors[offset:] @ self.kernels[offset]
            chunk_argmax = responses[:SLAB_WORDS].argmax(axis=0)
            chunk_maxima = responses[chunk_argmax, filters]
            max_positions = np.where(
                chunk_maxima > maxima, start + chunk_argmax, max_positions
            )
            maxima = np.maximum(maxima, chunk_maxima)
        pooled = np.maximum(maxima + self.filter_bias, 0)
        logit = float(pooled @ self.output) + self.output_bias
        return float(1 + np.tanh(logit / 2)) / 2, pooled, max_positions


def train(texts: Sequence[np.ndarray], labels: Sequence[bool]) -> Network:
    """Train on non-empty encoded texts using SGD with linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    network = _init_network(texts, labels, rng)
    if texts:
        epochs = max(EPOCHS, MIN_STEPS // len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for step, index in enumerate(order):
            network.learn(texts[index], labels[index], 1 - step / len(order))
    return network


def _filter_widths() -> np.ndarray:
    return np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


def _init_network(
    texts: Sequence[np.ndarray], labels: Sequence[bool], rng: np.random.Generator
) -> Network:
    """Initialize filters randomly and embeddings from each feature's smoothed log-count ratio.

    Max pooling passes the gradient to only one position. Without this initialization it would rarely
    reach the few predictive words in a long text, and the network would overfit instead.
    """
    feature_counts = np.zeros((2, 1 << FEATURE_BITS))
    for rows, label in zip(texts, labels):
        feature_counts[int(label), rows] += 1
    positive_rate = (feature_counts[1].sum() + 1) / (feature_counts.sum() + 2)
    prior_strength = 4 / min(positive_rate, 1 - positive_rate)
    log_ratio = np.log1p(feature_counts[1] / (prior_strength * positive_rate))
    log_ratio -= np.log1p(feature_counts[0] / (prior_strength * (1 - positive_rate)))

    embeddings = np.zeros((len(log_ratio), DIMENSIONS), np.float32)
    embeddings[:, 0] = log_ratio / ROWS_PER_FEATURE
    widths = _filter_widths()
    kernels = 0.3 * rng.standard_normal(
        (widths.max(), DIMENSIONS, len(widths)), np.float32
    )
    kernels[:, 0] = kernels[:, 0] / 3 + 0.3 / widths
    kernels *= np.arange(widths.max())[:, None, None] < widths
    zeros = np.zeros(len(widths), np.float32)
    return Network(embeddings, kernels, zeros, zeros + 0.1, -3.0)
