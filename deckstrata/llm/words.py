"""Vectorised tokenisation of text batches with NumPy, avoiding per-word Python overhead."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LetterPredicate = Callable[[np.ndarray], np.ndarray]


def not_ascii_space(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are not ASCII whitespace."""
    return (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))


def alphabetic(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters."""
    return np.strings.isalpha(_characters_up_to(code_points.max()))[code_points]


def alphanumeric(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters or digits."""
    return np.strings.isalnum(_characters_up_to(code_points.max()))[code_points]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts stored as flat arrays.

    Word i is ``letters[bounds[i]:bounds[i + 1]]``; text j starts at word ``offsets[j]``.
    """

    letters: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[str], is_letter: LetterPredicate) -> "Words":
        """Tokenise texts, treating code points that fail ``is_letter`` as delimiters."""
        chars = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        in_word = is_letter(chars)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_starts = run_offsets([len(text) + 1 for text in texts])
        return cls(
            chars[in_word],
            run_offsets(ends - starts),
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
        """Return 64-bit hashes: one row for the full words, then one row per prefix length."""
        indices = concat_ranges(0, np.diff(self.bounds)).view(np.uint64)
        sums = np.cumulative_sum(
            mix64(((indices + 1) << 21) | self.letters), include_initial=True
        )
        starts, ends = self.bounds[:-1], self.bounds[1:]
        prefix_ends = np.stack(
            [ends, *(np.minimum(starts + n, ends) for n in prefix_lengths)]
        )
        return sums[prefix_ends] - sums[starts]

    def vocabulary(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words as a single text, and each input word's vocabulary index."""
        encoded = pa.array(self.hashes()[0]).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.int64)
        word_indices = np.empty(len(encoded.dictionary), np.int64)
        word_indices[vocab_ids] = np.arange(len(vocab_ids))
        lengths = np.diff(self.bounds)[word_indices]
        letters = self.letters[concat_ranges(self.bounds[word_indices], lengths)]
        return (
            Words(letters, run_offsets(lengths), np.array([0, len(word_indices)])),
            vocab_ids,
        )

    def subwords(
        self, ngram_sizes: Sequence[int], bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and ``bits``-bit hashes for each word and its character n-grams.

        The start-of-word and end-of-word markers each count as one character.
        """
        lengths = np.diff(self.bounds)
        delimited = np.insert(self.letters.astype(np.uint64) + 2, self.bounds, 1)
        char_to_word = run_indices(lengths + 1)
        remaining_chars = (lengths + 2)[char_to_word] - concat_ranges(0, lengths + 1)
        word_indices = [np.arange(len(lengths))]
        hashes = [self.hashes()[0]]
        ngram_hashes = np.zeros(len(delimited) + 1, np.uint64)
        for size in range(1, max(ngram_sizes) + 1):
            ngram_hashes = mix64(ngram_hashes[:-1] + delimited[size - 1 :])
            if size in ngram_sizes:
                starts = np.flatnonzero(remaining_chars >= size)
                word_indices.append(char_to_word[starts])
                hashes.append(ngram_hashes[starts])
        return np.concatenate(word_indices), (
            np.concatenate(hashes) >> (64 - bits)
        ).view(np.int64)


class Bag(NamedTuple):
    """The distinct features of a training example and their relative frequencies."""

    features: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray) -> "Bag":
        """Build a bag of features with normalised counts."""
        unique_features, counts = np.unique(
            features.astype(np.int32), return_counts=True
        )
        return cls(unique_features, (counts / len(features)).astype(np.float32))


def _characters_up_to(max_code_point: int) -> np.ndarray:
    return np.arange(max_code_point + 1, dtype=np.uint32).view("U1")
