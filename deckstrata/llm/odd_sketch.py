"""MinHash signatures of word shingles, encoded as LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per MinHash sample.
Shared samples cancel in the XOR of two sketches, so its popcount reflects only the samples that
differ. Similar texts differ in few samples, so for them a 128-byte sketch is about as accurate as
the full signature of more than a kilobyte.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, exp, log, sqrt
from statistics import NormalDist

import numpy as np

from deckstrata.llm.words import (
    Words,
    mix64,
    not_ascii_space,
    run_offsets,
    concat_ranges,
)

SKETCH_BITS = 1024
SIGNATURE_TYPE = "n_shingles long, bands array<long>, sketch binary"


@dataclass(frozen=True)
class Similarity:
    """Matching criteria: the Jaccard similarity of two shingle sets must be at least ``threshold``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    becomes a single shingle. A pair exactly at the threshold shares no band with probability at
    most ``miss_probability``, and is even less likely to fail the sketch filter. False negatives
    are much rarer for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be at least 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_probability``."""
        p_collision = self.threshold**self.band_rows
        return (
            ceil(log(self.miss_probability) / log(1 - p_collision))
            if p_collision < 1
            else 1
        )

    @property
    def samples(self) -> int:
        """The length of the MinHash signature."""
        return self.bands * self.band_rows

    @property
    def max_sketch_distance(self) -> int:
        """The Hamming distance above which a pair is almost certainly below the threshold."""
        n_differing = self.samples * (1 - self.threshold)
        flips_per_bit = 2 * n_differing / SKETCH_BITS
        parity_bias = exp(-2 * flips_per_bit)
        sampling_variance = 4 * parity_bias**2 * n_differing * self.threshold
        collision_variance = (
            SKETCH_BITS / 4 * (1 - (1 + 4 * flips_per_bit) * parity_bias**2)
        )
        # Add one standard deviation to the normal approximation to allow for binomial skew.
        z_score = 1 - NormalDist().inv_cdf(self.miss_probability)
        mean_distance = SKETCH_BITS / 2 * (1 - parity_bias)
        return ceil(
            mean_distance + z_score * sqrt(sampling_variance + collision_variance)
        )

    @property
    def exact_threshold(self) -> Fraction:
        """The decimal threshold as an exact fraction, without floating-point error."""
        return Fraction(str(self.threshold))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a UTF-8 encoded text."""
        words = text.lower().split()
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))

    def sign(self, texts: Sequence[str]) -> list[tuple]:
        """Return a ``SIGNATURE_TYPE`` tuple per text. Blank texts get null bands and sketch."""
        shingles, counts = self._hashed_shingles(texts)
        signatures: list[tuple] = [(0, None, None)] * len(texts)
        if not len(nonempty := np.flatnonzero(counts)):
            return signatures
        starts = run_offsets(counts)[nonempty]
        samples = self._minima(shingles, starts)
        bands = (
            samples.reshape(len(nonempty), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        for i, hashes, keys, sample in zip(
            nonempty, np.split(shingles, starts[1:]), bands, samples
        ):
            flips = np.bincount(
                (sample % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS
            )
            n_distinct = 1 + np.count_nonzero(np.diff(np.sort(hashes)))
            signatures[i] = (n_distinct, keys, np.packbits(flips & 1).tobytes())
        return signatures

    def _hashed_shingles(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes and the shingle count of each text."""
        words = Words.split(
            [text.encode().lower().decode() for text in texts], not_ascii_space
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        word_hashes = words.hashes()[0]
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            word_hash = word_hashes.take(starts + offset, mode="clip")
            shingles = mix64(shingles + word_hash * (starts + offset < ends))
        return shingles, counts

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the MinHash value per text and permutation, hashed with the permutation id."""
        perm_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        # The shingles are already hashed, so multiplying by an odd number permutes them well.
        multipliers = mix64(perm_ids).astype(np.uint32) | 1
        values = shingles.astype(np.uint32)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(minima, multipliers):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return mix64(np.ascontiguousarray(minima.T) | (perm_ids << 32))


def sketch_matrix(sketches: Sequence[bytes]) -> np.ndarray:
    """Return a matrix with one row of 64-bit words per sketch."""
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(
        len(sketches), SKETCH_BITS // 64
    )


def sketch_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``others``."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.uint16)
