"""HyperMinHash sketches of word shingles (Yu and Weber, 2020).

The leading bits of a shingle's hash select a bucket. Each bucket's 16-bit register encodes its minimum hash like a
floating-point number: six bits for the leading-zero count and ten for the bits after the leading one. Zero means empty.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# False negative rate of LSH banding for a pair exactly at the threshold. It is lower for more similar pairs.
MISS_RATE = 1e-5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their word shingles have Jaccard similarity >= ``min_percent``.

    A text shorter than ``shingle_words`` has a single shingle of all its words. A text with no words has none.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be from 5 to 100 percent"
            )

    def shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        """Return the full set of word shingles for a text."""
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        hashes = word_hashes[: len(words) - width + 1]
        for shift in range(1, width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[shift : shift + len(hashes)]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    @cached_property
    def band_width(self) -> int:
        """The maximum registers per band that keeps the false negative rate at the threshold within ``MISS_RATE``."""
        threshold = self.min_percent / 100
        return max(
            width
            for width in range(1, 33)
            if (1 - threshold**width) ** (N_BUCKETS // width) <= MISS_RATE
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum Jaccard estimate for a pair to be verified: five standard errors below the threshold."""
        threshold = self.min_percent / 100
        return (
            threshold
            - 5 * (threshold * (1 - threshold) / N_BUCKETS) ** 0.5
            - 2 / N_BUCKETS
        )


def split_words(text: bytes) -> list[bytes]:
    """Lowercase the ASCII letters in UTF-8 text and split it on ASCII whitespace."""
    return text.lower().split()


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute a set's sketch registers from its sorted hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    min_idx = np.flatnonzero(np.diff(buckets, prepend=-1))
    # The 53 bits after the bucket prefix convert exactly to a double, whose exponent gives the leading-zero count.
    remainders = hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(11) | np.uint64(
        1
    )
    fractions, exponents = np.frexp(remainders.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(N_BUCKETS, np.uint16)
    registers[buckets[min_idx]] = (54 - exponents) << MANTISSA_BITS | mantissas
    return registers


class Banding:
    """LSH banding: hashes bands of registers to keys that similar sketches are likely to share.

    Sketches are densified first: each empty bucket copies the first filled bucket in its own random probe order
    (Shrivastava, 2017). Otherwise, short texts would all collide on their empty bands.
    """

    def __init__(self, width: int):
        rng = np.random.RandomState(0)
        self._preference = (
            rng.random_sample((N_BUCKETS, N_BUCKETS)).argsort(axis=0).astype(np.uint8)
        )
        self._multipliers = rng.randint(
            1 << 64, size=(N_BUCKETS // width, width), dtype=np.uint64
        ) | np.uint64(1)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band, or no keys for an empty sketch."""
        filled = np.flatnonzero(registers)
        empty = np.flatnonzero(registers == 0)
        if not len(filled):
            return np.empty(0, np.int64)
        dense = registers.astype(np.uint64)
        dense[empty] = dense[filled[self._preference[filled][:, empty].argmin(axis=0)]]
        bands = dense[: self._multipliers.size].reshape(self._multipliers.shape)
        return (bands * self._multipliers).sum(axis=1).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate pairwise Jaccard similarity of left and right sketches, given the sizes of their non-empty sets."""
    n_both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    matches = (left[:, None] == right).sum(axis=2, dtype=np.uint16) - n_both_empty
    return (matches - expected_collisions(left_sizes[:, None], right_sizes)) / (
        N_BUCKETS - n_both_empty
    )


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets due to limited register precision.

    A bucket's minimum is approximately exponentially distributed, and the values that round to one register span, on
    average, 2^-10 / (2 ln 2) of it. The result is the integral of that span over both densities.
    """
    left_rate = left_size / N_BUCKETS
    right_rate = right_size / N_BUCKETS
    total_rate = left_rate + right_rate
    overlap = (
        left_rate
        * right_rate
        / total_rate**2
        * (1 - np.exp(-total_rate) * (1 + total_rate))
    )
    return N_BUCKETS * overlap / (2 * np.log(2) * (1 << MANTISSA_BITS))
