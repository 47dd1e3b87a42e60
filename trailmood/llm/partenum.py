"""Word shingling and PartEnum signatures for Jaccard similarity.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins". Similar sets of a known
size have a bounded Hamming distance. The shingle domain is split into enough parts that at least
one contains at most ``n_errors`` differences, and each part is split into ``n_subparts``. Each way
of omitting ``n_errors`` subparts yields a signature, so at least one signature excludes all
differences and is shared by both sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

from trailmood.llm.batches import splitmix64_mix

_BAND_RATIO = Fraction(3, 2)

# Use more parts than strictly required so that similar sets share several signatures instead of
# one, which allows high-frequency signatures to be pruned.
_EXTRA_SHARE, _EXTRA_DIFFERENCES = 0.15, 4


def compute_shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_words`` words.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a full shingle
    yields a single shingle, and text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - shingle_words + 1, min(len(word_hashes), 1))
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    hashes = np.sort(splitmix64_mix(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the PartEnum signature parameters used to find all matches.

    Increasing ``n_subparts`` or ``n_errors`` produces more signatures, each more selective. These
    two settings affect only the cost of the join, never its result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_subparts: int = 2
    n_errors: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if not 0 <= self.n_errors < self.n_subparts:
            raise ValueError("a signature must keep at least one subpart")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, parsed from its decimal representation."""
        return Fraction(str(self.threshold))

    def holds(self, intersection_size, size_a, size_b):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars or arrays."""
        ratio = self.ratio
        return (
            intersection_size * ratio.denominator
            >= (size_a + size_b - intersection_size) * ratio.numerator
        )


class SignatureGenerator:
    """Generates PartEnum signatures. Each pair is matched in the size band of its smaller set."""

    def __init__(self, config: SimilarityConfig):
        self._ratio = config.ratio
        self._n_subparts = config.n_subparts
        self._n_errors = config.n_errors
        omissions = combinations(range(self._n_subparts), self._n_errors)
        subsets = [
            [subpart not in omitted for subpart in range(self._n_subparts)]
            for omitted in omissions
        ]
        self._subsets = np.array(subsets, np.uint64).T
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * max(_BAND_RATIO, 1 / self._ratio))
            )
        self._band_tops = np.array(upper_bounds)

    def sign(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield signatures for the set's size band, and the band below if it could hold a match.

        Each tuple contains the band's parity (also the lowest bit of its signatures), the minimum
        number of signatures shared with any match in that band, and the signatures.
        """
        size, ratio = len(shingles), self._ratio
        min_match_size = math.ceil(size * ratio)
        lower_band, own_band = np.searchsorted(
            self._band_tops, [min_match_size, size]
        ).tolist()
        for band in range(own_band, lower_band - 1, -1):
            upper_bound = int(self._band_tops[band])
            n_parts = self._n_parts(upper_bound)
            max_match_size = (
                math.floor(size / ratio) if band == own_band else upper_bound
            )
            n_differences = math.floor(
                (size + max_match_size) * (1 - ratio) / (1 + ratio)
            )
            min_shared = self._least_shared(
                n_parts, min(n_differences, self._most_differences(upper_bound))
            )
            yield band % 2, min_shared, self._signatures(shingles, band, n_parts)

    def _most_differences(self, smaller_size: int) -> int:
        return math.floor(smaller_size * (1 - self._ratio) / self._ratio)

    def _n_parts(self, upper_bound: int) -> int:
        n_differences = (
            self._most_differences(upper_bound) * (1 + _EXTRA_SHARE)
            + _EXTRA_DIFFERENCES
        )
        return int(n_differences) // (self._n_errors + 1) + 1

    def _least_shared(self, n_parts: int, n_differences: int) -> int:
        """Count shared signatures in the worst case, with differences spread evenly over parts."""

        def count_shared(n: int) -> int:
            return (
                math.comb(self._n_subparts - n, self._n_errors - n)
                if n <= self._n_errors
                else 0
            )

        per_part, remainder = divmod(n_differences, n_parts)
        return remainder * count_shared(per_part + 1) + (
            n_parts - remainder
        ) * count_shared(per_part)

    def _signatures(self, shingles: np.ndarray, band: int, n_parts: int) -> np.ndarray:
        subpart_sums = np.zeros(n_parts * self._n_subparts, np.uint64)
        subpart_ids = (
            (shingles >> np.uint64(32)) * np.uint64(len(subpart_sums))
        ) >> np.uint64(32)
        np.add.at(subpart_sums, subpart_ids.view(np.int64), shingles)
        subset_sums = (subpart_sums.reshape(n_parts, -1) @ self._subsets).ravel()
        salts = np.arange(band << 40, (band << 40) + len(subset_sums), dtype=np.uint64)
        return (
            splitmix64_mix(subset_sums + salts) << np.uint64(1) | np.uint64(band % 2)
        ).view(np.int64)
