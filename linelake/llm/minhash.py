"""Word shingles and their b-bit MinHash signatures (Li and König, "b-Bit minwise hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from linelake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    mix64,
    rolling_hashes,
    sliding_reduce,
)
from linelake.llm.words import Words

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5
# Reject a pair if its estimated similarity is more than this many standard deviations below the threshold.
_NUM_STD_DEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme in which two sets are near-duplicates if their Jaccard similarity is at least `percent` / 100.

    Each text is represented by its set of distinct word n-grams of length `shingle_words`. A shorter
    text forms a single shingle, and a text without words has no shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.hashes % 64 or not 0 < self.percent <= 100:
            raise ValueError(
                "hashes must be a multiple of 64, and percent from 1 to 100"
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band: the largest count that meets the false negative rate, to minimize false positives."""
        row_counts = range(1, self.hashes + 1)
        threshold = self.percent / 100
        return max(
            (
                n
                for n in row_counts
                if (1 - threshold**n) ** (self.hashes // n) <= _FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        collision_prob = 0.5**self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - _NUM_STD_DEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - collision_prob)

    def shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened sets of shingle ids and per-text offsets. Ids are collision-free within one call."""
        codes, starts, counts = self._padded(words, words.encoded()[0] + 1)
        shingles = sliding_reduce(
            codes,
            self.shingle_words,
            lambda left, right: pd.factorize(left * len(codes) + right)[0],
        )
        keys = np.sort(parent_indices(counts) << 32 | shingles[starts])
        keys = keys[run_start_mask(keys)]
        return keys & 0xFFFFFFFF, np.searchsorted(
            keys, np.arange(len(counts) + 1) << 32
        )

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and per-text counts. Hashes are stable across tasks."""
        hashes, starts, counts = self._padded(words, words.hashes())
        return rolling_hashes(hashes, self.shingle_words)[starts], counts

    def minima(self, words: Words) -> np.ndarray:
        """Return the minimum shingle hash per text and hash function, or zeros for a text without shingles."""
        hashes, counts = self.shingle_hashes(words)
        shingles = hashes.astype(np.uint32) | 1
        factors = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        starts = lengths_to_offsets(counts[counts > 0])[:-1]
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in factors
        ]
        minima = np.zeros((len(counts), self.hashes), np.uint64)
        # A product's low bits barely depend on the factor, so mix the minima before truncating them.
        minima[counts > 0] = mix64(np.array(min_hashes, np.uint64).T)
        return minima

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Pack the lowest `bits` bit planes of the minima into byte signatures, least significant plane first."""
        return np.hstack(
            [
                np.packbits(minima & np.uint64(1 << bit) != 0, axis=1)
                for bit in range(self.bits)
            ]
        )

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        rows_per_band = self.band_rows
        num_used = self.hashes // rows_per_band * rows_per_band
        salted_hashes = mix64(
            minima[:, :num_used] + np.arange(num_used, dtype=np.uint64)
        )
        return (
            salted_hashes.reshape(len(minima), -1, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each of `others` from the match rate, corrected for random collisions."""
        differences = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.hashes // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(differences, axis=1)).sum(axis=1)
            / self.hashes
        )
        return (match_rate - 0.5**self.bits) / (1 - 0.5**self.bits)

    def _padded(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word values with short texts zero-padded, shingle start indices, and per-text shingle counts."""
        pad_lengths = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        counts = np.maximum(words.counts + pad_lengths - self.shingle_words + 1, 0)
        padded = np.insert(values, np.repeat(words.bounds[1:], pad_lengths), 0)
        return (
            padded,
            concat_ranges(lengths_to_offsets(words.counts + pad_lengths)[:-1], counts),
            counts,
        )
