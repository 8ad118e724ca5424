"""Sets of word shingles and their b-bit MinHash signatures (Li and König 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.batches import sizes_to_offsets, parent_indices, starts_run
from curbside.llm.words import HASH_BASE, hash_strings, splitmix64, split_words

# Acceptable probability that two texts exactly at the similarity threshold share no LSH band.
BAND_MISS_RATE = 1e-5
# A pair is pruned only if its similarity estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable similarity threshold and signature size.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent / 100``.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )
        if self.permutations < 64 or self.permutations % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "A signature keeps 1 to 32 bits of a multiple of 64 minima"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that satisfies ``BAND_MISS_RATE``, or 1 if none does."""
        threshold = self.percent / 100
        num_perm = self.permutations
        miss_rates = {
            r: (1 - threshold**r) ** (num_perm // r) for r in range(1, num_perm + 1)
        }
        return max(
            (r for r, rate in miss_rates.items() if rate <= BAND_MISS_RATE), default=1
        )

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        p_collision = 0.5**self.bits
        threshold = self.percent / 100
        p_match = p_collision + (1 - p_collision) * threshold
        std_error = math.sqrt(p_match * (1 - p_match) / self.permutations) / (
            1 - p_collision
        )
        return threshold - ESTIMATE_MARGIN * std_error

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that short texts still fill one shingle.
        starts = sizes_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        positions = np.arange(len(words.ids)) + padding * parent_indices(words.counts)
        padded[positions] = hash_strings(words.distinct)[words.ids]
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * HASH_BASE + padded[offset : offset + len(hashes)]
        hashes = splitmix64(hashes)

        ends = starts[:-1] + np.maximum(words.counts - padding, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in zip(starts, ends, strict=False)
        )
        return [shingles[starts_run(shingles)] for shingles in sorted_hashes]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values, with one row per non-empty set and one column per permutation."""
        values = np.concatenate(shingle_sets).astype(np.uint32)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        seeds = splitmix64(np.arange(self.permutations))
        # Multiplying by an odd number permutes the 32-bit integers.
        minima = [
            np.minimum.reduceat(values * odd, starts)
            for odd in seeds.astype(np.uint32) | 1
        ]
        # Rehash so that the low bits of different minima collide only at random.
        return splitmix64(np.stack(minima, axis=1) + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band. Sets with the same minima in a band share its key."""
        band_rows = self.band_rows
        bands = self.permutations // band_rows
        return (
            minima[:, : bands * band_rows]
            .reshape(-1, bands, band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words by bit plane, lowest plane first."""
        planes = np.hstack(
            [(minima >> bit & 1).astype(np.uint8) for bit in range(self.bits)]
        )
        return np.packbits(planes, axis=1).view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of signatures, correcting for random collisions."""
        planes = np.split((left ^ right).view(np.uint64), self.bits, axis=1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes)).sum(axis=1)
        p_collision = 0.5**self.bits
        return (1 - mismatches / self.permutations - p_collision) / (1 - p_collision)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two non-empty shingle sets against the threshold."""
        candidates = right.take(right.searchsorted(left), mode="clip")
        overlap = np.count_nonzero(candidates == left)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)
