"""MinHash signatures of word shingles, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). After `m` of `n` hashes match,
a uniform prior on the similarity gives a Beta(m + 1, n - m + 1) posterior. A pair is pruned as soon
as its posterior probability of reaching the threshold is too low.
"""

import itertools
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    A text is represented by its set of `shingle_words`-word shingles, ASCII lower-cased; a shorter
    text is one shingle. Two texts are linked if their Jaccard similarity is at least `min_percent`.
    LSH banding and the Bayesian test each allow a false negative rate of `miss_probability` for a
    pair at the threshold; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6
    test_batch: int = 32

    def __post_init__(self):
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must be within (0, 100), miss_probability within (0, 1)"
            )

    @property
    def bands(self) -> int:
        band_match_prob = (self.min_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-band_match_prob))

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: str | None) -> Iterable[tuple[bytes, ...]]:
        words = _split_words(text)
        return zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )

    def is_linked(self, intersection_size, size, other_size):
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )


class MinHashSketcher:
    """Computes a text's distinct shingle count, set fingerprint and 8-bit MinHash signature."""

    def __init__(self, similarity: SimilarityConfig):
        self.shingle_words = similarity.shingle_words
        seeds = [xxh3_64_intdigest(b"%d" % i) for i in range(similarity.hashes)]
        self.multipliers = np.array(seeds, np.uint64).astype(np.uint32) | 1

    def sketch(self, text: str | None) -> tuple[int, bytes | None, bytes | None]:
        words = _split_words(text)
        if not words:
            return 0, None, None
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for start in range(shingle_size):
            hashes = (
                hashes ^ hashes >> 29 ^ word_hashes[start : start + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

        values = (hashes >> 32).astype(np.uint32)[:, None] | 1
        batch_minima = [
            (values[start : start + _SHINGLES_PER_BATCH] * self.multipliers).min(axis=0)
            for start in range(0, len(values), _SHINGLES_PER_BATCH)
        ]
        # Take the high byte, since the low bits of a product depend on few bits of the shingle hash.
        signature = (np.minimum.reduce(batch_minima) * _HASH_MULTIPLIER >> 56).astype(
            np.uint8
        )
        return len(hashes), xxh3_128_digest(hashes.tobytes()), signature.tobytes()


class SequentialTest:
    """Compares signatures one batch at a time, pruning pairs with too few matching hashes.

    Byte collisions and the band that made a pair a candidate can only inflate the match count,
    so they can make the test more lenient but never stricter.
    """

    def __init__(self, similarity: SimilarityConfig):
        self.band_rows = similarity.band_rows
        batch_bounds = [
            *range(0, similarity.hashes, similarity.test_batch),
            similarity.hashes,
        ]
        batch_miss_prob = similarity.miss_probability / (len(batch_bounds) - 1)
        self.looks = [
            (
                slice(start, end),
                min_agreements(end, similarity.min_percent / 100, batch_miss_prob),
            )
            for start, end in itertools.pairwise(batch_bounds)
        ]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        bands = signatures.reshape(len(signatures), -1, self.band_rows).astype(
            np.uint64
        )
        return bands @ np.cumprod(np.full(self.band_rows, _HASH_MULTIPLIER))

    def survivors(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.looks:
            if not len(candidates):
                break
            match_counts += (
                signatures[candidates, batch] == signatures[query_index, batch]
            ).sum(axis=1)
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return candidates


def min_agreements(num_compared: int, threshold: float, probability: float) -> int:
    """Return the minimum match count for which P(similarity >= `threshold`) >= `probability`."""
    # The Beta posterior's upper tail equals the binomial CDF at the match count, with one extra trial.
    trials, tail_prob = num_compared + 1, 0.0
    for matches in range(trials):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        tail_prob += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if tail_prob >= probability:
            return matches
    return num_compared


def _split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
