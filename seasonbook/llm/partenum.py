"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets are guaranteed to share one.

Two sets with a Jaccard similarity of at least `t` have a Hamming distance of at most `(1 - t) / t`
times the size of the smaller set. Set sizes are split into *bands* that each span a factor of
`1 / t`, so the larger set falls in the same band or the next, and the band's maximum size bounds
the distance.

For each band, the shingle domain is split into enough *partitions* that at least one contains no
more than `left_out` of the differing elements. Each partition is split further into *parts*, and
every way to exclude that many parts is enumerated. One of these excludes all differences, so both
sets match on the remaining parts. A signature hashes a set's elements in one such subset of parts.
"""

import bisect
import itertools
import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class PartEnum:
    """The Jaccard threshold in percent, and `parts` per partition, of which `left_out` may differ.

    `parts` and `left_out` do not affect results. Increasing both yields more signatures but fewer
    false-positive candidates, which is worthwhile for a lower threshold or a very large corpus.
    """

    min_percent: int = 90
    parts: int = 3
    left_out: int = 1

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 <= self.left_out < self.parts):
            raise ValueError(
                "min_percent must be within (0, 100], and left_out within [0, parts)"
            )

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.min_percent * union


class SignatureGenerator:
    """Generates signatures for sets of shingle hashes, initializing each band lazily."""

    def __init__(self, scheme: PartEnum):
        self._scheme = scheme
        self._largest_sizes = [0]
        self._bands: dict[int, _Band] = {}

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return signatures for the set's size band and, to match smaller sets, the previous one."""
        while self._largest_sizes[-1] < len(shingles):
            min_size = self._largest_sizes[-1] + 1
            self._largest_sizes.append(min_size * 100 // self._scheme.min_percent)
        band_index = bisect.bisect_left(self._largest_sizes, len(shingles))
        max_sizes = self._largest_sizes[max(band_index - 1, 1) : band_index + 1]
        bands = [
            self._band(size)
            for size in max_sizes
            if self._scheme.links(size, len(shingles))
        ]
        return np.concatenate(
            [np.empty(0, np.int64), *(band.sign(shingles) for band in bands)]
        )

    def _band(self, max_size: int) -> "_Band":
        if max_size not in self._bands:
            self._bands[max_size] = _Band(self._scheme, max_size)
        return self._bands[max_size]


class _Band:
    def __init__(self, scheme: PartEnum, max_size: int):
        max_distance = max_size * (100 - scheme.min_percent) // scheme.min_percent
        parts, left_out = scheme.parts, scheme.left_out
        if max_distance <= left_out + 1:
            # With finer partitioning, unrelated small sets would collide too often on empty subsets.
            parts, left_out = 2 * max_distance + 1, max_distance
        self._shape = (math.ceil((max_distance + 1) / (left_out + 1)), parts)
        exclusions = itertools.combinations(range(parts), left_out)
        self._subsets = np.array(
            [~np.isin(range(parts), excluded) for excluded in exclusions], np.uint64
        ).T
        indices = np.arange(self._shape[0] * self._subsets.shape[1], dtype=np.uint64)
        self._labels = _mix_bits(indices + np.uint64(max_size << 32))

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        sums = np.zeros(math.prod(self._shape), np.uint64)
        np.add.at(sums, (shingles % np.uint64(len(sums))).astype(np.intp), shingles)
        return (
            (sums.reshape(self._shape) @ self._subsets).ravel() + self._labels
        ).view(np.int64)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text under `width` words is one shingle."""
    words = (text or "").encode().lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(width, len(words))):
        shingles = _mix_bits(shingles[:-1]) + word_hashes[offset:]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 31) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> 29
