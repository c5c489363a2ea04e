"""The blended-spectrum presence kernel between texts and a fixed set of landmark texts.

The kernel counts the distinct character n-grams two texts share, for all lengths up to a maximum,
and normalizes by the geometric mean of their n-gram counts.
"""

from collections.abc import Sequence

import numpy as np

GRAM_BITS = 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 20
_GRAMS_PER_BATCH = 1 << 14


def ngram_set(text: str | None, max_length: int) -> np.ndarray:
    """Return distinct n-gram hashes after lowercasing and collapsing non-letters to single spaces."""
    hash_arrays = [np.empty(0, np.uint32)]
    code_points = np.frombuffer(
        f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if is_letter.any():
        keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            chunk = code_points[start : start + _CHARS_PER_BATCH + max_length - 1]
            hashes = np.zeros(len(chunk) + 1, np.uint32)
            for offset in range(max_length):
                hashes = (hashes[:-1] + chunk[offset:]) * _HASH_MULTIPLIER
                hash_arrays.append(hashes >> (32 - GRAM_BITS))
            hash_arrays = [_distinct(np.concatenate(hash_arrays))]
    return hash_arrays[0]


class Landmarks:
    """A presence matrix with one column per landmark text and one row per n-gram they contain."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self.ngrams = _distinct(np.concatenate(ngram_sets))
        self.presence = np.zeros((len(self.ngrams), len(ngram_sets)), bool)
        for column, ngrams in enumerate(ngram_sets):
            self.presence[np.searchsorted(self.ngrams, ngrams), column] = True
        self.norms = np.sqrt(self.presence.sum(axis=0))

    def kernel(self) -> "NgramMatrix":
        """Return the matrix mapping texts to kernel values. Its output must be divided by `norms`."""
        return NgramMatrix(self.ngrams, self.presence)

    def weighted(self, coefficients: np.ndarray) -> "NgramMatrix":
        """Return the matrix mapping texts directly to their kernel values times `coefficients`."""
        scaled = (coefficients / self.norms[:, None]).astype(np.float32)
        batches = np.split(
            self.presence, range(_GRAMS_PER_BATCH, len(self.ngrams), _GRAMS_PER_BATCH)
        )
        return NgramMatrix(
            self.ngrams, np.concatenate([batch @ scaled for batch in batches])
        )


class NgramMatrix:
    """A row-sparse matrix indexed by n-gram hash. Unknown n-grams map to a row of zeros."""

    def __init__(self, ngrams: np.ndarray, rows: np.ndarray):
        self.rows = np.concatenate([np.zeros_like(rows[:1]), rows])
        self.row_of = np.zeros(1 << GRAM_BITS, np.int32)
        self.row_of[ngrams] = np.arange(1, len(ngrams) + 1)

    def multiply(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply a batch of texts, as L2-normalized presence vectors, by this matrix."""
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        presence = np.zeros((len(sizes), len(self.rows)), bool)
        for vector, ngrams in zip(presence, ngram_sets):
            vector[self.row_of[ngrams]] = True
        product = np.zeros((len(sizes), self.rows.shape[1]))
        for start in range(0, len(self.rows), _GRAMS_PER_BATCH):
            batch = slice(start, start + _GRAMS_PER_BATCH)
            product += presence[:, batch].astype(np.float32) @ self.rows[batch].astype(
                np.float32
            )
        return product / np.sqrt(np.maximum(sizes, 1))[:, None]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
