"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on hashed tokens."""

import heapq
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# Kana and Han are written without spaces, so each character is treated as one token.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TOKEN_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_INITIAL_SEARCH_LENGTH = 20


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def tokenize(text: str | None) -> np.ndarray:
    """Return a hash for each word, ignoring case, punctuation and whitespace."""
    words = " ".join(_TOKEN_PATTERN.findall((text or "").lower())).encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin rolling hash, modulo 2**64, of each window of `length` tokens."""
    n_windows = max(len(tokens) - length + 1, 0)
    prefix_sums = np.cumulative_sum(
        tokens * _powers(_HASH_BASE, len(tokens)), include_initial=True
    )
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * _powers(
        _HASH_BASE_INVERSE, n_windows
    )


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens, down to `min_match` tokens.

    Tiles never overlap in either sequence and may appear in any order. Ties in length are broken
    by earliest position in the pattern, then in the text.
    """
    tiler = _GreedyTiler(pattern, text)
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    tiler.mark(tiler.scan(search_length), search_length)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        tiler.mark(tiler.scan(search_length), search_length)
    return tiler.tiles


class _GreedyTiler:
    def __init__(self, pattern: np.ndarray, text: np.ndarray):
        self.pattern, self.text = pattern, text
        self.pattern_marks = np.zeros(len(pattern), bool)
        self.text_marks = np.zeros(len(text), bool)
        self.tiles = []

    def scan(self, min_length: int) -> list[Tile]:
        """Return all maximal unmarked matches of at least `min_length` tokens."""
        pattern_index = defaultdict(list)
        for start, window_hash in zip(
            *_unmarked_windows(self.pattern, self.pattern_marks, min_length)
        ):
            pattern_index[window_hash].append(start)
        if not pattern_index:
            return []
        starts, hashes = _unmarked_windows(self.text, self.text_marks, min_length)
        hits = np.isin(hashes, np.fromiter(pattern_index, np.uint64))
        shifts = {
            t - p
            for t, window_hash in zip(starts[hits], hashes[hits])
            for p in pattern_index[window_hash]
        }
        matches = []
        for shift in map(int, shifts):
            span_start = max(0, -shift)
            span_end = min(len(self.pattern), len(self.text) - shift)
            matches += self._matching_parts(
                Tile(span_start, span_start + shift, span_end - span_start), min_length
            )
        return matches

    def mark(self, matches: list[Tile], min_length: int) -> None:
        """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping ones."""
        queue = sorted((-match.length, match) for match in matches)
        while queue:
            _, match = heapq.heappop(queue)
            parts = self._matching_parts(match, min_length)
            if parts == [match]:
                pattern_slice, text_slice = _tile_slices(match)
                self.pattern_marks[pattern_slice] = self.text_marks[text_slice] = True
                self.tiles.append(match)
            else:
                for part in parts:
                    heapq.heappush(queue, (-part.length, part))

    def _matching_parts(self, span: Tile, min_length: int) -> list[Tile]:
        """Return the runs of at least `min_length` equal, unmarked tokens in an aligned span."""
        pattern_slice, text_slice = _tile_slices(span)
        is_match = self.pattern[pattern_slice] == self.text[text_slice]
        is_match &= ~(self.pattern_marks[pattern_slice] | self.text_marks[text_slice])
        boundaries = np.flatnonzero(
            np.diff(is_match, prepend=False, append=False)
        ).tolist()
        return [
            Tile(span.pattern_start + start, span.text_start + start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
            if end - start >= min_length
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _unmarked_windows(tokens: np.ndarray, marks: np.ndarray, length: int) -> tuple:
    hashes = window_hashes(tokens, length)
    cumulative_marks = np.cumulative_sum(marks, include_initial=True)
    starts = np.flatnonzero(
        cumulative_marks[length:] == cumulative_marks[: len(hashes)]
    )
    return starts, hashes[starts]


def _tile_slices(tile: Tile) -> tuple[slice, ...]:
    return tuple(slice(start, start + tile.length) for start in tile[:2])
