"""Feature extraction for the two co-training views: text content, and page metadata and layout.

A view is a set of feature ids. Feature 0 is always present and serves as the intercept. A word's
id is its 32-bit hash, so features can be extracted once, before the vocabulary is selected.
"""

import math
import operator
import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

CONTENT, PAGE = VIEWS = ("content", "page")
PAGE_WIDTH = 4096

# A ratio activates one binary feature for each threshold it exceeds.
_RATIO_THRESHOLDS = np.array([0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])
_NUM_RATIOS = 6
FIRST_WORD_FEATURE = 1 + _NUM_RATIOS * len(_RATIO_THRESHOLDS)
# Longer tokens likely come from a script without spaces, so their character bigrams are added too.
_LONG_RUN_BYTES = 64

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_SYMBOLS = list(_PUNCTUATION.translate(None, b".,"))
_CAPITALS = list(string.ascii_uppercase.encode())
_DIGITS = list(string.digits.encode())


def extract_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def content_view(text: str | None) -> bytes:
    """Return packed features for words and for symbol, uppercase, digit and repetition ratios."""
    text = text or ""
    words = extract_words(text)
    distinct_words = set(words)
    lines = [line for line in text.split("\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = np.array(
        [
            *(
                byte_counts[char_class].sum() / (len(text) + 20)
                for char_class in (_SYMBOLS, _CAPITALS, _DIGITS)
            ),
            sum(map(operator.eq, words, words[1:])) / (len(words) + 4),
            (len(words) - len(distinct_words)) / (len(words) + 4),
            (len(lines) - len(set(lines))) / (len(lines) + 1),
        ]
    )
    ratio_features = 1 + np.flatnonzero(ratios[:, None] > _RATIO_THRESHOLDS)
    if max(map(len, distinct_words), default=0) > _LONG_RUN_BYTES:
        long_tokens = [
            word.decode() for word in distinct_words if len(word) > _LONG_RUN_BYTES
        ]
        distinct_words.update(
            (a + b).encode() for token in long_tokens for a, b in zip(token, token[1:])
        )
    hashes = np.fromiter(
        map(xxh32_intdigest, distinct_words), np.uint32, len(distinct_words)
    )
    features = [[0], ratio_features, np.sort(np.maximum(hashes, FIRST_WORD_FEATURE))]
    return np.concatenate(features).astype(np.uint32).tobytes()


def unpack_contents(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack content views into a flat feature array and a feature count per view."""
    features = np.frombuffer(b"".join(contents.to_pylist()), np.uint32)
    return features, pc.binary_length(contents).to_numpy() // features.itemsize


def to_vocabulary_indices(contents: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Map each content view to vocabulary indices, dropping out-of-vocabulary features."""
    features, counts = unpack_contents(contents)
    indices = pc.index_in(features, pa.array(vocabulary))
    matched_positions = np.flatnonzero(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = np.searchsorted(
        matched_positions, np.concatenate([[0], np.cumsum(counts)])
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, indices.drop_null())


def page_view(text: str | None, metadata: Sequence[str | None]) -> list[int]:
    """Return hashed features for the page's metadata, size and layout, ignoring word content."""
    text = text or ""
    n_lines = text.count("\n") + 1
    layout = {
        "size": len(text),
        "lines": n_lines,
        "line width": len(text) / n_lines,
        "spacing": (len(text) / (text.count(" ") + n_lines)) ** 4,
    }
    features = [
        f"{name}={int(2 * math.log2(1 + value))}" for name, value in layout.items()
    ]
    features += [f"{position}={value!r}" for position, value in enumerate(metadata)]
    return [
        0,
        *(1 + zlib.crc32(feature.encode()) % (PAGE_WIDTH - 1) for feature in features),
    ]
