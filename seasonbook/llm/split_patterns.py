"""Pre-tokenization patterns whose character classes match tiktoken's on every machine.

Regex engines use different Unicode versions and disagree on thousands of newer letters, so
character classes are expanded into explicit code point ranges using tiktoken's own engine.
"""

import functools
import re
import sys
from collections.abc import Callable

import numpy as np
import tiktoken

_MAX_BMP_CODE_POINT = 0xFFFF
_SURROGATES = range(0xD800, 0xE000)
_ESCAPE = r"\\[pP]\{\w+\}|\\."
_BRACKETS = r"\[(?:\\.|[^\]\\])+\]"


def build_word_finder(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches. Build it on the driver for use in tasks."""
    # Ranges outside the BMP are checked one by one, so use a BMP-only regex where possible.
    bmp_regex, full_regex = (
        re.compile(_expand_character_classes(pattern, limit))
        for limit in (_MAX_BMP_CODE_POINT, sys.maxunicode)
    )

    def find_words(text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (bmp_regex if is_bmp_only else full_regex).findall(text)

    return find_words


def _expand_character_classes(pattern: str, max_code_point: int) -> str:
    def expand_escape(match: re.Match, template: str = "{}") -> str:
        if match[0][1] not in "pPsSdDwW":
            return match[0]
        ranges = (
            (first, min(last, max_code_point))
            for first, last in _code_point_ranges(match[0])
        )
        return template.format(
            "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges if a <= b)
        )

    def expand_match(match: re.Match) -> str:
        is_bracketed = match[0].startswith("[")
        return (
            re.sub(_ESCAPE, expand_escape, match[0])
            if is_bracketed
            else expand_escape(match, "[{}]")
        )

    return re.sub(f"{_ESCAPE}|{_BRACKETS}", expand_match, pattern)


@functools.cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the class's inclusive code point ranges. Relies on tiktoken dropping unmatched text."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    options = {
        "pat_str": character_class,
        "mergeable_ranks": byte_ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("sieve", **options)
    all_code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    chunks = (
        chunk.tobytes().decode("utf-32-le")
        for chunk in np.array_split(all_code_points, 64)
    )
    matched_chars = "".join(
        encoding.decode(encoding.encode_ordinary(chunk)) for chunk in chunks
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
