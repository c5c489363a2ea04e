"""Token counts for full texts, using a `tokenizers` or SentencePiece vocabulary.

A tokenizer needs about 100 bytes of memory per input byte. To limit memory use, texts are split at
boundaries no token can cross and batched by byte size, and only counts are returned. Most pieces
are repeated words, so each task caches their token counts and encodes only the cache misses.
"""

import functools
import os
import re
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seasonbook.llm.batching import batches_by_size, limit_arrow_batches

# Candidate split patterns, most frequently matching first. The matched text is dropped, which
# suits tokenizers that prepend a space to each input.
_SPLIT_PATTERNS = (
    r"(?=[ \n,.;，。、])(?:(?<=[^\W_])|(?<=\S)(?=[ \n]))",
    r"(?<=\S)(?=[ \n])|(?<=[\u4e00-\u9fa5])(?=[，。、])",
    r"(?<=[^\W\d_])(?= [^\W\d_])",
    r" (?<=[^\s▁] )(?=[^\s▁])",
    r"(?<=[^\W\d_]) (?=[^\W\d_])",
)
_PROBE_TEXT = """It's one, two  three.\n\nFour\n five; été à 12 345 e.g. end... 你好，世界。再见 x y
1,250.75;3\n42\n{"a": [1, 2]}\n(- ! -)\nİ, İ. \u0958,"""
# Approximate size in bytes at which a task clears its token count cache.
_REMEMBERED_BYTES = 48 << 20


class TokenCounter:
    """Counts tokens for one vocabulary without adding special tokens, truncating or padding."""

    def __init__(
        self, model_bytes: bytes, file_suffix: str, batch_bytes: int, piece_chars: int
    ):
        self.batch_bytes = batch_bytes
        self.piece_chars = piece_chars
        self._lengths: dict[str, int] = {}
        self._remembered_bytes = 0
        if file_suffix == ".json":
            # Each task has one core, but by default the library starts a thread per machine core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(model_bytes)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            added_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
        else:
            processor = SentencePieceProcessor(model_proto=model_bytes)
            self.encode = lambda texts: processor.encode(texts, num_threads=1)
            added_tokens = []
        probe = " and ".join([_PROBE_TEXT, *added_tokens])
        self.cut = next(
            (
                re.compile(pattern)
                for pattern in _SPLIT_PATTERNS
                if self._is_safe(pattern, probe)
            ),
            None,
        )

    def _is_safe(self, pattern: str, probe: str) -> bool:
        encoded = self.encode([probe, *re.split(pattern, probe)])
        expected_ids, *ids_per_piece = (
            getattr(tokens, "ids", tokens) for tokens in encoded
        )
        return expected_ids == [token for piece in ids_per_piece for token in piece]

    def pieces(self, text: str) -> Iterator[str]:
        """Split the text at the first safe boundary after every `piece_chars` characters."""
        start = 0
        while self.cut and (
            boundary := self.cut.search(text, start + self.piece_chars)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def count(self, texts: list[str | None]) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        pieces = (
            (row, piece)
            for row, text in enumerate(texts)
            for piece in self.pieces(text or "")
        )
        for batch in batches_by_size(
            pieces, lambda item: len(item[1].encode()), self.batch_bytes
        ):
            word_lists = [
                self.cut.split(piece) if self.cut else [piece] for _, piece in batch
            ]
            self._learn(set().union(*word_lists))
            for (row, _), words in zip(batch, word_lists):
                counts[row] += sum(map(self._lengths.__getitem__, words))
        return counts

    def _learn(self, words: set[str]) -> None:
        if self._remembered_bytes > _REMEMBERED_BYTES:
            self._lengths, self._remembered_bytes = {}, 0
        if uncached := list(words.difference(self._lengths)):
            self._lengths.update(zip(uncached, map(len, self.encode(uncached))))
            self._remembered_bytes += sum(map(sys.getsizeof, uncached)) + 40 * len(
                uncached
            )


def counter_factory(
    tokenizer_path: str, batch_bytes: int = 1 << 17, piece_chars: int = 1 << 13
) -> Callable[[], TokenCounter]:
    """Read a `.json` or `.model` file on the driver and return a counter factory for executors."""
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"expected a .json or .model file, got {path.name}")
    if piece_chars < 1:
        raise ValueError("piece_chars must be positive")
    return functools.partial(
        TokenCounter, path.read_bytes(), path.suffix, batch_bytes, piece_chars
    )


def count_tokens(
    df: DataFrame, tokenizer_path: str, text_column: str = "text", **batch_options: int
) -> DataFrame:
    """Add `n_tokens`, the exact token count of each row's text.

    Special tokens within a text get the tokenizer's default handling. Null or empty text has 0
    tokens. Rows are counted independently, so duplicate rows and null ids are preserved. A long
    span with no safe boundary is encoded in one piece. `batch_options` are passed to
    `counter_factory` and do not affect the counts.
    """
    create_counter = counter_factory(tokenizer_path, **batch_options)

    @arrow_udf("BIGINT")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = create_counter()
        for texts in batches:
            yield pa.array(counter.count(texts.to_pylist()))

    limit_arrow_batches(df.sparkSession)
    return df.withColumn("n_tokens", token_count(text_column))
