"""Impact-ordered inverted index for BM25 scoring in integer arithmetic.

A *term* is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A posting's *impact* is the term's contribution to the document's score per unit of term weight.
Each input partition is split into *segments* of a few MB, each with its own posting lists. Building
the lists therefore needs no shuffle, and their length is bounded by the segment size even for very
frequent terms.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, ln, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from seasonbook.llm.batching import (
    BATCH_BYTES,
    batches_by_size,
    limit_arrow_batches,
    map_rows,
)
from seasonbook.workspace import materialize

# Segment ids are uniformly distributed below this bound, so any id range is a random corpus sample.
SEGMENT_ID_SPACE = 1 << 62

_SPACE = ord(" ")
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_DOCUMENT_BITS, _IMPACT_BITS = 16, 20
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "size": pa.int64(),
        "documents": pa.binary(),
        "impacts": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class BM25Params:
    """Fixed-point BM25 parameters: `b` in percent and `k1` in tenths."""

    b_percent: int = 50
    k1_tenths: int = 20

    def __post_init__(self):
        if not (0 <= self.b_percent <= 100 and self.k1_tenths >= 0):
            raise ValueError(
                "b_percent must be within [0, 100], and k1_tenths not negative"
            )

    def norms(
        self, lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return document length norms in percent. The intermediate product can exceed 64 bits."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // total_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized index. `documents` is the number of texts with at least one term."""

    rows: DataFrame
    documents: int

    def lists(self) -> DataFrame:
        """Return the posting list for each `segment` and `term`, sorted by descending impact.

        Each packs `size` segment-local ids as uint16 in `documents`, and int32 values in `impacts`.
        """
        return self.rows.where(F.col("term").isNotNull()).drop("doc_ids")

    def segments(self) -> DataFrame:
        """Return each `segment`, its ascending `doc_ids` and their single-occurrence `impacts`."""
        return self.rows.where(F.col("term").isNull()).select(
            "segment", "doc_ids", "impacts"
        )

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight for the given document frequency, in thousandths."""
        return floor(1000 * ln((2 * self.documents + 2) / (2 * doc_freq + 1)))


def build_index(
    documents: DataFrame,
    scoring: BM25Params = BM25Params(),
    segment_bytes: int = 16 << 20,
) -> ImpactIndex:
    """Index all terms in the full `text` of every row.

    Each row is a document, including duplicates and rows with a null id. Texts without terms,
    including nulls, are ignored. A text longer than `segment_bytes` gets its own segment; that
    setting does not affect results. Impacts depend on the mean length, so texts are scanned twice.
    """
    texts = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    counts = map_rows(
        texts.select("text"), _count_terms, "documents BIGINT, terms BIGINT"
    )
    totals = counts.agg(*(zeroifnull(F.sum(name)) for name in counts.columns)).first()
    index_partition = functools.partial(
        _index_segments, scoring, tuple(totals), segment_bytes
    )
    limit_arrow_batches(documents.sparkSession)
    rows = materialize(
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)),
        "impact-index",
    )
    return ImpactIndex(rows, totals[0])


def extract_terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Vectorized `extract_terms`: return a flat Arrow array of terms and each text's term count."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    in_term = data != _SPACE
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return _to_binary_array(data[in_term], ends - starts), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _count_terms(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[int, int]]:
    for texts in batches_by_size(
        (text for (text,) in rows), lambda text: len(text) + 64, BATCH_BYTES
    ):
        terms, lengths = _tokenize(texts)
        yield np.count_nonzero(lengths), len(terms)


def _index_segments(
    scoring: BM25Params,
    totals: tuple[int, int],
    segment_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_pylist() for col in batch.columns))
    )
    min_row_bytes = (segment_bytes >> _DOCUMENT_BITS) + 1
    segments = batches_by_size(
        rows, lambda row: max(len(row[1]), min_row_bytes), segment_bytes
    )
    for ordinal, documents in enumerate(
        segments, TaskContext.get().partitionId() << 30
    ):
        documents.sort(key=lambda row: (row[0] is None, row[0] or 0))
        # An odd multiplier is invertible modulo a power of two, so segment ids never collide.
        segment_id = ordinal * 0x9E3779B97F4A7C15 % SEGMENT_ID_SPACE
        yield from _index_segment(segment_id, *zip(*documents), scoring, totals)


def _index_segment(
    segment_id: int,
    doc_ids: tuple,
    texts: tuple,
    scoring: BM25Params,
    totals: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    terms, lengths = _tokenize(texts)
    if not len(terms):
        return
    norms = scoring.norms(lengths, *totals)
    min_impacts = scoring.impacts(1, norms).astype(np.int32).tobytes()
    header = {"segment": segment_id, "doc_ids": doc_ids, "impacts": min_impacts}
    yield pa.RecordBatch.from_pylist([header], _INDEX_SCHEMA)

    terms = terms.dictionary_encode()
    sizes, documents, impacts = _build_postings(
        terms.indices.to_numpy(), lengths, norms, scoring
    )
    posting_lists = {
        "segment": np.full(len(sizes), segment_id),
        "term": terms.dictionary,
        "size": sizes,
        "documents": _to_binary_array(documents, sizes),
        "impacts": _to_binary_array(impacts, sizes),
        "doc_ids": pa.nulls(len(sizes), _INDEX_SCHEMA.field("doc_ids").type),
    }
    yield pa.record_batch(posting_lists, _INDEX_SCHEMA)


def _build_postings(
    term_ids: np.ndarray, lengths: np.ndarray, norms: np.ndarray, scoring: BM25Params
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return posting list sizes, local document ids and impacts from term ids in document order."""
    local_doc_ids = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
    term_shift = _IMPACT_BITS + _DOCUMENT_BITS
    max_impact = (1 << _IMPACT_BITS) - 1
    # Pack each posting into one sortable integer: term id, `max_impact - impact`, document id.
    postings, term_freqs = np.unique(
        term_ids.astype(np.int64) << term_shift | local_doc_ids, return_counts=True
    )
    impacts = scoring.impacts(term_freqs, norms[postings.astype(np.uint16)])
    postings |= (max_impact - impacts) << _DOCUMENT_BITS
    postings.sort()
    impacts = max_impact - ((postings >> _DOCUMENT_BITS).astype(np.int32) & max_impact)
    return np.bincount(postings >> term_shift), postings.astype(np.uint16), impacts


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of `values`, sized by `counts`, in a zero-copy Arrow binary array."""
    offsets = np.concatenate([[0], np.cumsum(counts * values.itemsize)]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
