"""Byte-level BPE that encodes each distinct word of a corpus only once.

A *word* is a match of the split pattern. Documents are grouped into blocks of a few MB, and each
block is dictionary-encoded: it stores each distinct word once, at an index called a *slot*, along
with the slot for every word position. This avoids skew, as even the most frequent word shuffles
only one row per block. The distinct words of all blocks are encoded, their token ids are joined
back to the slots, and the documents are reassembled from the positions.
"""

import base64
import functools
import heapq
import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from seasonbook.llm.batching import batches_by_size, limit_arrow_batches, map_rows
from seasonbook.llm.packing import pack, unpack
from seasonbook.llm.split_patterns import build_word_finder
from seasonbook.workspace import materialize, scratch_tables

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, word_counts BINARY, positions BINARY, words ARRAY<STRING>"
)
_WORDS_PER_OUTPUT_BATCH = 1 << 18
_EMPTY_PACKED_ARRAY = pack(np.empty(0, np.int32))

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file. Each line has a base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no token")
    return ranks


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # The parts form a linked list indexed by start offset; an end of -1 marks a merged-away part.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if (
            start >= 0
            and end <= size
            and (rank := ranks.get(word[start:end])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, middle, end))

    for start in range(size - 1):
        push_candidate(start, start + 1, start + 2)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            push_candidate(prev_starts[start], start, end)
            push_candidate(start, end, ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end >= 0]


def encode_documents(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_chars: int = 16 << 20,
    join_passes: int = 4,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, without special tokens.

    Null or empty text yields no ids. Duplicate rows and rows with a null id are preserved. A
    block ends with the document that brings it to `block_chars`. The ids are joined back in
    `join_passes` passes to reduce peak shuffle disk usage.
    """
    spark = documents.sparkSession
    split = functools.partial(_split_blocks, build_word_finder(pattern), block_chars)
    blocks = map_rows(documents.select("doc_id", "text"), split, _BLOCK_SCHEMA)
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "bpe-blocks"
    )
    slots = blocks.select("block", posexplode("words").alias("slot", "word"))

    def encode(words: Iterator[tuple[str]]) -> Iterator[tuple[str, bytes]]:
        for (word,) in words:
            yield word, array("i", encode_word(word.encode(), ranks)).tobytes()

    with scratch_tables(spark, "bpe") as store:
        words = slots.select("word").distinct()
        vocabulary = store(
            map_rows(words, encode, "word STRING, ids BINARY"), "vocabulary"
        )
        pass_results = [
            materialize(
                slots.filter(pmod(xxhash64("block"), lit(join_passes)) == pass_index)
                .join(vocabulary.hint("merge"), "word")
                .drop("word")
                .groupBy("block")
                .applyInArrow(
                    _pack_slot_ids, "block BIGINT, id_counts BINARY, slot_ids BINARY"
                ),
                "bpe-slots",
            )
            for pass_index in range(join_passes)
        ]
    encoded_slots = functools.reduce(DataFrame.union, pass_results)
    return (
        blocks.drop("words")
        .join(encoded_slots, "block", "left")
        .mapInArrow(_reassemble_documents, "doc_id BIGINT, ids ARRAY<INT>")
    )


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token `ids` into a binary `decoded` column.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is shipped to every task
    for a map-side join, which preserves token order without a shuffle. The result is null if `ids`
    is null or contains a null or unknown id. Arbitrary ids may not decode to valid UTF-8.
    """
    tokens = {rank: token for token, rank in ranks.items()}
    unk_id = max(tokens) + 1
    token_bytes = pa.array(
        [tokens.get(rank) for rank in range(unk_id + 1)], pa.binary()
    )

    @arrow_udf("BINARY")
    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        values = token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        rows = _build_list_array(
            ids.value_lengths().fill_null(0).to_numpy(), values, mask=ids.is_null()
        )
        return pc.binary_join(rows, b"")

    limit_arrow_batches(encoded.sparkSession)
    return encoded.withColumn("decoded", decode("ids"))


def _split_blocks(
    find_words: Callable[[str], list[str]], block_chars: int, documents: Iterator[tuple]
) -> Iterator[tuple]:
    while block := _next_block(find_words, block_chars, documents):
        yield block


def _next_block(
    find_words: Callable[[str], list[str]], block_chars: int, documents: Iterator[tuple]
) -> tuple | None:
    """Consume documents until a block is full, releasing each text once it is indexed."""
    word_to_index = defaultdict(itertools.count().__next__)
    doc_ids = []
    indices = array("i")
    word_counts = []
    n_chars = 0
    for doc_id, text in documents:
        words = find_words(text or "")
        doc_ids.append(doc_id)
        indices.extend(map(word_to_index.__getitem__, words))
        word_counts.append(len(words))
        if (n_chars := n_chars + len(text or "") + 64) >= block_chars:
            break
    if not doc_ids:
        return None
    words = pa.array(list(word_to_index), pa.string())
    indices = np.frombuffer(indices, np.int32)
    del word_to_index
    # Give frequent words low slots and similar words adjacent slots to improve compression.
    frequencies = pa.table({"word": words, "n": np.bincount(indices)})
    order = pc.sort_indices(frequencies, [("n", "descending"), ("word", "ascending")])
    index_to_slot = np.argsort(order.to_numpy()).astype(np.int32)
    positions = pack(index_to_slot[indices])
    return (
        doc_ids,
        pack(np.array(word_counts)),
        positions,
        words.take(order).to_pylist(),
    )


def _pack_slot_ids(slots: pa.Table) -> pa.Table:
    ids = slots.sort_by("slot")["ids"].combine_chunks()
    buffer = pc.binary_join(
        _build_list_array([len(ids)], ids), pa.scalar(b"", ids.type)
    )[0].as_buffer()
    return pa.table(
        {
            "block": slots["block"][:1],
            "id_counts": [pack(pc.binary_length(ids).to_numpy() // 4)],
            "slot_ids": [pack(np.frombuffer(buffer, np.int32))],
        }
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        id_counts, slot_ids = (
            unpack(block[col] or _EMPTY_PACKED_ARRAY)
            for col in ("id_counts", "slot_ids")
        )
        ids_by_slot = _build_list_array(id_counts, pa.array(slot_ids))
        positions = unpack(block["positions"])
        documents = zip(block["doc_ids"], unpack(block["word_counts"]).tolist())
        for batch in batches_by_size(
            documents, lambda row: row[1] + 1, _WORDS_PER_OUTPUT_BATCH
        ):
            doc_ids, word_counts = zip(*batch)
            word_offsets = np.cumsum([0, *word_counts])
            slots, positions = np.split(positions, word_offsets[-1:])
            words = ids_by_slot.take(slots)
            ids = pa.ListArray.from_arrays(
                words.offsets.take(word_offsets), words.values
            )
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids})


def _build_list_array(
    lengths, values: pa.Array, mask: pa.Array | None = None
) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=mask)
