"""Verify which LSH candidates are near duplicates without materializing the candidate pairs.

Candidates arrive in *groups*. Every pair in a group must be compared, unless both members are
`is_core`. Each group is split into blocks of bounded size, and each pair of blocks is a *tile*
processed by one task. Tiles are first filtered on signatures alone, so text is fetched only for
members that still have a candidate match. Only links that merge two components are emitted.
"""

import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from seasonbook.llm.batching import map_rows
from seasonbook.llm.documents import DOCUMENT_KEY, lookup_texts
from seasonbook.llm.minhash import SequentialTest, SimilarityConfig
from seasonbook.operators.lookups import shuffle_partitions, with_group_aggregates
from seasonbook.workspace import Materializer

_TILE_KEY = ["group", "low_block", "high_block"]
_MEMBER_SCHEMA = """
    group BIGINT, low_block BIGINT, high_block BIGINT, block BIGINT, node BIGINT, component BIGINT,
    n_shingles BIGINT, signature BINARY, doc_key BIGINT, text_key BIGINT"""
# Per-member size overhead on top of its text. Also bounds the number of members in a block.
_MEMBER_CHARS = 4096


def verified_links(
    groups: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_chars: int,
    store: Materializer,
) -> DataFrame:
    """Return component links (`a`, `b`) from rows of `group`, `node`, `component` and `is_core`."""
    tiles = _assign_tiles(store(groups.join(nodes, "node"), "groups"), block_chars)
    candidates = store(
        _map_tiles(tiles, _filter_candidates, similarity, _MEMBER_SCHEMA), "survivors"
    )
    with_texts = candidates.join(
        lookup_texts(documents, candidates), DOCUMENT_KEY
    ).select(*tiles.columns, "text")
    return _map_tiles(with_texts, _verify_exact_links, similarity, "a BIGINT, b BIGINT")


def _assign_tiles(members: DataFrame, block_chars: int) -> DataFrame:
    """Return one row for each tile a member belongs to. Non-core blocks are numbered first."""
    is_core = col("is_core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    member_size = least(col("chars") + _MEMBER_CHARS, lit(block_chars))
    block_counts = (
        ceil(F.sum(when(is_core, 0).otherwise(member_size)) / block_chars).alias(
            "outer_blocks"
        ),
        ceil(F.sum(when(is_core, member_size).otherwise(0)) / block_chars).alias(
            "core_blocks"
        ),
    )
    member_hash = xxhash64("node", "group")
    block = when(is_core, outer_blocks + pmod(member_hash, core_blocks)).otherwise(
        pmod(member_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    return (
        with_group_aggregates(members, ["group"], block_counts, ["node"])
        .withColumn("block", block)
        .withColumn("partner", explode(paired_blocks))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .select(
            *_TILE_KEY,
            "block",
            "node",
            "component",
            "n_shingles",
            "signature",
            *DOCUMENT_KEY,
        )
    )


class _Tile:
    """The members of two blocks (lower block first), or of one block paired with itself."""

    def __init__(
        self, rows: list[tuple], similarity: SimilarityConfig, test: SequentialTest
    ):
        self.rows = rows
        self.similarity = similarity
        self.test = test
        _, low_blocks, high_blocks, blocks, _, components, sizes, signatures, *_ = zip(
            *rows
        )
        self.low_members = blocks.count(low_blocks[0])
        self.is_one_block = low_blocks[0] == high_blocks[0]
        self.components = np.array(components)
        self.sizes = np.array(sizes)
        self.signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(rows), -1
        )

    def surviving_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member's candidates in other components that share a band and pass the test."""
        bands = self.test.band_keys(self.signatures)
        for member in range(self.low_members):
            start = member + 1 if self.is_one_block else self.low_members
            size = self.sizes[member]
            other_sizes = self.sizes[start:]
            candidates = start + np.flatnonzero(
                (self.components[start:] != self.components[member])
                & self.similarity.is_linked(
                    np.minimum(size, other_sizes), size, other_sizes
                )
                & (bands[start:] == bands[member]).any(axis=1)
            )
            if len(matches := self.test.survivors(self.signatures, member, candidates)):
                yield member, matches


def _map_tiles(
    members: DataFrame,
    process_tile: Callable[[_Tile], Iterator],
    similarity: SimilarityConfig,
    schema: str,
) -> DataFrame:
    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        test = SequentialTest(similarity)
        for _, tile_group in itertools.groupby(rows, lambda row: row[: len(_TILE_KEY)]):
            if len(tile_rows := list(tile_group)) > 1:
                yield from process_tile(_Tile(tile_rows, similarity, test))

    partitioned = members.repartition(
        shuffle_partitions(members.sparkSession), *_TILE_KEY
    )
    return map_rows(
        partitioned.sortWithinPartitions(*_TILE_KEY, "block", "node"),
        process_partition,
        schema,
    )


def _filter_candidates(tile: _Tile) -> Iterator[tuple]:
    has_candidate = np.zeros(len(tile.rows), bool)
    for member, candidates in tile.surviving_partners():
        has_candidate[member] = has_candidate[candidates] = True
    return itertools.compress(tile.rows, has_candidate)


def _verify_exact_links(tile: _Tile) -> Iterator[tuple]:
    """Verify candidates by exact Jaccard similarity, using per-tile shingle ids instead of hashes."""
    shingle_to_id = defaultdict(itertools.count().__next__)

    @functools.cache
    def get_shingle_ids(member: int) -> np.ndarray:
        shingles = set(tile.similarity.shingles(tile.rows[member][-1]))
        return np.fromiter(
            map(shingle_to_id.__getitem__, shingles), np.intp, len(shingles)
        )

    shingle_mask = np.zeros(sum(len(row[-1]) for row in tile.rows), bool)
    for member, candidates in tile.surviving_partners():
        member_shingles = get_shingle_ids(member)
        shingle_mask[member_shingles] = True
        for candidate in candidates.tolist():
            a = tile.components[member]
            b = tile.components[candidate]
            if a != b:
                other_shingles = get_shingle_ids(candidate)
                if tile.similarity.is_linked(
                    np.count_nonzero(shingle_mask[other_shingles]),
                    len(member_shingles),
                    len(other_shingles),
                ):
                    tile.components[tile.components == b] = a
                    yield a, b
        shingle_mask[member_shingles] = False
