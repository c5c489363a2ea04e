"""Exact similarity links between candidate sets, using bounded tasks and no explicit pair list.

Each candidate group is split into blocks. The unit of work is a *block pair*: a block of sets
compared with itself or with one other block. Its overlaps are computed by matrix multiplication.
Only links that merge two components are emitted, so the output is never larger than the input.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from seasonbook.llm.batching import map_rows
from seasonbook.llm.partenum import PartEnum
from seasonbook.operators.lookups import (
    salted_join,
    shuffle_partitions,
    with_group_aggregates,
)

_BLOCK_PAIR_KEY = ["group", "home", "away"]
_LINK_SCHEMA = "a BIGINT, b BIGINT, n_shared BIGINT, n_union BIGINT, joined BIGINT"
# Fixed overhead per member, in shingles. Also bounds the number of members in a block.
_MEMBER_SHINGLES = 256
# Approximate ratio of a block's weight to that of the representatives replicated to every block.
_REPRESENTATIVE_RATIO = 16
_COLUMNS_PER_BATCH = 2048


def with_block_counts(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Add `weight` and the group's block count, `blocks`, to (`group`, `node`, `n_shingles`) rows."""
    weight = least(col("n_shingles") + _MEMBER_SHINGLES, lit(shingles_per_block))
    n_blocks = ceil(F.sum("weight") / shingles_per_block).alias("blocks")
    return with_group_aggregates(
        members.withColumn("weight", weight), ["group"], [n_blocks], ["node"]
    )


def initial_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block with itself, which fully covers single-block groups.

    In larger groups, a few representatives are replicated to every block. Among near duplicates
    they link to most other members, so this linear pass connects nearly the whole group.
    """
    n_blocks = col("blocks")
    member_hash = xxhash64("node", "group")
    is_representative = pmod(member_hash, _REPRESENTATIVE_RATIO * n_blocks) == 0
    block_ids = when(is_representative, _index_sequence(n_blocks)).otherwise(
        array(pmod(member_hash, n_blocks))
    )
    return members.withColumn("home", explode(block_ids)).selectExpr(
        "group", "home", "home AS away", "false AS is_away", "node", "node AS component"
    )


def remaining_block_pairs(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return block pairs covering all member pairs in a group not known to share a `component`.

    Members of a group's largest component do not need to be compared with each other. The other
    members go into separate blocks, which are paired with every block in the group.
    """
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "component"))
    minor_weight = F.sum("weight") - largest["weight"]
    unresolved_groups = (
        components.groupBy("group")
        .agg(
            F.count("*").alias("components"),
            largest["component"].alias("main"),
            ceil(largest["weight"] / shingles_per_block).alias("main_blocks"),
            ceil(minor_weight / shingles_per_block).alias("stray_blocks"),
        )
        .filter(col("components") > 1)
    )
    in_minor_component = col("component") != col("main")
    member_hash = xxhash64("group", "node")
    n_minor = col("stray_blocks")
    n_main = col("main_blocks")
    block_id = when(in_minor_component, pmod(member_hash, n_minor)).otherwise(
        n_minor + pmod(member_hash, n_main)
    )
    paired_ids = _index_sequence(
        when(in_minor_component, n_minor + n_main).otherwise(n_minor)
    )
    return (
        salted_join(members, unresolved_groups, ["group"], ["node"])
        .select(
            "group",
            "node",
            "component",
            block_id.alias("own"),
            explode(paired_ids).alias("other"),
        )
        .withColumns({"home": least("own", "other"), "away": greatest("own", "other")})
        .selectExpr(*_BLOCK_PAIR_KEY, "own > other AS is_away", "node", "component")
    )


def compare_block_pairs(
    block_pairs: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return links (`a`, `b`) with their overlap and lowest merged component id, `joined`."""

    def compare_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in itertools.groupby(
            rows, lambda row: row[: len(_BLOCK_PAIR_KEY)]
        ):
            yield from _find_spanning_links(
                *list(zip(*members))[len(_BLOCK_PAIR_KEY) :], scheme
            )

    members = block_pairs.join(sets, "node").select(
        *_BLOCK_PAIR_KEY, "is_away", "node", "component", "shingles"
    )
    partitioned = members.repartition(
        shuffle_partitions(sets.sparkSession), *_BLOCK_PAIR_KEY
    )
    return map_rows(
        partitioned.sortWithinPartitions(*_BLOCK_PAIR_KEY, "is_away", "node"),
        compare_partition,
        _LINK_SCHEMA,
    )


def count_overlaps(sets: Sequence[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Return pairwise intersection sizes of the `left` and `right` sets. Not valid for self-pairs."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_boundary = np.concatenate([[True], np.diff(elements[order]) != 0, [True]])
    # An element found in only one set cannot contribute to an overlap, so it gets no column.
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    counts = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _find_spanning_links(
    is_right: tuple,
    nodes: tuple,
    components: tuple,
    packed_shingles: tuple,
    scheme: PartEnum,
) -> Iterator[tuple]:
    sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_shingles]
    left = slice(0, is_right.count(False))
    right = slice(left.stop, len(sets)) if is_right[-1] else left
    sizes = np.array(list(map(len, sets)))
    components = np.array(components)
    n_shared = count_overlaps(sets, left, right)
    n_union = sizes[left, None] + sizes[right] - n_shared
    is_linked = scheme.links(n_shared, n_union)

    links = []
    for i in np.flatnonzero(is_linked.any(axis=1)).tolist():
        neighbours = np.flatnonzero(is_linked[i] & (components[right] != components[i]))
        if len(neighbours):
            to_merge, first_indices = np.unique(
                components[right][neighbours], return_index=True
            )
            links += [(i, j) for j in neighbours[first_indices].tolist()]
            to_merge = np.append(to_merge, components[i])
            components[np.isin(components, to_merge)] = to_merge.min()
    for i, j in links:
        overlap = (n_shared[i, j], n_union[i, j])
        yield nodes[i], nodes[right.start + j], *overlap, components[i]


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
