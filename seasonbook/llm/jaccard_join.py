"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Texts with identical shingle sets are deduplicated into one *node*. Nodes that share a PartEnum
signature form candidate pairs, which include every similar pair. Near-duplicates share many
signatures, so the buckets around a node are merged into a *group* to compare each pair once per
group rather than once per bucket. There is no capping or sampling, and a candidate pair is skipped
only if it is already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)
from xxhash import xxh3_128_digest

from seasonbook.llm import set_overlaps
from seasonbook.llm.batching import map_rows
from seasonbook.llm.components import connected_components
from seasonbook.llm.documents import DOCUMENT_KEY, document_key, lookup_texts
from seasonbook.llm.partenum import PartEnum, SignatureGenerator, shingle_hashes
from seasonbook.operators.lookups import (
    broadcast_stored_if_small,
    salted_join,
    with_group_aggregates,
)
from seasonbook.workspace import Materializer, materialize, scratch_tables

_SIGNATURE_SCHEMA = """
    doc_id BIGINT, doc_key BIGINT, text_key BIGINT, n_shingles BIGINT, fingerprint BINARY,
    signatures ARRAY<BIGINT>"""
# Number of salt values per signature, chosen so that those in use fit in a 64-bit mask.
_LANES = 64


@dataclass(frozen=True)
class JaccardJoinResult:
    """The two output tables of a Jaccard join.

    `classes` holds each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `set_id` (the smallest id with an identical shingle set). `links` holds
    verified pairs of sets as `set_id` and `other_id`, with `n_shared` and `n_union`. The links span
    every component but do not include every similar pair, since the pair count grows quadratically
    with component size.
    """

    classes: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(),
    block_shingles: int = 1 << 18,
) -> JaccardJoinResult:
    """Link rows whose full texts have a Jaccard similarity of at least `scheme.min_percent`.

    Shingles are distinct n-grams of `shingle_words` words, with A to Z lowercased, compared by
    64-bit hash; a shorter text is a single shingle. Texts without words, including nulls, are never
    linked. Every row gets a result, duplicate rows get equal results, and a class id is null only
    if all its members' ids are. Other columns are ignored, and empty input gives empty tables. A
    set larger than `block_shingles` gets its own block; that setting bounds memory use and does not
    affect the classes.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    with scratch_tables(documents.sparkSession, "jaccard-join") as store:
        signatures = store(
            _compute_signatures(documents, shingle_words, scheme), "signed"
        )
        rows = materialize(_with_nodes(signatures.drop("signatures")), "jaccard-rows")
        nodes = rows.filter(col("row") == col("node"))
        duplicates = rows.filter(col("row") != col("node")).select("row")
        groups = _candidate_groups(
            signatures.join(broadcast_stored_if_small(duplicates), "row", "left_anti"),
            store,
        )

        members = store(
            groups.join(nodes.select("node", "n_shingles", *DOCUMENT_KEY), "node"),
            "members",
        )
        candidates = store(
            members.select("node", *DOCUMENT_KEY).distinct(), "candidates"
        )
        shingle_sets = store(
            _build_shingle_sets(candidates, documents, shingle_words), "sets"
        )
        links, roots = _find_components(
            members.drop(*DOCUMENT_KEY), shingle_sets, scheme, block_shingles, store
        )
        classes = materialize(_assign_classes(rows, roots, store), "jaccard-classes")
    return JaccardJoinResult(classes, _map_links_to_set_ids(links, nodes))


def _compute_signatures(
    documents: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    def generate_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        generator = SignatureGenerator(scheme)
        for *ids, text in rows:
            shingles = shingle_hashes(text, shingle_words)
            yield *ids, len(shingles), xxh3_128_digest(shingles), generator.signatures(
                shingles
            )

    signatures = map_rows(
        documents.select("doc_id", *document_key(documents), "text"),
        generate_signatures,
        _SIGNATURE_SCHEMA,
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _with_nodes(df: DataFrame) -> DataFrame:
    """Add `node` and `set_id`: the minimum `row` and `doc_id` among rows with the same shingles."""
    # Empty sets are identical but must not be linked, so give each a unique grouping key.
    empty_set_key = when(col("n_shingles") == 0, col("row")).otherwise(-1)
    aggregates = [F.min("row").alias("node"), F.min("doc_id").alias("set_id")]
    keys = ["fingerprint", "apart"]
    return with_group_aggregates(
        df.withColumn("apart", empty_set_key), keys, aggregates, ["row"]
    ).drop(*keys)


def _candidate_groups(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return (`group`, `node`) rows such that any two nodes with a common signature share a group.

    A signature's *pivot* is its lowest node. Its group is the lowest pivot among the signatures
    of that node.
    """
    node_signatures = nodes.select(
        col("row").alias("node"), explode("signatures").alias("signature")
    )
    node_signatures = node_signatures.withColumn("lane", pmod(F.hash("node"), _LANES))
    shared_signatures = (
        node_signatures.groupBy("signature")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("pivot"),
            bit_or(expr("shiftleft(1L, lane)")).alias("lanes"),
        )
        .filter(col("holders") > 1)
        .withColumn("lane", explode(lit(list(range(_LANES)))))
        .filter(bit_get("lanes", "lane") == 1)
    )
    shared_signatures = store(
        shared_signatures.select("signature", "lane", "pivot"), "shared"
    )
    node_pivots = store(
        node_signatures.join(shared_signatures, ["signature", "lane"])
        .select("pivot", "node")
        .distinct(),
        "met",
    )
    pivot_groups = (
        node_pivots.groupBy("node")
        .agg(F.min("pivot").alias("group"))
        .toDF("pivot", "group")
    )
    return (
        salted_join(node_pivots, pivot_groups, ["pivot"], ["node"])
        .select("group", "node")
        .distinct()
    )


def _build_shingle_sets(
    nodes: DataFrame, documents: DataFrame, shingle_words: int
) -> DataFrame:
    def extract_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (node, shingle_hashes(text, shingle_words).tobytes()) for node, text in rows
        )

    texts = (
        lookup_texts(documents, nodes).join(nodes, DOCUMENT_KEY).select("node", "text")
    )
    return map_rows(texts, extract_shingles, "node BIGINT, shingles BINARY")


def _find_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return links that span every component, and the `root` of each non-root `node`."""

    def find_links(block_pairs: DataFrame) -> DataFrame:
        return materialize(
            set_overlaps.compare_block_pairs(block_pairs, shingle_sets, scheme),
            "jaccard-links",
        )

    def to_star_edges(links: DataFrame) -> DataFrame:
        return links.select(explode(array("a", "b")), "joined").toDF("a", "b")

    members = store(set_overlaps.with_block_counts(members, block_shingles), "blocks")
    links = find_links(set_overlaps.initial_block_pairs(members))
    roots = connected_components(to_star_edges(links), store)
    multi_block = members.filter(col("blocks") > 1).join(roots, "node", "left")
    multi_block = store(
        multi_block.withColumn("component", coalesce("root", "node")), "crowded"
    )
    remaining_pairs = store(
        set_overlaps.remaining_block_pairs(multi_block, block_shingles), "remaining"
    )
    if (
        remaining_pairs.isEmpty()
        or (new_links := find_links(remaining_pairs)).isEmpty()
    ):
        return links, roots
    return links.union(new_links), connected_components(
        to_star_edges(new_links).union(roots), store
    )


def _assign_classes(df: DataFrame, roots: DataFrame, store: Materializer) -> DataFrame:
    with_roots = salted_join(df.drop(*DOCUMENT_KEY), roots, ["node"], ["row"], "left")
    with_roots = store(
        with_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    classes = with_group_aggregates(
        with_roots, ["root"], [F.min("doc_id").alias("component_id")], ["row"]
    )
    return classes.select("doc_id", "n_shingles", "component_id", "set_id")


def _map_links_to_set_ids(links: DataFrame, nodes: DataFrame) -> DataFrame:
    for join_key, salt_col, id_col in (("a", "b", "set_id"), ("b", "a", "other_id")):
        set_ids = nodes.select("node", "set_id").toDF(join_key, id_col)
        links = salted_join(links, set_ids, [join_key], [salt_col])
    return links.select("set_id", "other_id", "n_shared", "n_union").distinct()
