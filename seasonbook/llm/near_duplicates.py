"""Near-duplicate clustering with MinHash LSH, a sequential Bayesian test and exact verification.

Documents with the same shingle set collapse into one *node*, so exact duplicates add no further
cost. Nodes whose signatures match in a band share a *bucket* and become candidates. To avoid
comparing all pairs in a cluster, each bucket's members are first compared with one central pivot,
which connects most of them. All pairs still in different components are then checked, so bucket
sizes are never capped and a candidate pair is skipped only if it is already connected.
"""

import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from seasonbook.llm.batching import map_rows
from seasonbook.llm.components import connected_components
from seasonbook.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    semi_join_documents,
    anti_join_documents,
)
from seasonbook.llm.link_verification import verified_links
from seasonbook.llm.minhash import SimilarityConfig, MinHashSketcher
from seasonbook.operators.lookups import salt, salted_join, with_group_aggregates
from seasonbook.workspace import materialize, scratch_tables

_SKETCH_SCHEMA = """
    doc_id BIGINT, doc_key BIGINT, text_key BIGINT, chars BIGINT, n_shingles BIGINT,
    fingerprint BINARY, signature BINARY"""


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_chars: int = 2 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `DOCUMENT_KEY` for each row.

    Each connected component is identified by its smallest document id, and that document is kept.
    Null texts and texts without words are never linked. Duplicate rows get identical results.
    `block_chars` limits the text a task holds in memory and does not affect results; longer texts
    are still sketched and compared in full.
    """
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(documents, similarity), "sketches")
        nodes = store(_deduplicate_sets(sketches), "nodes")
        verify = functools.partial(
            verified_links,
            nodes=nodes.select(
                "node", *DOCUMENT_KEY, "chars", "n_shingles", "signature"
            ),
            documents=documents,
            similarity=similarity,
            block_chars=block_chars,
            store=store,
        )
        members = store(_assign_lsh_buckets(nodes, similarity), "members")
        pivot_links = store(verify(_build_pivot_groups(members)), "pivot-links")
        remaining_links = verify(
            _merge_unresolved_buckets(
                store(_with_components(members, pivot_links), "crowded")
            )
        )
        roots = connected_components(pivot_links.union(remaining_links), store)
        return materialize(
            _assign_document_components(sketches, nodes, roots), "components"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` component, even if rows repeat."""
    duplicates = materialize(
        find_near_duplicates(documents, similarity)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        "surplus",
    )
    unique_docs = anti_join_documents(documents, duplicates)
    kept_duplicates = duplicates.filter("kept")
    if kept_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, kept_duplicates).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        sketcher = MinHashSketcher(similarity)
        return ((*ids, len(text or ""), *sketcher.sketch(text)) for *ids, text in rows)

    texts = documents.select("doc_id", *document_key(documents), "text")
    return map_rows(texts, sketch_rows, _SKETCH_SCHEMA).withColumn(
        "salt", salt(texts.sparkSession, *DOCUMENT_KEY)
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per shingle set, with its first document and all of its documents' salts."""
    first_doc = F.min(
        struct(*DOCUMENT_KEY, "doc_id", "chars", "n_shingles", "signature")
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_doc.alias("first"), collect_set("salt").alias("salts"))
        .select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "salts",
            "first.*",
        )
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to LSH buckets, dropping singletons. `meetings` sums a node's bucket sizes."""
    band_rows = similarity.band_rows
    bucket_keys = transform(
        sequence(lit(0), lit(similarity.bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_rows + 1, lit(band_rows))
        ),
    )
    banded = nodes.select(explode_outer(bucket_keys).alias("bucket"), "node")
    return (
        with_group_aggregates(banded, ["bucket"], [count("*").alias("size")], ["node"])
        .filter("size > 1")
        .withColumn("meetings", F.sum("size").over(Window.partitionBy("node")))
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Group each pivot with the members of all its buckets, to be compared with the pivot only.

    A bucket's pivot is the member with the most LSH collisions, which among near duplicates is the
    one closest to their common source.
    """
    pivot = F.max(struct("meetings", "node"))["node"].alias("group")
    return (
        with_group_aggregates(members, ["bucket"], [pivot], ["node"])
        .select("group", "node")
        .distinct()
        .withColumns({"component": col("node"), "is_core": col("node") != col("group")})
    )


def _with_components(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Keep the buckets that have non-pivot pairs and add a `component` to each member.

    The component is the highest-degree pivot the member is linked to. Members that share one are
    already connected, which is enough to skip comparing them.
    """
    links_with_degree = with_group_aggregates(
        pivot_links, ["a"], [count("*").alias("followers")], ["b"]
    )
    best_pivots = (
        links_with_degree.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.max(struct("followers", "a"))["a"].alias("leader"))
    )
    return (
        members.filter("size > 2")
        .join(best_pivots, "node", "left")
        .select("bucket", "node", coalesce("leader", "node").alias("component"))
    )


def _merge_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that still span multiple components, grouping by their largest component.

    Near duplicates collide in many bands; merging checks them once rather than once per bucket.
    """
    largest_component = F.max(struct("count", "component"))["component"]
    groups = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        salted_join(members, groups, ["bucket"], ["node"])
        .select("group", "node", "component")
        .distinct()
        .withColumn("is_core", col("component") == col("group"))
    )


def _assign_document_components(
    sketches: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    current_doc = struct(*DOCUMENT_KEY, "doc_id")
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_docs = with_group_aggregates(
        nodes_with_root, ["root"], [F.min(current_doc).alias("keeper")], ["node"]
    )
    canonical_docs = canonical_docs.select(
        "fingerprint", explode("salts").alias("salt"), "keeper"
    )
    canonical_doc = coalesce("keeper", current_doc)
    return sketches.join(canonical_docs, ["fingerprint", "salt"], "left").select(
        "doc_id",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == current_doc).alias("kept"),
        *DOCUMENT_KEY,
    )
