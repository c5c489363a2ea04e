"""Merkle manifest of a dataset: a root that commits to every row, and per-row inclusion proofs.

The rows of each source form a tree, and the roots of those trees (*subroots*) form a top-level tree.
Instead of pointers, nodes use a nested-set encoding: each is labelled with the interval of leaf
ranks it covers. A node's ancestors are the nodes whose intervals contain its own, and its proof
siblings under an ancestor are the children in the remainder of that ancestor's interval.

All digests are SHA-256 in lower-case hex. A node hashes its children's concatenated hex digests.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from seasonbook.functions.times import integer_divide
from seasonbook.operators.lookups import salted_join, prepare_for_skew_join
from seasonbook.operators.rows import union_by_name
from seasonbook.operators.running import with_running_aggregates
from seasonbook.workspace import materialize, scratch_tables

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Nodes above this level are replicated across buckets of this level's width to avoid join skew:
# otherwise the root of a large source would send all its descendants to one task.
_WIDEST_BUCKET_LEVEL = 3


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees. Both tables have `tree`, its `size`, `digest`, `first` and `last`.

    `nodes` also has `level` (from 1 to at most `height`) and `children`.
    """

    leaves: DataFrame
    nodes: DataFrame
    fanout: int
    height: int

    def tops(self) -> DataFrame:
        """Return the root `digest` of each `tree`. The root of a single-leaf tree is the leaf."""
        is_root = (col("first") == 0) & (col("last") == col("size") - 1)
        return (
            union_by_name(self.leaves, self.nodes)
            .filter(is_root)
            .select("tree", "digest")
        )


@dataclass(frozen=True)
class Manifest:
    """The per-source trees (`rows`) and the top-level tree over their roots (`sources`)."""

    rows: MerkleForest
    sources: MerkleForest
    columns: Sequence[str]

    def root(self) -> str | None:
        """Return the root digest to publish, or `None` for an empty dataset."""
        root_row = self.sources.tops().first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and `path` for `compute_root_from_proof`.

        A path has one step per level up to the root, with the sibling digests `before` and `after`.
        """
        return self._with_proofs(self.rows.leaves)

    def audit(self, documents: DataFrame) -> DataFrame:
        """Verify `documents`, returning the `proofs` with a recomputed `folded_root` and `verified`.

        Each manifest row is matched by digest if possible, falling back to the lowest digest with
        the same id (null-safe). Unmatched rows have a null `folded_root` and are not verified.
        """
        current_digests = documents.select(
            _id_key(), leaf_digest(self.columns).alias("digest")
        )
        current_digests = materialize(current_digests, "presented")
        distinct_digests = current_digests.select(
            "digest", col("digest").alias("unchanged")
        ).distinct()
        min_digest_by_id = current_digests.groupBy("id_key").agg(
            F.min("digest").alias("namesake")
        )
        matched = (
            self.rows.leaves.select("*", _id_key())
            .join(prepare_for_skew_join(distinct_digests), "digest", "left")
            .join(prepare_for_skew_join(min_digest_by_id), "id_key", "left")
            .select(
                *self.rows.leaves.columns,
                coalesce("unchanged", "namesake").alias("shown"),
            )
        )
        return (
            self._with_proofs(matched, "shown")
            .withColumn(
                "folded_root", compute_root_from_proof(col("shown"), col("path"))
            )
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
            .drop("shown")
        )

    def _with_proofs(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        source_proofs = _with_proof_paths(
            self.sources.leaves, _build_run_paths(self.sources), self.sources.fanout
        )
        source_proofs = source_proofs.selectExpr(
            "source tree", "digest subroot", "top root", "path rest"
        )
        runs = salted_join(
            _build_run_paths(self.rows),
            materialize(source_proofs, "subroots"),
            ["tree"],
            ["run"],
        )
        runs = runs.withColumn("steps", concat("steps", "rest"))
        return _with_proof_paths(leaves, runs, self.rows.fanout).select(
            "doc_id",
            col("digest").alias("leaf"),
            "subroot",
            "root",
            "path",
            *passthrough_cols,
        )


def build_manifest(
    documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, fanout: int = 16
) -> Manifest:
    """Hash the `columns` of every row and build the Merkle trees over the digests.

    Within a `source`, leaves are sorted by `doc_id` (nulls last), then by digest; duplicate rows
    each get their own leaf. Sources are sorted in byte order, null first. Until one node remains,
    every `fanout` consecutive nodes get a parent, as does a final partial group, even of one node.
    Text of any length is hashed in full on the map side, so only digests are shuffled. Other
    columns are ignored, and an empty table has no root and no proofs.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    tree = coalesce(concat(lit("+"), "source"), lit("")).alias("tree")
    hashed = documents.select(tree, "doc_id", leaf_digest(columns).alias("digest"))
    with scratch_tables(documents.sparkSession, "manifest") as store:
        hashed = store(
            hashed.withColumn("copy", monotonically_increasing_id()), "digests"
        )
        row_forest = _build_forest(
            hashed, [asc_nulls_last("doc_id"), "digest", "copy"], fanout
        )
        subroots = row_forest.tops().selectExpr(
            "'' AS tree", "tree AS source", "digest"
        )
        return Manifest(
            row_forest,
            _build_forest(store(subroots, "subroots"), ["source"], fanout),
            columns,
        )


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row's values, encoding each as `<byte length>:<text>`, or as `-` if null."""

    def encode_field(name: str) -> Column:
        text = col(name).cast("string")
        length_prefixed = concat(octet_length(text).cast("string"), lit(":"), text)
        return coalesce(length_prefixed, lit("-"))

    return _digest(*map(encode_field, columns))


def compute_root_from_proof(leaf: Column, path: Column) -> Column:
    """Compute the root digest from a leaf digest and its proof path."""
    return aggregate(
        path, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(path: Column) -> Column:
    """Hash all sibling digests on a proof path, level by level and from left to right."""
    siblings = transform(path, lambda step: concat(step["before"], step["after"]))
    return _digest(concat_ws("", siblings))


def _build_forest(
    leaves: DataFrame, order_by: Sequence[str | Column], fanout: int
) -> MerkleForest:
    """Rank each tree's leaves in equal-sized partitions, then build the levels bottom-up."""
    counted = leaves.withColumn("one", lit(1))
    ranked = with_running_aggregates(
        counted, ["tree"], order_by, F.sum, {"earlier": "one"}, {"size": "one"}
    )
    interval_cols = dict.fromkeys(("first", "last"), zeroifnull("earlier"))
    leaf_nodes = materialize(
        ranked.withColumns(interval_cols).drop("one", "earlier", "copy"), "leaves"
    )
    max_tree_size = leaf_nodes.agg(F.max("size")).first()[0] or 0

    levels = [leaf_nodes]
    interval_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    children = sort_array(collect_list(struct("first", "last", "digest")))
    for level in itertools.count(1):
        parents = (
            levels[-1]
            .filter(col("size") > fanout ** (level - 1))
            .groupBy(
                "tree",
                "size",
                integer_divide(col("first"), fanout**level).alias("place"),
            )
            .agg(*interval_aggs, children.alias("children"))
            .withColumns(
                {
                    "level": lit(level),
                    "digest": _digest(_concat_digests(col("children"))),
                }
            )
        )
        levels.append(materialize(parents.drop("place"), "nodes"))
        if fanout**level >= max_tree_size:
            return MerkleForest(leaf_nodes, union_by_name(*levels[1:]), fanout, level)


def _build_run_paths(forest: MerkleForest) -> DataFrame:
    """Return the `children`, higher proof `steps` and root (`top`) for each `run` of sibling leaves.

    Leaves in a run share the same ancestors, so ancestors are joined once per run.
    """
    fanout = forest.fanout
    level = col("level")
    levels = range(1, forest.height + 1)
    bucket_widths = lit(
        [fanout ** min(level_num, _WIDEST_BUCKET_LEVEL) for level_num in levels]
    )

    def get_bucket(rank_col: str) -> Column:
        return call_function("div", col(rank_col), element_at(bucket_widths, level))

    runs = forest.leaves.filter(col("first") % fanout == 0).select(
        "tree",
        col("first").alias("run_first"),
        (least(col("first") + fanout, "size") - 1).alias("run_last"),
        explode(lit(list(levels))).alias("level"),
    )
    runs = runs.withColumn("bucket", get_bucket("run_first")).alias("run")
    covered_buckets = sequence(get_bucket("first"), get_bucket("last"))
    bucketed_nodes = forest.nodes.withColumn("bucket", explode(covered_buckets))
    join_conditions = [
        col(f"run.{key}") == col(f"node.{key}") for key in ("tree", "level", "bucket")
    ]
    join_conditions += [expr("node.first <= run_first AND run_last <= node.last")]

    is_parent = col("node.level") == 1
    step = struct("node.level", _siblings("run_first", "run_last").alias("siblings"))
    return (
        runs.join(bucketed_nodes.alias("node"), join_conditions, "left")
        .groupBy("run.tree", integer_divide(col("run_first"), fanout).alias("run"))
        .agg(
            any_value(when(is_parent, col("children")), True).alias("children"),
            sort_array(collect_list(when(~is_parent, step)))["siblings"].alias("steps"),
            max_by("digest", "node.level").alias("top"),
        )
    )


def _with_proof_paths(leaves: DataFrame, runs: DataFrame, fanout: int) -> DataFrame:
    """Add each leaf's root (`top`) and proof `path`: the step within its run, then the run's steps."""
    has_parent = col("children").isNotNull()
    steps = col("steps")
    path = when(has_parent, concat(array(_siblings("first", "last")), steps)).otherwise(
        steps
    )
    return (
        leaves.withColumn("run", integer_divide(col("first"), fanout))
        .join(runs, ["tree", "run"])
        .withColumns({"path": path, "top": coalesce("top", "digest")})
    )


def _siblings(first_col: str, last_col: str) -> Column:
    """Return the concatenated digests of the `children` before and after the given rank interval."""
    before = F.filter("children", lambda child: child["last"] < col(first_col))
    after = F.filter("children", lambda child: child["first"] > col(last_col))
    return struct(
        _concat_digests(before).alias("before"), _concat_digests(after).alias("after")
    )


def _concat_digests(nodes: Column) -> Column:
    return concat_ws("", nodes["digest"])


def _digest(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _id_key() -> Column:
    return coalesce(col("doc_id").cast("string"), lit("")).alias("id_key")
