"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, count, explode, greatest, least, lit

from seasonbook.operators.lookups import with_group_aggregates
from seasonbook.workspace import Materializer


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its component's smallest node, `root`.

    The edge count never grows, and even a long chain converges in a logarithmic number of steps.
    """
    ordered = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = store(ordered.filter("node != other").distinct(), "edges")
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("other", "node"))
        larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
        edges = store(
            larger_neighbours.select("other", "smallest").toDF("node", "other"), "edges"
        )

        endpoints = _with_min_neighbour(edges).select(
            explode(array("node", "other")), "smallest"
        )
        edges = store(
            endpoints.toDF("node", "other").filter("node != other").distinct(), "edges"
        )
    return edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours, salting high-degree nodes to avoid skew."""
    min_neighbour = least(F.min("other"), "node").alias("smallest")
    return with_group_aggregates(edges, ["node"], [min_neighbour], ["other"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("other", lit(False))
    )
    has_extra_edges = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    )
