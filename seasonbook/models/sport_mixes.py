"""Cluster athlete-years with k-means on the share of time spent in each sport."""

import json
import math
import operator
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from seasonbook.functions.measures import nan_to_null, sum_or_zero
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.workspace import materialize

NUM_CLUSTERS = 5

_MAX_REFINEMENTS = 100
_CONVERGENCE_THRESHOLD = 0.995

Centroids = list[list[float]]


def cluster_sport_mixes(
    activities: DataFrame, sports: Sequence[str], k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each athlete-year's cluster and its squared distance from the cluster mean."""
    sport_seconds = [
        sum_or_zero(when(col("sport") == sport, col("duration"))) for sport in sports
    ]
    mixes = materialize(
        activities.groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            array(*sport_seconds).alias("seconds"), sum_or_zero("duration").alias("all")
        )
        .filter(nan_to_null("all") > 0)
        .select(
            *ATHLETE_YEAR_KEY, _sport_shares(col("seconds"), col("all")).alias("mix")
        ),
        "sport-mixes",
    )
    centroids = means = [[0.0] * len(sports)]
    if not mixes.isEmpty():
        vectors = mixes.select(array_to_vector("mix").alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=100).fit(vectors)
        centroids, means = _refine_centroids(
            mixes, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    assigned = mixes.withColumn("cluster_no", _nearest_centroid(centroids))
    squared_distance = get(_centroid_distances(means), "cluster_no").alias(
        "squared_distance"
    )
    return assigned.select(*ATHLETE_YEAR_KEY, "cluster_no", squared_distance)


def _sport_shares(sport_seconds: Column, total_seconds: Column) -> Column:
    """Return each sport's share of total time. Infinite durations split it evenly; others get 0."""
    max_seconds = array_max(sport_seconds)
    weights = transform(
        sport_seconds, lambda s: when(s == max_seconds, 1.0).otherwise(s / max_seconds)
    )
    total_weight = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    normalized_weights = transform(weights, lambda weight: weight / total_weight)
    return when(total_seconds == math.inf, normalized_weights).otherwise(
        transform(sport_seconds, lambda s: s / total_seconds)
    )


def _centroid_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with("mix", centroid, operator.sub)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(
        from_json(lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>"), squared_distance
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centroids(
    mixes: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Return the centroids to use for assignment and the means of the resulting clusters.

    MLlib may stop early or leave a cluster empty. This iterates until the assignments converge,
    reseeding an empty cluster with the mix farthest from its centroid.
    """
    for _ in range(_MAX_REFINEMENTS):
        mean = array(*(avg(col("mix")[index]) for index in range(len(centroids[0]))))
        farthest_point = F.max(
            struct(array_min(_centroid_distances(centroids)).alias("distance"), "mix")
        )
        clusters = (
            mixes.groupBy(_nearest_centroid(centroids).alias("cluster_no"))
            .agg(
                mean.alias("mean"),
                when(F.min("mix") != F.max("mix"), farthest_point).alias("worst"),
            )
            .collect()
        )
        clusters.sort()
        centroids = [centroids[cluster.cluster_no] for cluster in clusters]
        means = [cluster.mean for cluster in clusters]
        farthest_points = [cluster.worst for cluster in clusters if cluster.worst]
        new_seeds = (
            [max(farthest_points).mix] if len(clusters) < k and farthest_points else []
        )
        if not new_seeds and not _needs_refinement(mixes, centroids, means):
            return centroids, means
        centroids = means + new_seeds
    raise ArithmeticError(f"the clusters did not settle in {_MAX_REFINEMENTS} steps")


def _needs_refinement(mixes: DataFrame, centroids: Centroids, means: Centroids) -> bool:
    is_unchanged = (_nearest_centroid(centroids) == _nearest_centroid(means)).cast(
        "double"
    )
    return mixes.agg(avg(is_unchanged)).first()[0] < _CONVERGENCE_THRESHOLD
