"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds all distinct values of a group in one task. This module first uses
a histogram to find the few narrow bins containing the target positions, and sorts only those.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from seasonbook.functions.measures import interpolate, magnitude
from seasonbook.operators.lookups import broadcast_if_small


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    frequency: int | Column = 1,
) -> DataFrame:
    """Return one row per key with a column for each named quantile of the non-null values.

    Quantile p is at position p * (n - 1) of the ascending values, interpolated linearly.
    Each row is counted `frequency` times. `df` is read twice.
    """
    binned = df.filter(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        magnitude(col(value_col)).alias("bin"),
        lit(frequency).alias("count")
    )
    count, offset = col("count"), col("below")
    positions = {name: (col("size") - 1) * p for name, p in quantiles.items()}

    def contains(position: Column) -> Column:
        return (offset <= position) & (position < offset + count)

    def value_at(position: Column) -> Column:
        return F.max(when(contains(position), col(value_col)))

    group_window = Window.partitionBy(*keys)
    bin_conditions = (
        contains(floor(pos)) | contains(ceil(pos)) for pos in positions.values()
    )
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("size", F.sum(count).over(group_window))
        .withColumn("below", F.sum(count).over(group_window.orderBy("bin")) - count)
        .filter(reduce(operator.or_, bin_conditions))
        .drop("count")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    quantile_exprs = (
        interpolate(value_at(floor(pos)), value_at(ceil(pos)), pos).alias(name)
        for name, pos in positions.items()
    )
    return (
        binned.join(broadcast_if_small(target_bins), [*keys, "bin"])
        .groupBy(*keys, "bin", "size", "below", value_col)
        .agg(F.sum(count).alias("count"))
        .withColumn("below", offset + F.sum(count).over(bin_window) - count)
        .groupBy(*keys, "size")
        .agg(*quantile_exprs)
        .drop("size")
    )
