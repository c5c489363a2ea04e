"""Count and sum the points within time ranges without a range join.

On a shared account, a range join would match each of many concurrent sessions with each of the
many samples that follow. Instead, points and range boundaries are sorted into one timeline,
partitioned into buckets of just over two hours. A range's total is the running total at its end
minus the one just before its start, so the cost scales with points plus ranges.

`ranges` are distinct rows with the keys, `first_ms` and `last_ms` (both inclusive) and any
labels. `points` have the keys, `epoch_ms` and `value`. Each range is returned with `points` and
`value_sum`, both 0 if it is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

from seasonbook.functions.measures import sum_or_zero

_BUCKET_BITS = 23


def time_bucket(epoch_ms: str | Column) -> Column:
    """Return the index of the 140-minute bucket that contains a timestamp."""
    return shiftright(epoch_ms, _BUCKET_BITS)


def range_totals(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count and sum all points in each range."""
    time_window = Window.partitionBy(*keys, "bucket").orderBy("epoch_ms", "is_edge")
    return _aggregate_range_boundaries(
        _build_timeline(ranges, points), time_window, ranges.columns
    )


def range_totals_as_known(
    ranges: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute point-in-time totals from points whose `known_at` is at or before the range's.

    A point must precede a boundary in both event time and arrival time. Boundaries split a bucket
    into numbered segments, and a point precedes a boundary if its segment number is lower. At the
    most significant bit where two numbers differ, the lower has a 0 and the higher a 1. Each row
    is therefore assigned to at most one prefix per bit, so every point shares exactly one window
    partition with each later boundary. A running total ordered by `known_at` then applies the
    arrival-time condition.
    """
    bucket_window = Window.partitionBy(*keys, "bucket")
    time_window = bucket_window.orderBy("epoch_ms", "is_edge")
    is_boundary = col("is_edge")
    segment = col("stretch")
    bit = col("bit")
    is_segment_start = is_boundary & ~lag(is_boundary, 1, False).over(time_window)
    prefixed = (
        _build_timeline(ranges, points)
        .withColumn("stretch", count_if(is_segment_start).over(time_window))
        .withColumn("stretches", F.max(segment).over(bucket_window))
        .filter(col("stretches") > 0)
        .withColumn("bit", explode(sequence(lit(0), length(F.bin("stretches")) - 1)))
        .filter((bit_get(segment, bit) == 1) == is_boundary)
        .withColumn("prefix", call_function("shiftright", segment, bit + 1))
    )
    arrival_window = Window.partitionBy(*keys, "bucket", "bit", "prefix").orderBy(
        "known_at", "is_edge"
    )
    return _aggregate_range_boundaries(prefixed, arrival_window, ranges.columns)


def _build_timeline(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Union the points with signed boundaries: -1 before each range and +1 per bucket it spans."""
    first_bucket = time_bucket("first_ms")
    step = col("step")
    is_range_start = step < first_bucket
    steps = explode(sequence(first_bucket - 1, time_bucket("last_ms")))
    boundaries = ranges.withColumn("step", steps).select(
        *ranges.columns,
        greatest(step, first_bucket).alias("bucket"),
        when(is_range_start, col("first_ms") - 1)
        .otherwise(col("last_ms"))
        .alias("epoch_ms"),
        when(is_range_start, -1).otherwise(1).alias("sign"),
        lit(True).alias("is_edge"),
    )
    bucketed = points.withColumns(
        {"bucket": time_bucket("epoch_ms"), "is_edge": lit(False)}
    )
    return bucketed.unionByName(boundaries, allowMissingColumns=True)


def _aggregate_range_boundaries(
    timeline: DataFrame, window: WindowSpec, range_columns: Sequence[str]
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        "points": count("value").over(running_window),
        "value_sum": F.sum("value").over(running_window),
    }
    return (
        timeline.withColumns(totals)
        .filter("is_edge")
        .groupBy(*range_columns)
        .agg(*(sum_or_zero(col("sign") * col(name)).alias(name) for name in totals))
    )
