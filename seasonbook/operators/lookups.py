"""Helpers for joins whose larger side may have skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Make a join with this aggregated table eligible for AQE skew join optimization.

    AQE splits a skewed partition only if both sides read directly from a shuffle. An aggregate
    on the join keys would reuse its partitioning, leaving the hot key in a single task. Passing it
    through a generator discards the known partitioning, so Spark reshuffles it unless it is small
    enough to broadcast.

    Skew is measured in compressed bytes, so collapse duplicate rows on the other side first.
    """
    return lookup.select(inline(array(struct("*"))))


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup table if it is within the row and byte limits.

    Deciding up front avoids shuffling the other side. Larger tables fall back to a shuffle join.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return prepare_for_skew_join(lookup)
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def broadcast_stored_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Broadcast a materialized table of a few fixed-width columns if it is within `max_rows`."""
    return broadcast(df) if df.count() <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(spark: SparkSession, *salt_cols: str | Column) -> Column:
    """Return a deterministic salt that distributes a key's rows across the shuffle partitions."""
    return pmod(xxhash64(*salt_cols), lit(shuffle_partitions(spark))).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key, salting the join key.

    Rows are salted by `salt_cols`, and lookup rows are replicated only for the salts that occur,
    so rare keys add no overhead. The key and salt columns of `df` are read twice.
    """
    salted = df.withColumn("join_salt", salt(df.sparkSession, *salt_cols))
    replicated = salted.select(*keys, "join_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "join_salt"], how).drop("join_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_cols: Sequence[str | Column],
    transform: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to avoid skew.

    `transform` may add columns to the aggregated groups, or filter out groups along with their
    rows. `df` is read twice, and its keys must not be null.
    """
    salted = df.withColumn("join_salt", salt(df.sparkSession, *salt_cols))
    groups = transform(
        salted.groupBy(*keys).agg(collect_set("join_salt").alias("salts"), *aggregates)
    )
    replicated = groups.withColumn("join_salt", explode("salts")).drop("salts")
    return salted.join(replicated, [*keys, "join_salt"]).drop("join_salt")
