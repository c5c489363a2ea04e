"""Helpers for checking how a small table's rows would be partitioned at scale."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.plan_checks import with_settings


def with_fixed_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Return a session that does not broadcast, or coalesce or split shuffle partitions."""
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    return with_settings(spark, settings)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return list(
        Counter(
            partition for (partition,) in df.select(spark_partition_id()).collect()
        ).values()
    )
