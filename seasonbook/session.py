"""SparkSession builder and the default configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The streaming queries never evict state, so store it on disk instead of on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Let a task that writes only a few partitions keep one writer open for each, avoiding a sort.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Performance tuning only: results do not depend on these, the session time zone or ANSI mode.
DEFAULT_SPARK_CONF = ROCKSDB_STATE_STORE_CONF | {
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, which understates partitions with many duplicates.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Calendars and grids fan out after the last shuffle, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A report job generates a few hundred classes, and a stream needs the same ones every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("seasonbook").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
