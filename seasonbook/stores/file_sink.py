"""Tables that a single stream appends to through Spark's file sink.

The sink records the files of each completed micro-batch in a manifest, which Spark's readers use
instead of listing the folder. Together with the checkpoint, this guarantees exactly-once writes,
no matter when the stream is stopped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seasonbook import filesystem
from seasonbook.session import ROCKSDB_STATE_STORE_CONF
from seasonbook.sources.tables import empty_table
from seasonbook.workspace import configured


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query on `trigger_interval` or, if unset, process the available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with configured(spark, ROCKSDB_STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@dataclass(frozen=True)
class SinkTable:
    """A Parquet table and the checkpoint of the stream that writes to it."""

    spark: SparkSession
    path: str
    checkpoint: str
    schema: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.checkpoint)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = stream_df.writeStream.format("parquet").option("path", self.path)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        return start_query(self.spark, writer, self.checkpoint, trigger_interval)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Append all data that has arrived since the last run, blocking until done."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def consumed_files(self) -> DataFrame:
        """Return each input `file` in the checkpoint's source log.

        The result includes files that produced no rows and may contain duplicates.
        """
        log_path = f"{self.checkpoint}/sources"
        schema = "path STRING, timestamp BIGINT"
        entries_df = empty_table(self.spark, schema)
        if filesystem.exists(self.spark, log_path):
            entries_df = self.spark.read.schema(schema).json(
                log_path, recursiveFileLookup=True
            )
        return entries_df.filter(col("path").isNotNull()).select(
            filesystem.normalize_file_uri("path").alias("file"),
            timestamp_millis("timestamp").alias("modified_at"),
        )
