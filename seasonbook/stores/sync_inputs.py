"""Time-partitioned staging tables for large sync inputs, so a run scans only its own range.

Neither a page's download time nor a response's `sample_date` bounds the timestamps it contains, so
the raw tables cannot be pruned. A checkpointed file stream therefore parses each source file once
into a table that supports partition pruning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from seasonbook import filesystem
from seasonbook.functions.times import TIME_BUCKET_BITS
from seasonbook.operators.intervals import (
    INTERVAL_INDEX,
    INTERVAL_INDEX_SCHEMA,
    interval_index,
)
from seasonbook.operators.recovery import explode_response_periods
from seasonbook.sources.calendar import LISTED_EVENT_SCHEMA, parse_listed_events
from seasonbook.sources.tables import SCHEMAS, stream_table, table_path
from seasonbook.stores.file_sink import SinkTable


@dataclass(frozen=True)
class StagingTable:
    """A partitioned copy of the input table `name`, transformed by `prepare`."""

    data_dir: str
    name: str
    prepare: Callable[[DataFrame], DataFrame]
    table: SinkTable

    def catch_up(self) -> DataFrame:
        """Ingest any new files and return the full staging table."""
        self.table.catch_up(self._stream())
        return self.table.read()

    def follow(self, trigger_interval: str) -> StreamingQuery:
        """Ingest new files at the given interval, alongside a long-running sync."""
        return self.table.start(self._stream(), trigger_interval)

    def _stream(self) -> DataFrame:
        return self.prepare(stream_table(self.table.spark, self.data_dir, self.name))


def create_entry_staging_table(
    spark: SparkSession, data_dir: str, staging_dir: str
) -> StagingTable:
    """Create the staging table of parsed events, partitioned by `timing` and interval index."""

    def prepare(pages: DataFrame) -> DataFrame:
        return parse_listed_events(pages).withColumns(
            interval_index(col("start_ts"), col("end_ts"))
        )

    schema = f"{LISTED_EVENT_SCHEMA}, {INTERVAL_INDEX_SCHEMA}"
    partition_cols = ["timing", *INTERVAL_INDEX]
    table = _get_staging_sink(
        spark,
        data_dir,
        "calendar_pages",
        f"{staging_dir}/entries",
        schema,
        partition_cols,
    )
    return StagingTable(data_dir, "calendar_pages", prepare, table)


def stress_landing(
    spark: SparkSession, data_dir: str, staging_dir: str
) -> StagingTable:
    """Create the staging table of stress responses that contain a time series.

    Each response is written to every `period` partition in which it has samples.
    """
    schema = f"{SCHEMAS['stress_days']}, period BIGINT"
    table = _get_staging_sink(
        spark, data_dir, "stress_days", f"{staging_dir}/stress", schema, ["period"]
    )
    return StagingTable(
        data_dir,
        "stress_days",
        lambda df: explode_response_periods(df, TIME_BUCKET_BITS),
        table,
    )


def _get_staging_sink(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str,
    schema: str,
    partition_cols: Sequence[str],
) -> SinkTable:
    """Return the staging sink for an input table.

    Files in a source directory are immutable. A single-file source can only change by being
    overwritten, so each modification time gets a new sink and a full reload.
    """
    if filesystem.is_file(spark, source_path := table_path(data_dir, name)):
        path = f"{path}-{filesystem.modified_at(spark, source_path)}"
    return SinkTable(spark, path, f"{path}/_checkpoint", schema, partition_cols)
