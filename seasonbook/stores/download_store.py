"""A folder of input tables ingested from downloaded files.

    <table>.parquet/import_no=<n>/verdict=<verdict>/    the validated downloads of each import
    filed/entries/                                      calendar entries with an interval index
    imports/                                            the files consumed by each completed import

Valid and rejected downloads are parsed and committed together, in different partitions of one
table. Table reads return only the valid downloads; the rejected ones form the quarantine.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seasonbook import filesystem
from seasonbook.operators.rows import first_per_key, union_by_name
from seasonbook.sources import calendar, exports, stress, weights
from seasonbook.sources.activity_lines import stream_activity_lines
from seasonbook.sources.response_files import PROVENANCE_SCHEMA
from seasonbook.sources.tables import (
    IMPORT_CHECKPOINT,
    SCHEMAS,
    VALID_VERDICT,
    empty_table,
    read_table,
    table_path,
)
from seasonbook.stores.batches import BatchTable
from seasonbook.stores.file_sink import SinkTable
from seasonbook.stores.sync_inputs import create_entry_staging_table

# Maps each importable table to the function that streams and validates its downloads.
SOURCES = {
    "activity_log": stream_activity_lines,
    "activity_exports": exports.EXPORT_FORMAT.stream,
    "calendar_pages": calendar.PAGE_FORMAT.stream,
    "weight_days": weights.WEIGHT_FORMAT.stream,
    "stress_days": stress.STRESS_FORMAT.stream,
}

_JOURNAL_SCHEMA = "source STRING, file STRING, modified_at TIMESTAMP, downloads BIGINT"


class DownloadStore:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.journal = BatchTable(spark, f"{folder}/imports", _JOURNAL_SCHEMA)
        self.entries = create_entry_staging_table(spark, folder, f"{folder}/filed")

    def take_in(
        self,
        source: str,
        downloads_path: str,
        import_no: int,
        files_per_batch: int | None = None,
    ) -> None:
        """Store the downloads of those files below a folder that the checkpoint has not seen."""
        table = self._judged(source)
        if not table.exists() and not self.table(source).isEmpty():
            # The sink's manifest would hide the existing rows from every reader.
            raise ValueError(
                f"{table.path} holds rows that were not imported from downloads"
            )
        validated_df = SOURCES[source](self.spark, downloads_path, files_per_batch)
        table.catch_up(validated_df.withColumn("import_no", lit(import_no)))
        if source == self.entries.name:
            self.entries.catch_up()

    def finish_import(self, sources: Iterable[str], import_no: int) -> None:
        """Record each newly checkpointed file and its row count in the journal."""

        def summarize_new_files(source: str) -> DataFrame:
            table = self._judged(source)
            journal_df = self.journal.read().filter(col("source") == source)
            new_files_df = table.consumed_files().join(journal_df, "file", "left_anti")
            imported_df = (
                table.read()
                .filter(col("import_no") == import_no)
                .select("file", "import_no")
            )
            return (
                union_by_name(new_files_df, imported_df)
                .groupBy(lit(source).alias("source"), "file")
                .agg(
                    F.max("modified_at").alias("modified_at"),
                    count("import_no").alias("downloads"),
                )
            )

        self.journal.append(
            union_by_name(
                empty_table(self.spark, _JOURNAL_SCHEMA),
                *map(summarize_new_files, sources),
            )
        )

    def table(self, source: str) -> DataFrame:
        """Read a source's valid downloads as an input table."""
        if not filesystem.exists(self.spark, table_path(self.folder, source)):
            return empty_table(self.spark, SCHEMAS[source])
        return read_table(self.spark, self.folder, source)

    def downloads(self) -> DataFrame:
        """Return the id and verdict of every download, including duplicate deliveries."""

        def read_source_downloads(source: str) -> DataFrame:
            validated_df = self._judged(source).read()
            common_columns = (
                "athlete_id",
                "import_no",
                "file",
                "verdict",
                "refused_text",
            )
            return validated_df.select(
                lit(source).alias("source"),
                validated_df[0].alias("id"),
                *common_columns,
            )

        return union_by_name(*map(read_source_downloads, SOURCES))

    def quarantine(self) -> DataFrame:
        """Return deduplicated rejected downloads: `source`, `file`, `reason` and `refused_text`.

        A file that produced no downloads is reported as `blank`, with a null `athlete_id`.
        """
        rejected_df = self.downloads().filter(col("verdict") != VALID_VERDICT)
        rejected_df = first_per_key(
            rejected_df, ["source", "id"], ["import_no", "file"]
        )
        empty_files_df = self.journal.read().filter(col("downloads") == 0)
        return union_by_name(
            rejected_df, empty_files_df.withColumn("verdict", lit("blank"))
        ).select(
            "source",
            "athlete_id",
            "file",
            col("verdict").alias("reason"),
            "refused_text",
        )

    def _judged(self, source: str) -> SinkTable:
        path = table_path(self.folder, source)
        schema = (
            f"{SCHEMAS[source]}, {PROVENANCE_SCHEMA}, import_no INT, verdict STRING"
        )
        checkpoint = f"{path}/{IMPORT_CHECKPOINT}"
        return SinkTable(self.spark, path, checkpoint, schema, ["import_no", "verdict"])
