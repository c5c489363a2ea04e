"""Incrementally ingest downloaded JSON files into the input tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, unix_micros

from seasonbook import filesystem
from seasonbook.functions.measures import sum_or_zero
from seasonbook.functions.times import MICROS_PER_SECOND
from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.activities import SPORT_LABELS
from seasonbook.operators.rows import union_by_name
from seasonbook.sources.exports import read_activities
from seasonbook.sources.ledger import read_ledger, read_ledger_files
from seasonbook.sources.stress import get_distinct_stress_samples
from seasonbook.sources.tables import SCHEMAS, empty_table, table_path
from seasonbook.sources.weights import get_daily_weights
from seasonbook.stores.download_store import SOURCES, DownloadStore
from seasonbook.workspace import run_concurrently


@dataclass(frozen=True)
class ImportResult:
    """A completed import: the target `store`, the 1-based run `number` and the `sources` found."""

    store: DownloadStore
    number: int
    sources: list[str]

    def report(self) -> DataFrame:
        """Return the `new_downloads` count and current store totals per source and athlete.

        `new_downloads` includes invalid downloads. `stored_rows` counts activities, calendar
        entries, daily weights or stress samples; `value_sum` sums their seconds, kilograms or scores.
        """
        new_downloads = self.store.downloads().filter(col("import_no") == self.number)
        new_downloads = new_downloads.select("source", *ATHLETE_KEY, "id").distinct()
        stored = _stored_values(self.store).withColumn("is_stored", lit(True))
        return (
            union_by_name(new_downloads, stored)
            .groupBy("source", *ATHLETE_KEY, lit(self.number).alias("run_no"))
            .agg(
                count("id").alias("new_downloads"),
                count("is_stored").alias("stored_rows"),
                sum_or_zero(col("value")).alias("value_sum"),
            )
        )


def import_downloads(
    spark: SparkSession,
    downloads_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
) -> ImportResult:
    """Append the new files in each `<downloads_dir>/<table>/` to that table in `data_dir`.

    Each file is read exactly once across runs, regardless of age, so it must be fully written before
    it gets its final name. The next run resumes an interrupted import under the same import number.
    """
    store = DownloadStore(spark, data_dir)
    import_no = store.journal.next_number()
    sources = [
        name for name in SOURCES if filesystem.exists(spark, f"{downloads_dir}/{name}")
    ]
    ingest = partial(
        store.take_in, import_no=import_no, files_per_batch=files_per_batch
    )
    run_concurrently(
        spark, *(partial(ingest, name, f"{downloads_dir}/{name}") for name in sources)
    )
    store.finish_import(sources, import_no)
    return ImportResult(store, import_no, sources)


def import_files(
    spark: SparkSession,
    downloads_dir: str,
    data_dir: str,
    files_per_batch: int | None = None,
) -> ImportResult:
    """Import downloads and create any missing tables in `data_dir` so that every job can run.

    New tables start empty, except `sport_labels`, which is seeded with the built-in labels. Ledger
    files in `<downloads_dir>/sync_ledger/` are appended to that table only if all of them are valid.
    """
    result = import_downloads(spark, downloads_dir, data_dir, files_per_batch)
    for name in SCHEMAS:
        _initial_rows(spark, name).write.mode("ignore").parquet(
            table_path(data_dir, name)
        )
    if filesystem.exists(spark, ledger_dir := f"{downloads_dir}/sync_ledger"):
        event_ids = read_ledger_files(spark, ledger_dir)
        new_ids = event_ids.join(read_ledger(spark, data_dir), EVENT_KEY, "left_anti")
        new_ids.write.mode("append").parquet(table_path(data_dir, "sync_ledger"))
    return result


def _initial_rows(spark: SparkSession, table_name: str) -> DataFrame:
    if table_name == "sport_labels":
        return spark.createDataFrame(SPORT_LABELS.items(), SCHEMAS[table_name])
    return empty_table(spark, SCHEMAS[table_name])


def _stored_values(store: DownloadStore) -> DataFrame:
    """Return the `source`, athlete and `value` of each record parsed from the stored downloads."""
    duration_s = (unix_micros("end_ts") - unix_micros("start_ts")) / MICROS_PER_SECOND
    entries = store.entries.table.read().withColumn("length", duration_s)
    sources = {
        "activity_log": (store.table("activity_log"), "duration"),
        "activity_exports": (
            read_activities(store.table("activity_exports")),
            "duration",
        ),
        "calendar_pages": (entries.dropDuplicates(["page_id", "entry_no"]), "length"),
        "weight_days": (get_daily_weights(store.table("weight_days")), "weight_kg"),
        "stress_days": (
            get_distinct_stress_samples(store.table("stress_days")),
            "score",
        ),
    }
    value_dfs = (
        df.select(
            lit(name).alias("source"),
            *ATHLETE_KEY,
            col(value_col).cast("double").alias("value"),
        )
        for name, (df, value_col) in sources.items()
    )
    return union_by_name(*value_dfs)
