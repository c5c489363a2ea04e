"""Queries that ingest and validate raw responses and maintain the activity store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seasonbook.keys import ACTIVITY_KEY
from seasonbook.operators import activities, quality
from seasonbook.operators.response_warnings import response_warnings
from seasonbook.plans import ingestion
from seasonbook.plans.file_import import import_downloads
from seasonbook.queries.dataset import Dataset
from seasonbook.sources import calendar, exports, stress
from seasonbook.sources.tables import is_imported, table_path
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.batches import write_result
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import new_scratch_path, run_concurrently

_log = logging.getLogger(__name__)


def read_activity_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid exports into one typed row per activity and quarantine invalid exports."""
    raw_exports = Dataset(spark, data_dir).table("activity_exports")
    store = ActivityStore(spark, output_dir or new_scratch_path(spark, "store"))
    store.validate(raw_exports)
    return exports.read_activities(raw_exports)


def audit_activity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish invalid exports from empty years and find metrics missing from entire files."""
    return exports.audit_exports(Dataset(spark, data_dir).table("activity_exports"))


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored year against its latest export to find inserts, deletes and updates."""
    dataset = Dataset(spark, data_dir)
    return quality.export_changes(
        dataset.table("activity_log"), dataset.table("activity_exports")
    )


def land_activity_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed a store from the log, backfill missing years from exports, and return its inventory."""
    dataset = Dataset(spark, data_dir)
    store = ActivityStore(spark, output_dir or new_scratch_path(spark, "store"))
    store.import_log(dataset.table("activity_log"))
    store.land(dataset.table("activity_exports"))
    return store.inventory()


def refresh_activity_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed a store from the log, overwrite years with their latest export, and return changes."""
    dataset = Dataset(spark, data_dir)
    store = ActivityStore(spark, output_dir or new_scratch_path(spark, "store"))
    store.import_log(dataset.table("activity_log"))
    return ingestion.refresh_years(store, dataset.table("activity_exports"))


def upsert_latest_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the log in batches into a table holding the latest record for each activity."""
    activity_log = Dataset(spark, data_dir).table("activity_log")
    table = ingestion.open_latest_activities(
        spark, output_dir or new_scratch_path(spark, "latest")
    )
    latest = ingestion.merge_deliveries(
        table, ingestion.split_by_arrival(activity_log, batches)
    )
    return latest.select(
        *ACTIVITY_KEY, "seq", "log_year", "start_time_local", "duration", "calories"
    )


def normalize_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned activities partitioned by year and quarantine rows with invalid start times."""
    dataset = Dataset(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "clean")
    if is_imported(spark, data_dir, "activity_log"):
        raw_activities = dataset.table("activity_log")
    else:
        # Read without an explicit schema, which would mask missing columns.
        raw_activities = spark.read.parquet(table_path(data_dir, "activity_log"))
    normalized = activities.normalize_activities(
        raw_activities, dataset.table("sport_labels")
    )
    stored_activities, _ = run_concurrently(
        spark,
        lambda: write_result(normalized, f"{base_dir}/activities", ["log_year"]),
        lambda: _quarantine_activities(raw_activities, base_dir),
    )
    return stored_activities


def activity_quality_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return data quality issues that would distort a report and quarantine unusable activities."""
    raw_activities = Dataset(spark, data_dir).table("activity_log")
    _quarantine_activities(
        raw_activities, output_dir or new_scratch_path(spark, "quality")
    )
    return quality.quality_findings(raw_activities)


def _quarantine_activities(raw_activities: DataFrame, base_dir: str) -> None:
    write_result(
        activities.rejected_activities(raw_activities),
        f"{base_dir}/rejected_activities",
    )


def unmapped_sport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity types missing from the sport lookup table, ranked by total hours."""
    dataset = Dataset(spark, data_dir)
    return quality.unmapped_sport_keys(
        dataset.activities(), dataset.table("sport_labels")
    )


def double_recorded_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workouts with different IDs, e.g. from a re-upload or a second device."""
    return quality.double_recorded_activities(Dataset(spark, data_dir).activities())


def flag_outlier_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausibly large metric values, e.g. from a watch left running."""
    return quality.outlier_activities(Dataset(spark, data_dir).labelled_activities())


def read_calendar_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse calendar pages into one typed row per entry and quarantine entries without an ID."""
    pages = Dataset(spark, data_dir).table("calendar_pages")
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    state.quarantine.add(calendar.entries_without_id(pages))
    return calendar.parse_listed_events(calendar.deduplicate_pages(pages)).drop(
        "start_text", "end_text"
    )


def read_daily_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weight in kilograms per athlete and day, from that day's latest response."""
    return Dataset(spark, data_dir).weights()


def read_stress_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid stress samples to a table, dropping duplicates caused by refetching."""
    samples = stress.get_distinct_stress_samples(
        Dataset(spark, data_dir).table("stress_days")
    )
    return write_result(
        samples, output_dir or new_scratch_path(spark, "stress-samples")
    )


def unusable_response_warnings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Write a warning for each weight or stress response that the sync cannot fully use.

    If `downloads` is given, the JSON files in that directory are validated instead of the tables.
    They are imported to `tables/` under the output directory, where files that cannot be parsed as
    responses are quarantined.
    """
    base_dir = output_dir or new_scratch_path(spark, "warnings")
    source = Dataset(spark, data_dir)
    if downloads is not None:
        source = import_downloads(spark, downloads, f"{base_dir}/tables").store
    warnings = response_warnings(
        source.table("weight_days"), source.table("stress_days")
    )
    stored_warnings = write_result(warnings, path := f"{base_dir}/warnings")
    if count := stored_warnings.count():
        _log.warning("%d unusable responses are listed in %s", count, path)
    return stored_warnings
