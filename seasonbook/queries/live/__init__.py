"""Streaming queries that process all available files and return the resulting table.

When rerun with the same `output_dir`, a stream resumes and reads only new files.
`files_per_batch` limits the micro-batch size; by default, one micro-batch reads all new files. Some
streams buffer rows that later input could still change. By default, the input is treated as
complete and these rows are flushed; for scheduled runs, pass `input_ended=False`.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seasonbook.keys import EVENT_KEY
from seasonbook.queries.dataset import Dataset
from seasonbook.stores.sync_state import SyncState
from seasonbook.streaming import activities, stress_windows
from seasonbook.workspace import new_scratch_path, run_concurrently


def stream_session_stress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    input_ended: bool = True,
    grace: timedelta = stress_windows.GRACE_PERIOD,
) -> DataFrame:
    """Return each session's multiplier after its window closes, updated with late stress data."""
    dataset = Dataset(spark, data_dir)
    stream = stress_windows.start_session_stress_stream(
        dataset.stream("calendar_pages", files_per_batch),
        dataset.stream("stress_days", files_per_batch),
        output_dir or new_scratch_path(spark, "session-stress"),
        grace=grace,
    )
    return stress_windows.get_latest_revisions(stream.drain(input_ended))


def stream_export_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh an activity store from streamed exports and return its inventory."""
    exports = Dataset(spark, data_dir).stream("activity_exports", files_per_batch)
    stream = activities.start_activity_store_stream(
        exports, output_dir or new_scratch_path(spark, "store")
    )
    stream.finish()
    return stream.table.inventory().drop("distance_m")


def stream_annual_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute each athlete's annual totals and longest workout of the season."""
    activity_log = Dataset(spark, data_dir).stream("activity_log", files_per_batch)
    return activities.start_annual_totals_stream(
        activity_log, output_dir or new_scratch_path(spark, "totals")
    ).drain()


def stream_calorie_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute each athlete's 14-day calorie trend, across year boundaries."""
    activity_log = Dataset(spark, data_dir).stream("activity_log", files_per_batch)
    return activities.start_calorie_windows_stream(
        activity_log, output_dir or new_scratch_path(spark, "trend")
    ).drain()


def stream_consistency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute streaks and rest days per athlete-year."""
    activity_log = Dataset(spark, data_dir).stream("activity_log", files_per_batch)
    return activities.start_consistency_stream(
        activity_log, output_dir or new_scratch_path(spark, "streaks")
    ).drain()
