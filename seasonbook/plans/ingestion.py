"""Jobs that update stored tables and report the changes."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from seasonbook.functions import day_marks
from seasonbook.functions.measures import MEASURES, nan_to_null, sum_or_zero
from seasonbook.keys import ACTIVITY_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import clean_activities
from seasonbook.operators.daily import with_day_no
from seasonbook.operators.totals import total_hours
from seasonbook.sources.tables import SCHEMAS
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.bucketed import VersionedTable


def refresh_years(store: ActivityStore, exports: DataFrame) -> DataFrame:
    """Refresh the store and report whether each athlete-year was kept, inserted or replaced."""
    before = store.inventory().select(
        *ATHLETE_YEAR_KEY,
        col("export_id").alias("export_before"),
        col("activities").alias("rows_before"),
    )
    store.refresh(exports)
    outcome = (
        when(col("rows_before").isNull(), "inserted")
        .when(col("export_id").eqNullSafe(col("export_before")), "kept")
        .otherwise("replaced")
    )
    return (
        store.inventory()
        .join(before, ATHLETE_YEAR_KEY, "left")
        .select(
            *ATHLETE_YEAR_KEY,
            outcome.alias("outcome"),
            "export_id",
            zeroifnull("rows_before").alias("rows_before"),
            col("activities").alias("rows_after"),
            "duration_s",
        )
    )


def add_sessions_to_review(store: ActivityStore, estimates: DataFrame) -> DataFrame:
    """Store estimated sessions as activities and report their contribution per athlete-year."""
    store.add_sessions(estimates)
    is_session = col("event_id").isNotNull()
    day_no = col("day_no")
    year = col("log_year")
    recorded_days = day_marks.collect_day_flags(when(~is_session, day_no), year)
    return (
        with_day_no(clean_activities(store.read()))
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            count_if(is_session).alias("sessions_added"),
            sum_or_zero(when(is_session, col("calories").try_cast("long"))).alias(
                "calories_added"
            ),
            count("*").alias("activities"),
            total_hours().alias("hours"),
            F.sum("calories").alias("calories"),
            day_marks.rest_days(recorded_days).alias("rest_days_before"),
            day_marks.rest_days(day_marks.collect_day_flags(day_no, year)).alias(
                "rest_days"
            ),
        )
    )


def open_latest_activities(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table holding the latest version of each activity, by `received_at` then `seq`."""
    return VersionedTable(
        spark, path, SCHEMAS["activity_log"], ACTIVITY_KEY, ["received_at", "seq"]
    )


def merge_deliveries(table: VersionedTable, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches of raw activities and return the table. Idempotent and order-independent.

    A newer record replaces the entire row; its nulls are not filled from older versions. Records
    that are no newer than the stored row are not written.
    """
    for batch in batches:
        table.merge(batch.withColumns({name: nan_to_null(name) for name in MEASURES}))
    return table.read()


def split_by_arrival(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches covering equal `received_at` intervals, oldest first."""
    arrival_us = unix_micros("received_at")
    min_us, max_us = log.agg(
        zeroifnull(F.min(arrival_us)), zeroifnull(F.max(arrival_us))
    ).first()
    span_us = max_us + 1 - min_us
    received_at = col("received_at")
    bounds = (
        timestamp_micros(lit(min_us + span_us * i // num_batches))
        for i in range(num_batches + 1)
    )
    return [
        log.filter((received_at >= lower) & (received_at < upper))
        for lower, upper in pairwise(bounds)
    ]
