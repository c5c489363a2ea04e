"""Live metrics from a stream of raw activities, and an activity store fed by a stream of exports.

The metrics are streaming aggregations, so they are partially aggregated before the shuffle and
keep a small, fixed amount of state per key, regardless of an athlete's activity count.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    pmod,
    posexplode_outer,
    struct,
    unix_date,
    when,
)

from seasonbook.functions import day_marks
from seasonbook.functions.calories import total_calories
from seasonbook.functions.times import year_start
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import clean_activities
from seasonbook.operators.consistency import year_activity_mask
from seasonbook.operators.daily import with_day_no
from seasonbook.operators.energy import TREND_DAYS
from seasonbook.operators.records import best_activity
from seasonbook.operators.totals import core_metric_aggregates
from seasonbook.sources.tables import to_nullable_ddl
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.streaming.runner import LiveTable, figures_table, publish, start_stream


def _upsert_changes(
    df: DataFrame, keys: list[str], stream_dir: str, trigger_interval: str | None
) -> LiveTable:
    table = figures_table(df.sparkSession, stream_dir, to_nullable_ddl(df), keys)
    return start_stream(
        df, stream_dir, table, partial(publish, table), trigger_interval
    )


def start_annual_totals_stream(
    activities: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Stream the totals, longest workout and last update time for each athlete-year."""
    totals = (
        clean_activities(activities)
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            *core_metric_aggregates(),
            best_activity(col("duration"))["seq"].alias("longest_seq"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return _upsert_changes(totals, ATHLETE_YEAR_KEY, stream_dir, trigger_interval)


def start_calorie_windows_stream(
    activities: DataFrame,
    stream_dir: str,
    trigger_interval: str | None = None,
    days: int = TREND_DAYS,
) -> LiveTable:
    """Stream each athlete's calories over sliding windows of `days` days ending on `last_date`.

    Windows span year boundaries. Each state row holds a block of `days` consecutive windows, so an
    activity updates at most two rows instead of one per window, and the number of state keys
    shrinks by a factor of `days`.
    """
    epoch_day = unix_date("activity_date")
    day_offset = col("lead")
    block_start = epoch_day - pmod(epoch_day, days)

    def aggregate_window(offset: int) -> Column:
        in_window = day_offset.between(offset - days + 1, offset)
        calories = F.sum(when(in_window, col("calories")))
        return struct(
            count_if(in_window).alias("activities"), calories.alias("active_calories")
        )

    last_date = date_from_unix_date(col("block") + col("offset"))
    windows = (
        clean_activities(activities)
        .withColumn("block", explode(array(block_start, block_start + days)))
        .withColumn("lead", epoch_day - col("block"))
        .groupBy(*ATHLETE_KEY, "block")
        .agg(array(*map(aggregate_window, range(days))).alias("windows"))
        .select(
            *ATHLETE_KEY, "block", posexplode_outer("windows").alias("offset", "window")
        )
        .select(*ATHLETE_KEY, last_date.alias("last_date"), "window.*")
        .filter(col("activities") > 0)
        .withColumn(
            "mean_daily_calories", total_calories(col("active_calories") / days)
        )
    )
    return _upsert_changes(
        windows, [*ATHLETE_KEY, "last_date"], stream_dir, trigger_interval
    )


def start_consistency_stream(
    activities: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Stream the rest days and streaks for each athlete-year, publishing only changes.

    The state is the set of active days, so a late activity that fills a gap merges two streaks
    without special handling.
    """
    mask = col("marks")
    last_active = date_add(
        year_start(col("log_year")), day_marks.last_active_day(mask) - 1
    )
    metrics = (
        with_day_no(clean_activities(activities))
        .filter(col("day_no").isNotNull())
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(year_activity_mask())
        .select(
            *ATHLETE_YEAR_KEY,
            day_marks.rest_days(mask).alias("rest_days"),
            day_marks.longest_active_streak(mask).alias("longest_active_streak"),
            last_active.alias("last_active_date"),
            day_marks.latest_streak(mask).alias("current_streak"),
        )
    )
    table = figures_table(
        activities.sparkSession, stream_dir, to_nullable_ddl(metrics), ATHLETE_YEAR_KEY
    )

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Any new active day lowers `rest_days`, so an unchanged count means that nothing changed.
        published_df = table.read().select(
            *ATHLETE_YEAR_KEY, col("rest_days").alias("published")
        )
        joined_df = table.aligned(batch_df).join(published_df, ATHLETE_YEAR_KEY, "left")
        publish(
            table, joined_df.filter("rest_days IS DISTINCT FROM published"), batch_id
        )

    return start_stream(metrics, stream_dir, table, publish_changes, trigger_interval)


def start_activity_store_stream(
    exports: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Keep an `ActivityStore` up to date with the latest valid export for each athlete-year."""
    store = ActivityStore(exports.sparkSession, f"{stream_dir}/store")
    return start_stream(
        exports,
        stream_dir,
        store,
        lambda batch_df, _: store.refresh(batch_df),
        trigger_interval,
    )
