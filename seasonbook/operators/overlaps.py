"""Interval overlap detection using a sweep line over wall-clock time instead of a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    rint,
    unix_micros,
    when,
)

from seasonbook.functions.measures import SECONDS_PER_HOUR, sum_or_zero
from seasonbook.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    wall_clock_micros,
    integer_divide,
)
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY, EVENT_KEY
from seasonbook.operators.lookups import broadcast_if_small, prepare_for_skew_join
from seasonbook.operators.rows import explode_cases
from seasonbook.operators.running import with_running_aggregates
from seasonbook.operators.uploads import BASKETBALL

# Around the year 33,000: later than any parseable date, but well below the overflow limit.
_MAX_TIMESTAMP_MICROS = 10**18


def _activity_intervals(activities: DataFrame) -> DataFrame:
    """Return positive-duration activities with `begin` and `end` in wall-clock microseconds.

    No activity starts after `_MAX_TIMESTAMP_MICROS`, so `end` is capped there and the excess
    seconds are stored in `beyond`.
    """
    begin = col("begin")
    duration = col("duration")
    micros = least(rint(duration * MICROS_PER_SECOND), lit(2.0 * _MAX_TIMESTAMP_MICROS))
    end = least(
        begin + greatest(micros.cast("long"), lit(1)), lit(_MAX_TIMESTAMP_MICROS)
    )
    excess_seconds = greatest(
        duration - (_MAX_TIMESTAMP_MICROS - begin) / MICROS_PER_SECOND, lit(0.0)
    )
    return (
        activities.filter(duration > 0)
        .withColumn("begin", wall_clock_micros(col("start_time")))
        .withColumns({"end": end, "beyond": excess_seconds})
    )


def _epoch_day(micros_col: str) -> Column:
    return integer_divide(col(micros_col), 24 * MICROS_PER_HOUR)


def overlap_free_hours(activities: DataFrame) -> DataFrame:
    """Compute logged hours and hours covered after merging overlaps, per athlete-year.

    Overlapping or adjacent activities are merged into blocks (gaps and islands). A new block starts
    whenever an activity begins after all earlier ones have ended.
    """
    begin, end = col("begin"), col("end")
    merge_aggs = [F.max(name).alias(name) for name in ("end", "beyond")]
    merge_aggs += [F.sum(name).alias(name) for name in ("size", "duration")]
    raw_intervals = _activity_intervals(activities).withColumn("size", lit(1))
    intervals = raw_intervals.groupBy(*ATHLETE_YEAR_KEY, begin).agg(*merge_aggs)
    with_max_end = with_running_aggregates(
        intervals, ATHLETE_YEAR_KEY, [begin], F.max, {"reach": "end"}
    )
    with_block_start = with_max_end.withColumn(
        "opens", when(begin <= col("reach"), None).otherwise(begin)
    )
    covered_seconds = F.sum((end - begin) / MICROS_PER_SECOND) + F.max("beyond")
    return (
        with_running_aggregates(
            with_block_start, ATHLETE_YEAR_KEY, [begin], F.max, {"last_opened": "opens"}
        )
        .groupBy(*ATHLETE_YEAR_KEY, coalesce("opens", "last_opened").alias("begin"))
        .agg(*merge_aggs)
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            (F.sum("duration") / SECONDS_PER_HOUR).alias("logged_hours"),
            (covered_seconds / SECONDS_PER_HOUR).alias("covered_hours"),
            count("*").alias("blocks"),
            F.max("size").alias("largest_block"),
        )
    )


def recorded_overlaps(sessions: DataFrame, activities: DataFrame) -> DataFrame:
    """Count the recorded activities that overlap each session, excluding adjacent ones.

    The count is the number that began before the session's end, minus those ended by its start.
    """
    elapsed = unix_micros("end_ts") - unix_micros("start_ts")
    begin, end = col("begin"), col("end")
    session_intervals = sessions.withColumn(
        "begin", wall_clock_micros(col("start_local"))
    )
    session_intervals = session_intervals.withColumn("end", begin + elapsed)
    distinct_intervals = (
        _activity_intervals(activities)
        .groupBy(*ATHLETE_KEY, begin, end)
        .agg(
            count("*").alias("any"),
            count_if(col("type_key") == BASKETBALL).alias("same"),
        )
    )
    activity_cases = {
        "began": {"at": begin, "other": end},
        "ended": {"at": end, "other": begin},
    }
    activity_bounds = _filter_to_session_days(
        distinct_intervals, session_intervals
    ).select(*ATHLETE_KEY, "any", "same", explode_cases("edge", activity_cases))
    session_cases = {
        "began": {"at": end, "sign": lit(1)},
        "ended": {"at": begin + 1, "sign": lit(-1)},
    }
    session_bounds = session_intervals.select(
        *EVENT_KEY, "start_local", explode_cases("edge", session_cases)
    )

    timeline = activity_bounds.unionByName(session_bounds, allowMissingColumns=True)
    sessions_first = ["at", asc_nulls_last("event_id"), "other"]
    counts = {"overlapping": "any", "overlapping_basketball": "same"}
    return (
        with_running_aggregates(
            timeline, [*ATHLETE_KEY, "edge"], sessions_first, F.sum, counts
        )
        .filter(col("sign").isNotNull())
        .groupBy(*EVENT_KEY, "start_local")
        .agg(*(sum_or_zero(col("sign") * col(name)).alias(name) for name in counts))
    )


def _filter_to_session_days(intervals: DataFrame, sessions: DataFrame) -> DataFrame:
    """Drop single-day intervals on days without a session, which prunes most of the input.

    Sessions are matched on their first and last day. The few with full days in between are covered
    by one date range per athlete, so the row count does not grow with session length.
    """
    boundary_days = (
        sessions.select(
            *ATHLETE_KEY,
            explode(array(_epoch_day("begin"), _epoch_day("end"))).alias("day")
        )
        .distinct()
        .withColumn("is_planned", lit(True))
    )
    long_sessions = (
        sessions.filter(_epoch_day("end") - _epoch_day("begin") > 1)
        .groupBy(*ATHLETE_KEY)
        .agg(
            F.min(_epoch_day("begin")).alias("first_day"),
            F.max(_epoch_day("end")).alias("last_day"),
        )
    )
    day = col("day")
    is_in_range = day.between(col("first_day"), col("last_day"))
    return (
        intervals.withColumn("day", _epoch_day("begin"))
        .join(prepare_for_skew_join(boundary_days), [*ATHLETE_KEY, "day"], "left")
        .join(broadcast_if_small(long_sessions), ATHLETE_KEY, "left")
        .filter(col("is_planned") | is_in_range | (_epoch_day("end") > day))
    )
