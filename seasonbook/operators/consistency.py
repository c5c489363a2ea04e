"""Active days, rest days and streaks. A day is active if an activity starts on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    get,
    lag,
    row_number,
)

from seasonbook.functions import day_marks
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.daily import daily_series, explode_daily_series, with_day_no

CONSISTENCY_METRICS = ("rest_days", "longest_active_streak", "longest_off_streak")


def year_activity_mask() -> Column:
    """Aggregate an athlete-year of `with_day_no` rows into active/rest day flags, as `marks`."""
    return day_marks.collect_day_flags(col("day_no"), col("log_year")).alias("marks")


def consistency_columns() -> list[Column]:
    """Return the day count and longest streak columns derived from `marks`."""
    day_flags = col("marks")
    return [
        day_marks.active_days(day_flags).alias("active_days"),
        day_marks.rest_days(day_flags).alias("rest_days"),
        day_marks.longest_active_streak(day_flags).alias("longest_active_streak"),
        day_marks.longest_off_streak(day_flags).alias("longest_off_streak"),
    ]


def training_consistency(activities: DataFrame) -> DataFrame:
    """Compute day counts and streaks per full calendar year; future days count as rest days."""
    athlete_years = (
        with_day_no(activities).groupBy(*ATHLETE_YEAR_KEY).agg(year_activity_mask())
    )
    return athlete_years.select(*ATHLETE_YEAR_KEY, *consistency_columns())


def active_day_calendar(activities: DataFrame) -> DataFrame:
    """Return every date of each athlete-year, with its position in its active or rest streak."""
    athlete_years = daily_series(activities, count("*"))
    run_positions = day_marks.run_positions(
        day_marks.day_flags_from_counts(col("series"))
    )
    run_position = get("places", "day_index")
    return explode_daily_series(
        athlete_years.withColumn("places", run_positions), "activities"
    ).select(
        *ATHLETE_YEAR_KEY,
        "calendar_date",
        "activities",
        (col("activities") > 0).alias("is_active"),
        run_position["run_day"].alias("run_day"),
        run_position["run_length"].alias("run_length"),
    )


def active_dates(activities: DataFrame) -> DataFrame:
    """Count activities per athlete and start date, across all years."""
    return activities.groupBy(*ATHLETE_KEY, "activity_date").agg(
        count("*").alias("activities")
    )


def all_time_streaks(activities: DataFrame) -> DataFrame:
    """Return each athlete's streaks of consecutive active days, which may span year boundaries."""
    athlete_window = Window.partitionBy(*ATHLETE_KEY)
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = date_sub(
        "activity_date", row_number().over(athlete_window.orderBy("activity_date"))
    )
    previous_end = lag("last_date").over(athlete_window.orderBy("first_date"))
    rank_window = athlete_window.orderBy(desc("streak_days"), "first_date")
    return (
        active_dates(activities)
        .withColumn("run", streak_id)
        .groupBy(*ATHLETE_KEY, "run")
        .agg(
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("activities").alias("activities"),
        )
        .drop("run")
        .withColumn("rest_days_before", datediff("first_date", previous_end) - 1)
        .withColumn("streak_rank", row_number().over(rank_window))
    )
