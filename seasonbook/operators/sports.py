"""Breakdown of training time by sport for each athlete-year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from seasonbook.functions.measures import SECONDS_PER_HOUR, safe_ratio, sum_or_zero
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.activities import OTHER
from seasonbook.operators.totals import activity_count_per_row, core_metric_aggregates

MIN_SHARE = 0.05


def sport_hours(activities: DataFrame) -> DataFrame:
    """Aggregate the core metrics and exact duration in `seconds` per athlete-year and sport."""
    by_sport = activities.groupBy(*ATHLETE_YEAR_KEY, "sport")
    return by_sport.agg(
        sum_or_zero("duration").alias("seconds"),
        *core_metric_aggregates(activity_count_per_row(activities)),
    )


def sport_share(sport_totals: DataFrame) -> DataFrame:
    """Add `time_share`, each sport's fraction of the annual duration, or null if there is none."""
    year_seconds = F.sum("seconds").over(Window.partitionBy(*ATHLETE_YEAR_KEY))
    return sport_totals.withColumn(
        "time_share", safe_ratio(col("seconds"), year_seconds)
    )


def sport_year_metrics(activities: DataFrame) -> DataFrame:
    """Compute volume, mean duration and time share per sport. Null durations count as zero."""
    return sport_share(sport_hours(activities)).select(
        *ATHLETE_YEAR_KEY,
        "sport",
        "activities",
        "hours",
        (col("hours") / col("activities")).alias("mean_hours"),
        "distance_km",
        "elevation_m",
        "calories",
        "time_share",
    )


def sport_distribution(
    activities: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Rank sports by duration per athlete-year, grouping those below `min_share` into `Other`."""
    label = when(col("time_share") >= min_share, col("sport")).otherwise(OTHER)
    sport_totals = (
        sport_share(sport_hours(activities))
        .groupBy(*ATHLETE_YEAR_KEY, label.alias("sport"))
        .agg(F.sum("seconds").alias("seconds"))
    )
    rank_window = Window.partitionBy(*ATHLETE_YEAR_KEY).orderBy(
        desc("seconds"), "sport"
    )
    return sport_share(sport_totals).select(
        *ATHLETE_YEAR_KEY,
        "sport",
        (col("seconds") / SECONDS_PER_HOUR).alias("hours"),
        (col("time_share") * 100).alias("share_pct"),
        row_number().over(rank_window).alias("sport_rank"),
    )
