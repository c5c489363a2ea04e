"""Athlete-year summary statistics for the review text, computed in a single aggregation."""

from pyspark.sql import DataFrame

from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.consistency import consistency_columns, year_activity_mask
from seasonbook.operators.daily import with_day_no
from seasonbook.operators.records import highlight_values, season_bests
from seasonbook.operators.totals import core_metric_aggregates


def year_summary(activities: DataFrame) -> DataFrame:
    """Compute totals, consistency metrics and highlight activities per athlete-year."""
    return (
        with_day_no(activities)
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(*core_metric_aggregates(), *season_bests(), year_activity_mask())
        .select("*", *consistency_columns())
        .drop("marks")
    )


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Flatten the output of `year_summary` into numeric columns."""
    highlights = highlight_values()
    return summary.select(
        *ATHLETE_YEAR_KEY,
        "activities",
        "hours",
        "distance_km",
        "elevation_m",
        "calories",
        "rest_days",
        "longest_active_streak",
        highlights["longest"].alias("longest_hours"),
        highlights["farthest"].alias("farthest_km"),
        highlights["most_calories"].alias("most_calories"),
        highlights["fastest"].alias("fastest_kmh"),
    )
