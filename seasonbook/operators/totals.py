"""Training volume aggregations by year, sport and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month

from seasonbook.functions.formatting import month_name
from seasonbook.functions.measures import METRES_PER_KM, SECONDS_PER_HOUR, sum_or_zero
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.rows import complete_grid, int_sequence

CORE_METRICS = ("hours", "activities", "distance_km", "elevation_m", "calories")
ADDITIVE_MEASURES = ("duration", "distance", "elevation_gain", "calories")


def day_totals(activities: DataFrame) -> DataFrame:
    """Sum `ADDITIVE_MEASURES` and count activities (`starts`) per athlete-year, date and sport.

    Column names are preserved, so the result can replace the activities in any sum or count. The
    row count is bounded by the number of days per sport, even for very active accounts.
    """
    sums = (F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES)
    by_day = activities.groupBy(*ATHLETE_YEAR_KEY, "activity_date", "sport")
    return by_day.agg(
        sum_or_zero(activity_count_per_row(activities)).alias("starts"), *sums
    )


def activity_count_per_row(activities: DataFrame) -> Column:
    """Return each row's activity count: `starts` for `day_totals` output, otherwise 1."""
    return col("starts") if "starts" in activities.columns else lit(1)


def total_hours() -> Column:
    """Return an aggregate expression for the total duration in hours."""
    return sum_or_zero("duration") / SECONDS_PER_HOUR


def core_metric_aggregates(activity_count: Column | None = None) -> list[Column]:
    """Return the five core metric aggregates. Pass `activity_count` for pre-aggregated rows."""
    return [
        (count("*") if activity_count is None else sum_or_zero(activity_count)).alias(
            "activities"
        ),
        total_hours().alias("hours"),
        (F.sum("distance") / METRES_PER_KM).alias("distance_km"),
        F.sum("elevation_gain").alias("elevation_m"),
        F.sum("calories").alias("calories"),
    ]


def annual_totals(activities: DataFrame) -> DataFrame:
    """Aggregate the core metrics per athlete-year, using `log_year` rather than the start date."""
    return activities.groupBy(*ATHLETE_YEAR_KEY).agg(
        *core_metric_aggregates(activity_count_per_row(activities))
    )


def monthly_sport_hours(activities: DataFrame) -> DataFrame:
    """Compute monthly hours for each sport in an athlete-year, filling missing months with zero."""
    keys = [*ATHLETE_YEAR_KEY, "sport"]
    month_no = month("activity_date").alias("month_no")
    monthly_hours = activities.groupBy(*keys, month_no).agg(
        total_hours().alias("hours")
    )
    return complete_grid(
        monthly_hours, keys, "month_no", int_sequence(1, 12), {"hours": 0.0}
    ).select(
        *keys, "month_no", month_name(col("month_no")).alias("month_name"), "hours"
    )
