"""Forecast annual hours at mid-year, using least squares over all athletes' earlier years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, greatest, lit, when, year

from seasonbook.functions.measures import SECONDS_PER_HOUR, sum_or_zero
from seasonbook.keys import ATHLETE_YEAR_KEY

# Q1 and Q2 hours are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def forecast_annual_hours(activities: DataFrame, cutoff_year: int) -> DataFrame:
    """Return forecast and actual hours for each athlete-year from `cutoff_year` onwards.

    Second-half hours are modelled as a linear function of Q1 and Q2 hours. Only athlete-years with
    an activity before July are included. The forecast is null if the earlier years do not
    determine a unique fit.
    """
    quarter = F.quarter("activity_date")
    periods = {
        "q1_hours": quarter == 1,
        "q2_hours": quarter == 2,
        "h2_hours": quarter > 2,
    }
    period_hours = (
        (sum_or_zero(when(in_period, col("duration"))) / SECONDS_PER_HOUR).alias(name)
        for name, in_period in periods.items()
    )
    athlete_years = (
        activities.filter(year("activity_date") == col("log_year"))
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(*period_hours, F.min(quarter).alias("first_quarter"))
        .filter(col("first_quarter") <= 2)
    )
    is_training = col("log_year") < cutoff_year
    first_half = col("q1_hours") + col("q2_hours")
    return athlete_years.filter(~is_training).select(
        *ATHLETE_YEAR_KEY,
        "q1_hours",
        "q2_hours",
        (first_half + _fit_second_half(athlete_years.filter(is_training))).alias(
            "forecast_hours"
        ),
        (first_half + col("h2_hours")).alias("actual_hours"),
    )


def _fit_second_half(years: DataFrame) -> Column:
    """Predict second-half hours by solving the normal equations from means and covariances."""
    x, y, z = "q1_hours", "q2_hours", "h2_hours"
    pairs = [(x, x), (x, y), (y, y), (x, z), (y, z)]
    moments = years.agg(*map(avg, (x, y, z)), *(covar_pop(*pair) for pair in pairs))
    mean_x, mean_y, mean_z, xx, xy, yy, xz, yz = moments.first()
    if (
        mean_x is None
        or not (determinant := xx * yy - xy * xy) > _COLLINEARITY_TOLERANCE * xx * yy
    ):
        return lit(None).cast("double")
    coef_x = (xz * yy - yz * xy) / determinant
    coef_y = (yz * xx - xz * xy) / determinant
    prediction = mean_z + coef_x * (col(x) - mean_x) + coef_y * (col(y) - mean_y)
    return greatest(prediction, lit(0.0))
