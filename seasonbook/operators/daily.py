"""Daily time series per athlete-year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    date_add,
    dayofyear,
    flatten,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from seasonbook.functions.times import days_in_year, year_start
from seasonbook.keys import ATHLETE_YEAR_KEY


def with_day_no(activities: DataFrame) -> DataFrame:
    """Add `day_no`, the start date's 1-based day of year; null if it is outside `log_year`."""
    date = col("activity_date")
    is_in_year = year(date) == col("log_year")
    return activities.withColumn("day_no", when(is_in_year, dayofyear(date)))


def daily_series(activities: DataFrame, aggregate: Column) -> DataFrame:
    """Return one row per athlete-year with `series`, an array of one aggregate value per date.

    Dates without activities are zero-filled, and activities starting outside their `log_year` are
    ignored. Only active days are shuffled, and one row per year avoids sorts downstream.
    """
    day_no, days = col("day_no"), col("days")
    active_day = when(day_no.isNotNull(), struct(day_no, "value"))

    def zero_fill_gap(next_day_no: Column, index: Column) -> Column:
        previous_day_no = zeroifnull(get(days, index - 1)["day_no"])
        return array_repeat(lit(0), next_day_no - previous_day_no - 1)

    def prepend_zeros(day: Column, index: Column) -> Column:
        return concat(zero_fill_gap(day["day_no"], index), array(day["value"]))

    trailing_zeros = zero_fill_gap(days_in_year(col("log_year")) + 1, size(days))
    series = concat(flatten(transform(days, prepend_zeros)), trailing_zeros)
    return (
        with_day_no(activities)
        .groupBy(*ATHLETE_YEAR_KEY, day_no)
        .agg(aggregate.alias("value"))
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(sort_array(collect_list(active_day)).alias("days"))
        .select(*ATHLETE_YEAR_KEY, series.alias("series"))
    )


def explode_daily_series(years: DataFrame, value_col: str) -> DataFrame:
    """Explode `series` into rows of `day_index` (0-based), `calendar_date` and the day's value."""
    days = years.select("*", posexplode_outer("series").alias("day_index", value_col))
    return days.withColumn(
        "calendar_date", date_add(year_start(col("log_year")), "day_index")
    )
