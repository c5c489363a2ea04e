"""Energy expenditure trends, distributions and their relation to body weight."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    floor,
    get,
    greatest,
    inline_outer,
    last_day,
    least,
    lit,
    make_date,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from seasonbook.functions.calories import RESTING_KCAL, total_calories
from seasonbook.functions.measures import SECONDS_PER_HOUR, interpolate
from seasonbook.functions.times import year_start
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.daily import daily_series, explode_daily_series
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.quantiles import exact_quantiles
from seasonbook.operators.rows import complete_grid, int_sequence
from seasonbook.workspace import materialize

TREND_DAYS = 14
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def calorie_trend(
    activities: DataFrame, days: int = TREND_DAYS, resting: int = RESTING_KCAL
) -> DataFrame:
    """Compute daily calorie expenditure and its trailing mean, as `trend_<days>d`.

    The window resets on 1 January, so the first days of a year average fewer values.
    """
    return explode_daily_series(
        daily_series(activities, F.sum("calories")), "active_calories"
    ).select(
        *ATHLETE_YEAR_KEY,
        "calendar_date",
        "active_calories",
        total_calories(col("active_calories"), resting).alias("total_calories"),
        _trailing_mean(col("day_index"), days, resting).alias(f"trend_{days}d"),
    )


def weekly_calories(activities: DataFrame) -> DataFrame:
    """Summarize `calorie_trend` in 7-day buckets from 1 January, without exploding to days."""

    def summarize_week(start_index: Column) -> Column:
        days = F.slice("series", start_index + 1, lit(7))
        end_index = least(start_index + 7, size("series")) - 1
        return struct(
            date_add(year_start(col("log_year")), end_index).alias("last_date"),
            aggregate(days, lit(0.0), operator.add).alias("active"),
            aggregate(days, lit(0.0), lambda acc, x: acc + total_calories(x)).alias(
                "total"
            ),
            _trailing_mean(end_index, TREND_DAYS, RESTING_KCAL).alias("trend"),
        )

    weeks = transform(sequence(lit(0), lit(364), lit(7)), summarize_week)
    return daily_series(activities, F.sum("calories")).select(
        *ATHLETE_YEAR_KEY, inline_outer(weeks)
    )


def _trailing_mean(day_index: Column, days: int, resting: int) -> Column:
    trailing_sum = sum(
        zeroifnull(get("series", day_index - lag)) for lag in range(days)
    )
    return total_calories(trailing_sum / least(day_index + 1, lit(days)), resting)


def daily_calories(activities: DataFrame) -> DataFrame:
    """Sum calories per athlete-year and start date, including dates outside `log_year`."""
    days = activities.groupBy(*ATHLETE_YEAR_KEY, "activity_date")
    return days.agg(F.sum("calories").alias("calories"))


def workout_days(activities: DataFrame) -> DataFrame:
    """Return the `daily_calories` rows with positive calories."""
    return daily_calories(activities).filter(col("calories") > 0)


def daily_calorie_distribution(activities: DataFrame) -> DataFrame:
    """Compute box-plot statistics of workout-day calories per athlete-year.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges of the box, but
    never end inside it. The list collected per athlete-year holds only one value per date.
    """
    values = col("values")
    q1 = col("q1")
    q3 = col("q3")
    low = col("whisker_low")
    high = col("whisker_high")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER

    def quantile(p: float) -> Column:
        position = (size(values) - 1) * p
        lower, upper = (
            get(values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return interpolate(lower, upper, position)

    inliers = F.filter(
        values, lambda value: value.between(q1 - fence_offset, q3 + fence_offset)
    )
    return (
        workout_days(activities)
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(sort_array(collect_list("calories")).alias("values"))
        .withColumn("workout_days", size(values))
        .withColumns({name: quantile(p) for name, p in QUARTILES.items()})
        .withColumn("whisker_low", least(array_min(inliers), q1))
        .withColumn("whisker_high", greatest(array_max(inliers), q3))
        .withColumn(
            "outliers", F.filter(values, lambda value: ~value.between(low, high))
        )
        .drop("values")
    )


def monthly_energy_and_weight(
    activities: DataFrame, weights: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute monthly body weight and calorie expenditure, using each athlete's resting rate."""
    date = col("activity_date")
    year = col("log_year")
    month = col("month_no")
    activity_calories = activities.select(
        *ATHLETE_YEAR_KEY,
        when(F.year(date) == year, F.month(date)).alias("month_no"),
        "calories",
    )
    valid_weights = weights.filter(col("weight_kg") > 0).select(
        *ATHLETE_KEY,
        F.year("weigh_date").alias("log_year"),
        F.month("weigh_date").alias("month_no"),
        "weigh_date",
        "weight_kg",
    )
    athlete_year_window = Window.partitionBy(*ATHLETE_YEAR_KEY)
    months = (
        activity_calories.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy(*ATHLETE_YEAR_KEY, "month_no")
        .agg(
            F.sum("calories").alias("active_calories"),
            avg("weight_kg").alias("mean_kg"),
            max_by("weight_kg", "weigh_date").alias("last_kg"),
        )
        .join(settings.select(*ATHLETE_KEY, "resting_kcal"), ATHLETE_KEY, "left")
        .withColumn(
            "has_activities", count("active_calories").over(athlete_year_window) > 0
        )
        .filter("has_activities")
    )
    fill_values = {"active_calories": 0.0, "mean_kg": None, "last_kg": None}
    grid = complete_grid(
        months,
        [*ATHLETE_YEAR_KEY, "resting_kcal"],
        "month_no",
        int_sequence(1, 12),
        fill_values,
    )
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    resting = days_in_month * coalesce("resting_kcal", lit(RESTING_KCAL)).cast("double")
    return grid.select(
        *ATHLETE_YEAR_KEY,
        "month_no",
        "active_calories",
        total_calories(col("active_calories"), resting).alias("total_calories"),
        "mean_kg",
        "last_kg",
        (
            col("last_kg") - F.lag("last_kg").over(athlete_year_window.orderBy(month))
        ).alias("change_kg"),
    )


def calibrate_sport_met(activities: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute measured MET quartiles per sport, from activities with a same-day weight."""
    duration = col("duration")
    calories = col("calories")
    kg = col("weight_kg")
    valid_weights = weights.filter(kg > 0).select(
        *ATHLETE_KEY, col("weigh_date").alias("activity_date"), kg
    )
    met = calories / (duration / SECONDS_PER_HOUR * kg)
    met_values = materialize(
        activities.filter((duration > 0) & (calories > 0))
        .groupBy(*ATHLETE_KEY, "activity_date", "sport", duration, calories)
        .agg(count("*").alias("copies"))
        .join(prepare_for_skew_join(valid_weights), [*ATHLETE_KEY, "activity_date"])
        .select("sport", *ATHLETE_KEY, "copies", met.alias("met")),
        "met",
    )
    counts = met_values.groupBy("sport").agg(
        F.sum("copies").alias("activities"),
        count_distinct("athlete_id").alias("athletes"),
    )
    probabilities = {"met_q1": 0.25, "met_median": 0.5, "met_q3": 0.75}
    met_quartiles = exact_quantiles(
        met_values, ["sport"], "met", probabilities, col("copies")
    )
    return counts.join(met_quartiles, "sport")
