"""Aggregates, rankings and samples across all athletes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seasonbook.functions.measures import SECONDS_PER_HOUR, sum_or_zero
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.comparison import ride_points
from seasonbook.operators.energy import QUARTILES, workout_days
from seasonbook.operators.lookups import broadcast_if_small
from seasonbook.operators.rows import explode_cases
from seasonbook.operators.running import with_running_aggregates
from seasonbook.operators.sports import sport_hours
from seasonbook.operators.totals import CORE_METRICS, annual_totals
from seasonbook.workspace import materialize

LEADERBOARD_SIZE = 10
SCATTER_SIZE = 2000
ALL_SPORTS = "All"

_MONTH_KEYS = ["log_year", "sport", "month_no"]
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_SAMPLE_BUCKET_BITS = 16


def sport_leaderboards(
    activities: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `size` athletes by total duration for each sport and year.

    Spark also applies the limit within each task, so only each partition's top rows are shuffled.
    """
    rank_window = Window.partitionBy("log_year", "sport").orderBy(
        desc("seconds"), *ATHLETE_KEY
    )
    return (
        sport_hours(activities)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .select(
            "log_year",
            "sport",
            "place",
            *ATHLETE_KEY,
            "hours",
            "distance_km",
            "activities",
        )
    )


def athlete_year_percentiles(activities: DataFrame) -> DataFrame:
    """Compute each annual total's exact rank and percentile within its year; ties share a rank."""
    group_keys = ["log_year", "metric"]
    value = col("metric_value")
    cases = {name: {"metric_value": col(name).cast("double")} for name in CORE_METRICS}
    # Materialize the sums: they are a join key below, and recomputing could change the last bit.
    athlete_years = materialize(annual_totals(activities), "totals")
    totals = athlete_years.select(*ATHLETE_YEAR_KEY, explode_cases("metric", cases))
    value_counts = totals.groupBy(*group_keys, value).agg(F.count("*").alias("tied"))
    running_counts = with_running_aggregates(
        value_counts,
        group_keys,
        [value],
        F.sum,
        {"lower": "tied"},
        {"athletes": "tied"},
    )
    lower_count = coalesce("lower", lit(0))
    athlete_count = col("athletes")
    return totals.join(running_counts, [*group_keys, "metric_value"]).select(
        *totals.columns,
        (athlete_count - lower_count - col("tied") + 1).alias("place"),
        zeroifnull(try_divide(lower_count * 100.0, athlete_count - 1)).alias(
            "ahead_of_pct"
        ),
    )


def community_volume_rollup(activities: DataFrame) -> DataFrame:
    """Roll up training volume and exact athlete counts by year, sport and month.

    `grain` identifies the aggregation level. Rolled-up dimensions are 0, or `All` for the sport.
    """
    athlete_months = (
        activities.withColumn("month_no", month("activity_date"))
        .groupBy(*_MONTH_KEYS, *ATHLETE_KEY)
        .agg(
            F.count("*").alias("activities"),
            sum_or_zero("duration").alias("seconds"),
            F.sum("calories").alias("calories"),
        )
    )
    grain = (
        when(grouping("log_year") == 1, "total")
        .when(grouping("sport") == 1, "year")
        .when(grouping("month_no") == 1, "sport")
        .otherwise("month")
    )
    return (
        athlete_months.rollup(*_MONTH_KEYS)
        .agg(
            grain.alias("grain"),
            F.sum("activities").alias("activities"),
            count_distinct(*ATHLETE_KEY).alias("athletes"),
            (F.sum("seconds") / SECONDS_PER_HOUR).alias("hours"),
            F.sum("calories").alias("calories"),
        )
        .fillna({"log_year": 0, "sport": ALL_SPORTS, "month_no": 0})
        .select("grain", *_MONTH_KEYS, "activities", "athletes", "hours", "calories")
    )


def approx_calorie_quartiles(
    activities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate workout-day calorie quartiles per year, with a rank error of 1 / `accuracy`."""
    quartiles = percentile_approx("calories", list(QUARTILES.values()), accuracy)
    return (
        workout_days(activities)
        .groupBy("log_year")
        .agg(
            F.count("*").alias("workout_days"),
            F.min("calories").alias("lowest"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("calories").alias("highest"),
        )
    )


def monthly_athlete_sketches(activities: DataFrame) -> DataFrame:
    """Build an activity count and a mergeable HLL sketch of athletes per year, sport and month."""
    return (
        activities.withColumn("month_no", month("activity_date"))
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.count("*").alias("activities"),
            hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def approx_active_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes from `monthly_athlete_sketches`; month 0 is the whole year."""
    return (
        sketches.withColumn("month_no", explode(array("month_no", lit(0))))
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.sum("activities").alias("activities"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("athletes"),
        )
    )


def ride_scatter_sample(
    activities: DataFrame, size: int = SCATTER_SIZE, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of exactly `size` rides per year, or all if fewer.

    Selects the rides with the lowest hash of `seq`, athlete key and `seed`. A histogram of the
    hashes identifies the candidate buckets, which avoids sorting all of a year's rides.
    """
    sample_hash = xxhash64("seq", *ATHLETE_KEY, lit(seed))
    rides = ride_points(activities)
    hashed_rides = rides.withColumns(
        {
            "ticket": sample_hash,
            "bin": shiftright(sample_hash, 64 - _SAMPLE_BUCKET_BITS),
        }
    )
    year_window = Window.partitionBy("log_year")
    count = col("count")
    candidate_buckets = (
        hashed_rides.groupBy("log_year", "bin")
        .count()
        .withColumn("year_rides", F.sum(count).over(year_window))
        .withColumn("ahead", F.sum(count).over(year_window.orderBy("bin")) - count)
        .filter(col("ahead") < size)
    )
    bucket_window = Window.partitionBy("log_year", "bin").orderBy("ticket", "seq")
    return (
        hashed_rides.join(broadcast_if_small(candidate_buckets), ["log_year", "bin"])
        .withColumn("draw", col("ahead") + row_number().over(bucket_window))
        .filter(col("draw") <= size)
        .select(*rides.columns, "year_rides")
    )
