"""Season bests and personal records. Ties are always broken by the lowest `seq`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from seasonbook.functions.measures import (
    KMH_PER_METRE_PER_SECOND,
    METRES_PER_KM,
    SECONDS_PER_HOUR,
)
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import CYCLING
from seasonbook.operators.rows import explode_cases
from seasonbook.operators.running import with_running_aggregates

LONG_RIDE_KM = 50
RECORD_METRICS = ("duration", "distance", "calories")


def best_activity(value: Column, *detail_cols: str) -> Column:
    """Aggregate to the `value`, `seq` and details of the row with the highest non-null value."""
    sort_key = when(value.isNotNull(), struct(value, bitwise_not("seq")))
    return max_by(struct(value.alias("value"), "seq", *detail_cols), sort_key)


def is_long_ride(min_km: float = LONG_RIDE_KM) -> Column:
    return (col("sport") == CYCLING) & (col("distance") / METRES_PER_KM >= min_km)


def season_bests(min_km: float = LONG_RIDE_KM) -> list[Column]:
    """Return aggregates for the four highlight activities, each null if no activity qualifies."""
    distance = col("distance")
    ride_speed = when(is_long_ride(min_km), col("average_speed"))
    return [
        best_activity(col("duration"), "activity_date", "sport").alias("longest"),
        best_activity(when(distance > 0, distance), "activity_date", "sport").alias(
            "farthest"
        ),
        best_activity(col("calories"), "activity_date", "sport").alias("most_calories"),
        best_activity(ride_speed, "activity_date", "distance").alias("fastest"),
    ]


def highlight_values() -> dict[str, Column]:
    """Return the values of `season_bests` in hours, km, kcal and km/h."""
    return {
        "longest": col("longest.value") / SECONDS_PER_HOUR,
        "farthest": col("farthest.value") / METRES_PER_KM,
        "most_calories": col("most_calories.value"),
        "fastest": col("fastest.value") * KMH_PER_METRE_PER_SECOND,
    }


def season_highlights(activities: DataFrame) -> DataFrame:
    """Return the longest, farthest and highest-calorie activity of each athlete-year."""
    values = highlight_values()
    highlights = {
        name: {"best": col(name), "record_value": values[name]}
        for name in ("longest", "farthest", "most_calories")
    }
    detail_cols = ["best.seq", "best.activity_date", "best.sport"]
    return (
        activities.groupBy(*ATHLETE_YEAR_KEY)
        .agg(*season_bests())
        .select(*ATHLETE_YEAR_KEY, explode_cases("highlight", highlights))
        .filter(col("best").isNotNull())
        .select(*ATHLETE_YEAR_KEY, "highlight", *detail_cols, "record_value")
    )


def qualifying_rides(activities: DataFrame, min_km: float = LONG_RIDE_KM) -> DataFrame:
    """Filter to rides of at least `min_km`. Commutes and virtual rides count as separate sports."""
    return activities.filter(is_long_ride(min_km))


def fastest_ride(activities: DataFrame, min_km: float = LONG_RIDE_KM) -> DataFrame:
    """Return each athlete-year's qualifying ride with the highest recorded average speed."""
    fastest = best_activity(col("average_speed"), "activity_date", "distance")
    return (
        qualifying_rides(activities, min_km)
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(fastest.alias("fastest"), count("*").alias("qualifying_rides"))
        .select(
            *ATHLETE_YEAR_KEY,
            "fastest.seq",
            "fastest.activity_date",
            (col("fastest.distance") / METRES_PER_KM).alias("distance_km"),
            highlight_values()["fastest"].alias("speed_kmh"),
            "qualifying_rides",
        )
    )


def personal_record_history(activities: DataFrame) -> DataFrame:
    """Return activities that set a personal best for duration, distance or calories in a sport."""
    keys = [*ATHLETE_KEY, "sport"]
    positive_metrics = (
        when(col(name) > 0, col(name)).alias(name) for name in RECORD_METRICS
    )
    workouts = activities.select("seq", *keys, "start_time", *positive_metrics)
    previous_bests = {f"best_{name}": name for name in RECORD_METRICS}
    metrics = {
        name: {"record_value": col(name), "previous_value": col(best_col)}
        for best_col, name in previous_bests.items()
    }
    return (
        with_running_aggregates(
            workouts, keys, ["start_time", "seq"], F.max, previous_bests
        )
        .select("seq", *keys, "start_time", explode_cases("metric", metrics))
        .filter(col("record_value") > coalesce("previous_value", lit(0)))
        .select("seq", "metric", *keys, "start_time", "record_value", "previous_value")
    )
