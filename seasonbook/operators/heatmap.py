"""Training time by weekday and hour of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    when,
)

from seasonbook.functions.formatting import weekday_name
from seasonbook.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    wall_clock_micros,
    integer_divide,
)
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.rows import complete_grid, int_sequence

HOURS_PER_WEEK = 7 * 24

_SECONDS_PER_WEEK = HOURS_PER_WEEK * 3600
_MICROS_PER_WEEK = HOURS_PER_WEEK * MICROS_PER_HOUR
# 1 January 1970 was a Thursday.
_EPOCH_WEEK_OFFSET_MICROS = 3 * 24 * MICROS_PER_HOUR


def split_by_hour(activities: DataFrame) -> DataFrame:
    """Split activities at hour boundaries into `hour_of_week` (0 is Monday 00:00) and `micros`.

    Activities without a positive duration are dropped. Full weeks cover all hours equally and
    are added by multiplication, so even a watch left running for years yields at most 169 rows.
    """
    duration = col("duration")
    begin = col("begin")
    end = col("end")
    weeks, hour = col("weeks"), col("hour")
    remainder = duration % _SECONDS_PER_WEEK
    epoch_micros = wall_clock_micros(col("start_time"))

    first_hour = integer_divide(begin, MICROS_PER_HOUR)
    wraparound_hour = first_hour + HOURS_PER_WEEK
    last_hour = when(weeks > 0, wraparound_hour).otherwise(
        integer_divide(greatest(begin, end - 1), MICROS_PER_HOUR)
    )
    overlap = least(end, (hour + 1) * MICROS_PER_HOUR) - greatest(
        begin, hour * MICROS_PER_HOUR
    )
    full_week_micros = when(hour < wraparound_hour, weeks * MICROS_PER_HOUR).otherwise(
        0
    )
    return (
        activities.filter(duration > 0)
        .withColumn("weeks", (duration - remainder) / _SECONDS_PER_WEEK)
        .withColumn(
            "begin", pmod(epoch_micros + _EPOCH_WEEK_OFFSET_MICROS, _MICROS_PER_WEEK)
        )
        .withColumn("end", begin + rint(remainder * MICROS_PER_SECOND).try_cast("long"))
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .select(
            *activities.columns,
            (hour % HOURS_PER_WEEK).cast("int").alias("hour_of_week"),
            (greatest(overlap, lit(0)) + full_week_micros).alias("micros"),
        )
    )


def time_of_week_heatmap(activities: DataFrame) -> DataFrame:
    """Sum exact hours per weekday and wall-clock hour. Overlapping activities each count fully."""
    hour_of_week = col("hour_of_week")
    hourly_totals = (
        split_by_hour(activities)
        .groupBy(*ATHLETE_YEAR_KEY, hour_of_week)
        .agg((F.sum("micros") / MICROS_PER_HOUR).alias("hours"))
    )
    all_hours = int_sequence(0, HOURS_PER_WEEK - 1)
    weekday_no = (hour_of_week / 24).cast("int")
    return complete_grid(
        hourly_totals, ATHLETE_YEAR_KEY, "hour_of_week", all_hours, {"hours": 0.0}
    ).select(
        *ATHLETE_YEAR_KEY,
        weekday_no.alias("weekday_no"),
        (hour_of_week % 24).alias("hour_of_day"),
        weekday_name(weekday_no).alias("weekday_name"),
        "hours",
    )
