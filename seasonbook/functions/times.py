"""Parsing and arithmetic for wall-clock times and instants.

Activities use wall-clock times (`timestamp_ntz`), while calendar events use instants. Spark's
casts between the two, and `date_format` or `date_trunc` on a wall-clock time, use the session time
zone and shift times in the daylight saving time (DST) gap. Nothing here depends on that zone.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    call_function,
    convert_timezone,
    dayofyear,
    expr,
    hour,
    lit,
    make_date,
    month,
    monthname,
    shiftright,
    split,
    unix_micros,
    unix_millis,
    weekday,
    when,
)

DEFAULT_TIME_ZONE = "Europe/Berlin"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 60 * MILLIS_PER_MINUTE
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
RECOVERY_HOURS = 2
# Stored tables are organized into time buckets of 2^32 milliseconds (about 50 days).
TIME_BUCKET_BITS = 32

# Spark's casts alone would also accept padding, bare dates and one-digit fields.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_LOCAL_TIME = rf"\A{_DATE}[ T]{_CLOCK}\z"
_INSTANT = rf"\A{_DATE}T{_CLOCK}(?:Z|[+-]\d\d:\d\d)\z"

_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# IANA names that Spark resolves although the JVM does not list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def parse_local_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]` (space or `T`) as a wall-clock time, or return null."""
    return when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.ffffff]` plus `Z` or `[+-]HH:mm` as an instant, else null."""
    return when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def to_local_time(
    instant: Column, time_zone: str | Column = DEFAULT_TIME_ZONE
) -> Column:
    """Convert an instant to the wall-clock time in `time_zone`."""
    since_epoch = unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
    utc_time = expr(_WALL_CLOCK_EPOCH) + since_epoch
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def wall_clock_micros(time: Column) -> Column:
    """Convert a wall-clock time to microseconds since 1970, ignoring DST."""
    seconds = (time - expr(_WALL_CLOCK_EPOCH)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def is_time_zone(spark: SparkSession, name: Column) -> Column:
    """Check whether `name` exactly matches an IANA time zone that this Spark runtime supports."""
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones = [zone for zone in jvm_zones if not zone.startswith("SystemV/")] + list(
        _UNLISTED_ZONES
    )
    return array_contains(split(lit(",".join(sorted(zones))), ","), name)


def calendar_parts(time: Column) -> dict[str, Column]:
    """Extract the calendar fields of a wall-clock time. Weekdays start at 0 for Monday."""
    date = time.cast("date")
    return {
        "month_no": month(date),
        "month_name": monthname(date),
        "day_of_year": dayofyear(date),
        "weekday_no": weekday(date),
        "hour_of_day": hour(time),
    }


def year_start(year: Column) -> Column:
    return make_date(year, lit(1), lit(1))


def days_in_year(year: Column) -> Column:
    return dayofyear(make_date(year, lit(12), lit(31)))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. The result is exact for any long."""
    return call_function("div", dividend, lit(divisor))


def session_duration(start: Column, end: Column) -> Column:
    """Return the elapsed time between two instants in whole seconds."""
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def time_bucket(instant: Column) -> Column:
    return shiftright(unix_millis(instant), TIME_BUCKET_BITS)


def recovery_window(end: Column, hours: int = RECOVERY_HOURS) -> tuple[Column, Column]:
    """Return the inclusive epoch-millisecond range in which stress is attributed to a session."""
    window_start = unix_millis(end)
    return window_start, window_start + hours * MILLIS_PER_HOUR
