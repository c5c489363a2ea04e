"""Post-session stress metrics, used as an indicator of session intensity.

`responses` are raw stress documents and may contain duplicates: each distinct athlete, timestamp
and score is one sample. Sessions with the same end time share a window, which is aggregated once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    transform,
    try_divide,
    unix_micros,
    when,
)

from seasonbook.functions.calories import intensity_multiplier
from seasonbook.functions.times import (
    MILLIS_PER_MINUTE,
    RECOVERY_HOURS,
    recovery_window,
)
from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.ranges import range_totals, range_totals_as_known
from seasonbook.operators.rows import explode_cases
from seasonbook.sources.stress import explode_valid_samples

CURVE_STEP_MINUTES = 15
HIGH_STRESS = 70
# Responses are joined to sessions on periods of 2^26 milliseconds (about 19 hours).
PERIOD_BITS = 26
ATHLETE_PERIOD = ["athlete_id", "period"]

_WINDOW_BOUNDS = ["first_ms", "last_ms"]


def with_recovery_window(sessions: DataFrame, hours: int = RECOVERY_HOURS) -> DataFrame:
    """Add the recovery window's inclusive bounds, `first_ms` and `last_ms`."""
    return sessions.withColumns(
        dict(zip(_WINDOW_BOUNDS, recovery_window(col("end_ts"), hours)))
    )


def explode_response_periods(
    responses: DataFrame, bits: int = PERIOD_BITS
) -> DataFrame:
    """Explode each response into one row per `period` of 2^bits ms in which it has a point."""
    periods = transform("stress_values", lambda point: shiftright(get(point, 0), bits))
    return responses.withColumn("period", explode(array_distinct(periods)))


def explode_window_periods(
    sessions: DataFrame, hours: int = RECOVERY_HOURS, bits: int = PERIOD_BITS
) -> DataFrame:
    """Explode each session into one row per `period` that its recovery window overlaps."""
    periods = sequence(*(shiftright(bound, bits) for bound in _WINDOW_BOUNDS))
    return with_recovery_window(sessions, hours).withColumn("period", explode(periods))


def post_session_samples(
    sessions: DataFrame, responses: DataFrame, hours: int = RECOVERY_HOURS
) -> DataFrame:
    """Return the valid points that may fall in a recovery window, without deduplicating them.

    Most points fall outside every window, so responses are joined to the overall window bounds per
    athlete and period before their points are exploded. Only points within those bounds are kept.
    """
    period_bounds = (
        explode_window_periods(sessions, hours)
        .groupBy(*ATHLETE_PERIOD)
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    )
    matched = explode_response_periods(responses).join(
        prepare_for_skew_join(period_bounds), ATHLETE_PERIOD
    )
    epoch_ms = col("epoch_ms")
    return (
        explode_valid_samples(matched)
        .filter(shiftright(epoch_ms, PERIOD_BITS) == col("period"))
        .filter(epoch_ms.between(col("first_ms"), col("last_ms")))
        .drop("period", *_WINDOW_BOUNDS)
    )


def _distinct_samples(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.select(*keys, "epoch_ms", col("score").alias("value")).distinct()


def _mean_stress() -> Column:
    return try_divide("value_sum", "points")


def _multiplier() -> Column:
    return intensity_multiplier(col("points"), _mean_stress())


def post_session_stress(
    sessions: DataFrame,
    responses: DataFrame,
    hours: int = RECOVERY_HOURS,
    same_day: bool = False,
    add_to: DataFrame | None = None,
) -> DataFrame:
    """Add `samples`, `mean_stress` and `multiplier` for the hours after each session's `end_ts`.

    With `same_day`, only responses for the session's `end_date` are used. `sessions` is read three
    times and should be materialized. If given, `add_to` receives the new columns instead; it holds
    the same sessions with columns that are more expensive to compute.
    """
    keys = [*ATHLETE_KEY, "end_date"] if same_day else ATHLETE_KEY
    points = post_session_samples(sessions, responses, hours)
    samples = _distinct_samples(
        points.withColumnRenamed("sample_date", "end_date"), keys
    )
    windows = (
        with_recovery_window(sessions, hours).select(*keys, *_WINDOW_BOUNDS).distinct()
    )
    stress = range_totals(windows, samples, keys).select(
        *keys,
        "first_ms",
        col("points").alias("samples"),
        _mean_stress().alias("mean_stress"),
        _multiplier().alias("multiplier"),
    )
    windowed = with_recovery_window(sessions if add_to is None else add_to, hours)
    return windowed.join(stress, [*keys, "first_ms"], "left").withColumnsRenamed(
        {"first_ms": "window_start_ms", "last_ms": "window_end_ms"}
    )


def recovery_curve(
    sessions: DataFrame, responses: DataFrame, step_minutes: int = CURVE_STEP_MINUTES
) -> DataFrame:
    """Compute mean stress by athlete, session kind and minutes since the session ended."""
    window_minutes = RECOVERY_HOURS * 60
    minutes = col("minutes_after")
    steps = sequence(lit(0), lit(window_minutes - 1), lit(step_minutes))
    step_start = col("first_ms") + minutes * MILLIS_PER_MINUTE
    # The last step also includes the sample at the window's upper bound.
    step_end = when(minutes + step_minutes >= window_minutes, col("last_ms")).otherwise(
        step_start + step_minutes * MILLIS_PER_MINUTE - 1
    )
    ranges = (
        with_recovery_window(sessions)
        .groupBy(*ATHLETE_KEY, "session_kind", *_WINDOW_BOUNDS)
        .agg(count("*").alias("ending"))
        .withColumn("minutes_after", explode(steps))
        .withColumns({"first_ms": step_start, "last_ms": step_end})
    )
    sample_count, score_sum = (
        F.sum(col("ending") * col(name)) for name in ("points", "value_sum")
    )
    return (
        range_totals(
            ranges,
            _distinct_samples(post_session_samples(sessions, responses), ATHLETE_KEY),
            ATHLETE_KEY,
        )
        .filter(col("points") > 0)
        .groupBy(*ATHLETE_KEY, "session_kind", minutes)
        .agg(
            F.sum("ending").alias("sessions"),
            sample_count.alias("samples"),
            (score_sum / sample_count).alias("mean_stress"),
        )
    )


def late_stress_corrections(
    sessions: DataFrame, entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find sessions whose multiplier was changed by data arriving after they were first listed."""
    first_seen = entries.groupBy(*EVENT_KEY).agg(F.min("fetched_at").alias("seen_at"))
    windowed = with_recovery_window(sessions).join(first_seen, EVENT_KEY)
    join_keys = [*ATHLETE_KEY, "first_ms", "seen_at"]
    snapshots = {
        "then": {"known_at": unix_micros("seen_at")},
        "now": {"known_at": lit(2**63 - 1)},
    }
    ranges = (
        windowed.select(*join_keys, "last_ms")
        .distinct()
        .select("*", explode_cases("moment", snapshots))
    )
    points = post_session_samples(sessions, responses)
    samples = points.groupBy(*ATHLETE_KEY, "epoch_ms", col("score").alias("value")).agg(
        unix_micros(F.min("fetched_at")).alias("known_at")
    )
    metrics = {
        f"{name}_{snapshot}": F.max(when(col("moment") == snapshot, metric))
        for snapshot in snapshots
        for name, metric in (("samples", col("points")), ("multiplier", _multiplier()))
    }
    corrected = (
        range_totals_as_known(ranges, samples, ATHLETE_KEY)
        .groupBy(*join_keys, "last_ms")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter(col("multiplier_then") != col("multiplier_now"))
    )
    return windowed.join(corrected, join_keys).select(*EVENT_KEY, "seen_at", *metrics)


def stress_by_day_type(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Aggregate stress per athlete and day type: `active`, `day_after` an active day, or `rest`."""
    day_keys = [*ATHLETE_KEY, "sample_date"]
    daily_stress = (
        _distinct_samples(explode_valid_samples(responses), day_keys)
        .groupBy(*day_keys)
        .agg(
            count("*").alias("samples"),
            F.sum("value").alias("scores"),
            count_if(col("value") > HIGH_STRESS).alias("high"),
        )
    )
    recently_active = (
        activities.withColumn("days_ago", explode(lit([0, 1])))
        .groupBy(
            *ATHLETE_KEY, date_add("activity_date", "days_ago").alias("sample_date")
        )
        .agg(F.min("days_ago").alias("days_ago"))
    )
    days_ago = col("days_ago")
    day_type = (
        when(days_ago == 0, "active").when(days_ago == 1, "day_after").otherwise("rest")
    )
    return (
        daily_stress.join(recently_active, day_keys, "left")
        .groupBy(*ATHLETE_KEY, day_type.alias("day_type"))
        .agg(
            count("*").alias("measured_days"),
            F.sum("samples").alias("samples"),
            (F.sum("scores") / F.sum("samples")).alias("mean_stress"),
            (F.sum("high") / F.sum("samples")).alias("high_share"),
        )
    )
