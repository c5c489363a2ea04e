"""Join body weights to sessions. `weights` has one row per athlete and `weigh_date`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from seasonbook.functions.calories import FALLBACK_KG
from seasonbook.functions.measures import nan_to_null
from seasonbook.functions.times import is_time_zone, to_local_time
from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators.lookups import salted_join, prepare_for_skew_join
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules

LOCAL_DATE_KEYS = ["athlete_id", "local_date"]


def with_local_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("local_date", col("start_local").cast("date"))


def _key_by_local_date(weights: DataFrame) -> DataFrame:
    return weights.select(
        *ATHLETE_KEY, col("weigh_date").alias("local_date"), "weight_kg"
    )


def attach_weight(
    sessions: DataFrame, weights: DataFrame, fallback_kg: float = FALLBACK_KG
) -> DataFrame:
    """Join `weight_kg` on local start date. If missing, use `fallback_kg` and set `used_fallback`."""
    return (
        with_local_date(sessions)
        .join(
            prepare_for_skew_join(_key_by_local_date(weights)), LOCAL_DATE_KEYS, "left"
        )
        .withColumn("used_fallback", col("weight_kg").isNull())
        .fillna({"weight_kg": fallback_kg})
    )


def attach_last_weight(
    sessions: DataFrame, weights: DataFrame, fallback_kg: float = FALLBACK_KG
) -> DataFrame:
    """Add the latest `weight_kg` as of each session's date, with its `weigh_date` and `age_days`.

    Readings are forward-filled over each athlete's distinct session dates, not over every session.
    """
    dated_sessions = with_local_date(sessions)
    session_dates = dated_sessions.select(*LOCAL_DATE_KEYS).distinct()
    weight = col("weight_kg")
    reading = when(
        weight.isNotNull(), struct(col("local_date").alias("weigh_date"), weight)
    )
    as_of_window = Window.partitionBy(*ATHLETE_KEY).orderBy("local_date")
    latest_weights = (
        _key_by_local_date(weights)
        .unionByName(session_dates, allowMissingColumns=True)
        .withColumn("last", F.max(reading).over(as_of_window))
        .filter(weight.isNull())
        .select(*LOCAL_DATE_KEYS, "last.*")
    )
    return (
        dated_sessions.join(latest_weights, LOCAL_DATE_KEYS, "left")
        .withColumn("age_days", datediff("local_date", "weigh_date"))
        .fillna({"weight_kg": fallback_kg})
    )


def apply_athlete_settings(
    sessions: DataFrame,
    weights: DataFrame,
    settings: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Set `time_zone`, `start_local` and `weight_kg` using per-athlete settings.

    A missing or invalid time zone falls back to `rules.time_zone`. `weight_source` is `measured`
    for a same-day reading, `personal` for the athlete's fallback weight, and `default` otherwise.
    """
    time_zone = col("time_zone")
    athlete_settings = settings.select(
        *ATHLETE_KEY,
        when(is_time_zone(settings.sparkSession, time_zone), time_zone).alias(
            "time_zone"
        ),
        nan_to_null("fallback_kg").alias("personal_kg"),
    )
    localized = (
        salted_join(sessions, athlete_settings, ATHLETE_KEY, ["event_id"], "left")
        .fillna({"time_zone": rules.time_zone})
        .withColumn("start_local", to_local_time(col("start_ts"), time_zone))
    )
    is_measured = ~col("used_fallback")
    is_personal = ~is_measured & col("personal_kg").isNotNull()
    source = (
        when(is_measured, "measured").when(is_personal, "personal").otherwise("default")
    )
    weight = when(is_personal, col("personal_kg")).otherwise(col("weight_kg"))
    return (
        attach_weight(localized, weights, rules.fallback_kg)
        .withColumns({"weight_kg": weight, "weight_source": source})
        .drop("personal_kg")
    )
