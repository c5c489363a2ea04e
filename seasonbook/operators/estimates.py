"""Calorie estimates for sessions not recorded by a watch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, floor, lit, when

from seasonbook.functions.calories import (
    MIN_STRESS_SAMPLES,
    NEUTRAL_MULTIPLIER,
    base_calories,
    final_calories,
)
from seasonbook.functions.formatting import PREVIEW_TIME, format_time
from seasonbook.functions.times import integer_divide
from seasonbook.functions.titles import GAME
from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.recovery import post_session_stress
from seasonbook.operators.session_weights import apply_athlete_settings, attach_weight
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules
from seasonbook.sources.weights import get_daily_weights

EXPLANATION_SCHEMA = """
    athlete_id BIGINT, event_id STRING, summary STRING, session_kind STRING,
    start_local TIMESTAMP_NTZ, duration_s BIGINT, weight_kg DOUBLE, weight_basis STRING,
    base_calories DOUBLE, samples BIGINT, mean_stress BIGINT, stress_basis STRING,
    multiplier DOUBLE, calories BIGINT"""


def _base_calories(weight_kg: Column) -> Column:
    return base_calories(col("session_kind") == GAME, col("duration_s") / 60, weight_kg)


def estimate_sessions(
    sessions: DataFrame,
    weights: DataFrame,
    stress_responses: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Estimate each session's calories from its duration, same-day weight and post-session stress.

    Per-athlete time zones and fallback weights in `settings` take precedence over `rules`.
    """
    estimates = _with_estimates(sessions, weights, stress_responses, rules, settings)
    return estimates.select(
        *EVENT_KEY,
        "summary",
        "session_kind",
        "time_zone",
        "start_local",
        "duration_s",
        "weight_kg",
        "base_calories",
        "multiplier",
        "calories",
    )


def explain_sessions(
    sessions: DataFrame,
    weight_responses: DataFrame,
    stress_responses: DataFrame,
    stress_by_date: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Return calorie estimates with diagnostic columns that show how each was derived.

    `weight_basis` is `measured`, `unusable` (the day's latest response has no valid weight) or
    `no_response`. `stress_basis` is `measured`, `too_few` (not enough samples) or `no_series`
    (no stress data for the session's end date).
    """
    weight_response_dates = weight_responses.select(
        *ATHLETE_KEY, col("weigh_date").alias("local_date")
    )
    stress_dates = stress_by_date.filter(array_size("stress_values") > 0).select(
        *ATHLETE_KEY, col("sample_date").alias("end_date")
    )
    weights = get_daily_weights(weight_responses)
    estimates = _with_estimates(sessions, weights, stress_responses, rules, settings)
    for flag, dates in (
        ("was_answered", weight_response_dates),
        ("has_series", stress_dates),
    ):
        flagged = prepare_for_skew_join(dates.distinct().withColumn(flag, lit(True)))
        estimates = estimates.join(flagged, dates.columns, "left")

    sample_count = col("samples")
    weight_basis = (
        when(~col("used_fallback"), "measured")
        .when(col("was_answered"), "unusable")
        .otherwise("no_response")
    )
    stress_basis = (
        when(sample_count >= MIN_STRESS_SAMPLES, "measured")
        .when((sample_count > 0) | col("has_series"), "too_few")
        .otherwise("no_series")
    )
    return estimates.select(
        *EVENT_KEY,
        "summary",
        "session_kind",
        "start_local",
        "duration_s",
        "weight_kg",
        weight_basis.alias("weight_basis"),
        "base_calories",
        sample_count,
        when(sample_count >= MIN_STRESS_SAMPLES, floor("mean_stress")).alias(
            "mean_stress"
        ),
        stress_basis.alias("stress_basis"),
        "multiplier",
        "calories",
    )


def _with_estimates(
    sessions: DataFrame,
    weights: DataFrame,
    stress_responses: DataFrame,
    rules: SessionRules,
    settings: DataFrame | None,
) -> DataFrame:
    if settings is None:
        with_weights = attach_weight(sessions, weights, rules.fallback_kg)
        with_weights = with_weights.withColumn("time_zone", lit(rules.time_zone))
    else:
        with_weights = apply_athlete_settings(sessions, weights, settings, rules)
    same_day = rules.same_day_stress
    return (
        post_session_stress(
            sessions, stress_responses, same_day=same_day, add_to=with_weights
        )
        .withColumn("base_calories", _base_calories(col("weight_kg")))
        .withColumn("calories", final_calories(col("base_calories"), col("multiplier")))
    )


def fallback_calories(rules: SessionRules = DEFAULT_RULES) -> Column:
    """Estimate a session's calories when no weight or stress data is available."""
    return final_calories(
        _base_calories(lit(rules.fallback_kg)), lit(NEUTRAL_MULTIPLIER)
    )


def preview_estimates(estimates: DataFrame) -> DataFrame:
    """Format estimates for review before upload, in whole minutes and calories."""
    return estimates.select(
        *EVENT_KEY,
        "session_kind",
        "summary",
        format_time(col("start_local"), PREVIEW_TIME).alias("start_text"),
        integer_divide(col("duration_s"), 60).alias("duration_min"),
        "weight_kg",
        col("base_calories").try_cast("long").alias("base_kcal"),
        "multiplier",
        "calories",
    )
