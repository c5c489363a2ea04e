"""Calorie estimation from session duration, body weight and post-session stress."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

RESTING_KCAL = 2450
FALLBACK_KG = 100.0
MAX_WEIGHT_KG = 300

# Intensity in MET (kcal per kg per hour). A game is split into phases: (share of duration, MET).
PRACTICE_MET = 8.0
GAME_PHASES = {"warm-up": (0.35, 6.0), "play": (0.20, 10.0), "bench": (0.45, 2.5)}

# Multipliers for the mean stress after a session: (exclusive lower bound, multiplier).
STRESS_TIERS = ((70, 1.2), (55, 1.1), (40, 1.0), (25, 0.9))
LOW_STRESS_MULTIPLIER = 0.8
NEUTRAL_MULTIPLIER = 1.0
MIN_STRESS_SAMPLES = 10

_PLAIN_DECIMAL = r"\A[+-]?\d+(?:\.\d+)?\z"


def parse_weight(text: Column) -> Column:
    """Parse a plain decimal as a double; null for exponents, commas, padding or other text."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def is_grams(reading: Column) -> Column:
    """Check whether a reading is too high for kilograms, implying grams. Scales report no unit."""
    return reading > MAX_WEIGHT_KG


def normalize_weight(reading: Column) -> Column:
    """Convert a scale reading to kilograms."""
    return when(is_grams(reading), reading / 1000).otherwise(reading)


def base_calories(is_game: Column, minutes: Column, kg: Column) -> Column:
    """Compute calories as hours * MET * body weight.

    Game phases are summed individually. A single combined MET changes the last floating-point
    bit, which is enough to shift the truncated result by one calorie.
    """
    phases = (minutes * share / 60 * met * kg for share, met in GAME_PHASES.values())
    return when(is_game, reduce(operator.add, phases)).otherwise(
        minutes / 60 * PRACTICE_MET * kg
    )


def intensity_multiplier(samples: Column, mean_stress: Column) -> Column:
    """Return the calorie multiplier for the mean stress; neutral with too few samples."""
    multiplier = when(
        coalesce(samples, lit(0)) < MIN_STRESS_SAMPLES, NEUTRAL_MULTIPLIER
    )
    for threshold, factor in STRESS_TIERS:
        multiplier = multiplier.when(mean_stress > threshold, factor)
    return multiplier.otherwise(LOW_STRESS_MULTIPLIER)


def final_calories(base: Column, multiplier: Column) -> Column:
    """Apply the multiplier and truncate towards zero to whole calories."""
    return (base * multiplier).try_cast("long")


def total_calories(active: Column, resting: int | Column = RESTING_KCAL) -> Column:
    """Return the total daily energy expenditure: active plus resting calories."""
    return active + resting
