"""Helpers for the five activity measures: missing values, units and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    signum,
    try_divide,
    when,
)

MEASURES = ("duration", "distance", "calories", "elevation_gain", "average_speed")

SECONDS_PER_HOUR = 3600.0
METRES_PER_KM = 1000.0
KMH_PER_METRE_PER_SECOND = 3.6


def nan_to_null(measure: str | Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(measure, lit(None))


def zero_if_missing(measure: str | Column) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(measure), lit(0.0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    return greatest(least(value, lit(upper)), lit(lower))


def sum_or_zero(measure: str | Column) -> Column:
    """Sum a measure, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(measure), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`; null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def percent_delta(base: Column, value: Column) -> Column:
    """Return the percent change from `base` to `value`; null if `base` is zero."""
    return try_divide(value - base, base) * 100


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between the values at the integer positions around `position`."""
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def magnitude(value: Column) -> Column:
    """Return an order-preserving bin number on a log scale, with bins about 0.2% wide."""
    return floor(signum(value) * log1p(F.abs(value)) * 512)
