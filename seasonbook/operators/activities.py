"""Transform raw activities into the clean table that all reports use.

A clean activity has a `start_time`, its `activity_date` and the five measures in their raw
units. Measures are summed before unit conversion, which keeps totals exact on exact input.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at

from seasonbook.functions.measures import (
    KMH_PER_METRE_PER_SECOND,
    MEASURES,
    METRES_PER_KM,
    SECONDS_PER_HOUR,
    zero_if_missing,
    nan_to_null,
)
from seasonbook.functions.times import calendar_parts, parse_local_time
from seasonbook.operators.lookups import broadcast_if_small
from seasonbook.operators.rows import with_columns_once

OTHER = "Other"
CYCLING = "Cycling"

# Default mapping from activity type keys to the sport labels used in reports.
SPORT_LABELS = {
    "basketball": "Basketball",
    "road_biking": "Cycling",
    "gravel_cycling": "Cycling",
    "cycling": "Commuting (Bike)",
    "running": "Running",
    "strength_training": "Strength",
    "virtual_ride": "Virtual Cycling",
    "walking": "Walking/Hiking",
    "hiking": "Walking/Hiking",
}

SportLabels = DataFrame | Mapping[str, str]

# Spark scans map literals linearly, so larger mappings use a join instead.
_MAX_INLINE_LABELS = 32


def flatten_type(raw: DataFrame) -> DataFrame:
    """Replace the nested `activity_type` with a top-level `type_key`, null if there is no type."""
    if "type_key" in raw.columns:
        return raw
    type_key = (
        col("activity_type.type_key") if "activity_type" in raw.columns else lit(None)
    )
    return raw.withColumn("type_key", type_key.cast("string")).drop("activity_type")


def fill_missing_measures(raw: DataFrame) -> DataFrame:
    """Fill missing measure values and absent measure columns with 0.

    A missing duration stays null, so that it can never rank as the longest workout of a year.
    """
    filled = {
        name: zero_if_missing(name) if name in raw.columns else lit(0.0)
        for name in MEASURES
    }
    if "duration" in raw.columns:
        filled["duration"] = nan_to_null("duration")
    return raw.withColumns(filled)


def filter_valid_activities(raw: DataFrame) -> DataFrame:
    """Keep activities with a parseable start time, without filling measures or deduplicating."""
    _require_start_column(raw)
    return (
        with_columns_once(
            flatten_type(raw), start_time=parse_local_time(col("start_time_local"))
        )
        .filter(col("start_time").isNotNull())
        .withColumn("activity_date", col("start_time").cast("date"))
    )


def clean_activities(raw: DataFrame) -> DataFrame:
    """Keep activities with a parseable start time and fill their missing measures."""
    return fill_missing_measures(filter_valid_activities(raw))


def rejected_activities(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_activities` drops, with an added `reason` column."""
    _require_start_column(raw)
    rejected = raw.filter(parse_local_time(col("start_time_local")).isNull())
    return rejected.withColumn("reason", lit("unreadable_start"))


def _require_start_column(raw: DataFrame) -> None:
    if "start_time_local" not in raw.columns:
        raise ValueError("activities need a start_time_local column")


def classify_sport(
    activities: DataFrame,
    labels: SportLabels = SPORT_LABELS,
    unknown: str | None = OTHER,
) -> DataFrame:
    """Add a `sport` label by exact lookup on `type_key`, defaulting to `unknown`.

    `labels` is a mapping, or a DataFrame with one row of `type_key` and `sport` per key. A small
    table is inlined in the query plan to avoid shuffling activities on the low-cardinality key.
    """
    type_key = col("type_key")
    if isinstance(labels, DataFrame):
        lookup = labels.select(type_key, "sport")
        entries = lookup.take(_MAX_INLINE_LABELS + 1)
        if len(entries) > _MAX_INLINE_LABELS:
            joined = activities.join(broadcast_if_small(lookup), "type_key", "left")
            return joined.withColumn("sport", coalesce("sport", lit(unknown)))
        labels = dict(entries)
    label_map = from_json(lit(json.dumps(dict(labels))), "MAP<STRING, STRING>")
    sport = coalesce(try_element_at(label_map, type_key), lit(unknown))
    return activities.withColumn("sport", sport)


def convert_units(activities: DataFrame) -> DataFrame:
    """Add columns in hours, kilometres and km/h alongside the raw measures."""
    return activities.withColumns(
        {
            "duration_hours": col("duration") / SECONDS_PER_HOUR,
            "distance_km": col("distance") / METRES_PER_KM,
            "average_speed_kmh": col("average_speed") * KMH_PER_METRE_PER_SECOND,
        }
    )


def normalize_activities(
    raw: DataFrame, labels: SportLabels = SPORT_LABELS
) -> DataFrame:
    """Return clean activities for analysts, with sport labels, report units and calendar fields."""
    calendar_fields = calendar_parts(col("start_time"))
    return convert_units(classify_sport(clean_activities(raw), labels)).select(
        "seq",
        "athlete_id",
        "log_year",
        "sport",
        "start_time",
        "activity_date",
        *(field.alias(name) for name, field in calendar_fields.items()),
        "duration_hours",
        "distance_km",
        "average_speed_kmh",
        "calories",
        "elevation_gain",
    )


def with_log_year(raw: DataFrame, year: int | None = None) -> DataFrame:
    """Set `log_year` to `year`, defaulting to the year of each activity's start time."""
    start_year = F.year(parse_local_time(col("start_time_local")))
    return raw.withColumn("log_year", start_year if year is None else lit(year))


def filter_activities(
    activities: DataFrame,
    years: Iterable[int] | None = None,
    sports: Iterable[str] | None = None,
) -> DataFrame:
    """Filter activities to the given years and sports; `None` disables that filter."""
    for column, allowed_values in (("log_year", years), ("sport", sports)):
        if allowed_values is not None:
            activities = activities.filter(col(column).isin(list(allowed_values)))
    return activities
