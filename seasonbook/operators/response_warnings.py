"""Warnings for invalid weight and stress responses that the sync would otherwise skip silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    exists,
    get,
    lit,
    max_by,
    size,
    struct,
    when,
)

from seasonbook.functions.calories import parse_weight
from seasonbook.operators.lookups import with_group_aggregates

_DAY_KEYS = ["source", "athlete_id", "requested_date"]


def response_warnings(
    weight_responses: DataFrame, stress_responses: DataFrame
) -> DataFrame:
    """Return one row per invalid response, even if superseded, with the first matching `reason`.

    `day_covered` indicates whether the day still has usable data: a weight in the latest response,
    or a valid stress point in any response.
    """
    is_latest_usable = max_by("is_usable", struct("fetched_at", "response_id"))
    weight_warnings = _build_warnings(
        _validate_weight_responses(weight_responses), is_latest_usable
    )
    return weight_warnings.union(
        _build_warnings(
            _validate_stress_responses(stress_responses), bool_or("is_usable")
        )
    )


def _build_warnings(validated: DataFrame, is_covered: Column) -> DataFrame:
    output_cols = [
        "response_id",
        *_DAY_KEYS[1:],
        "fetched_at",
        "reason",
        "broken_count",
        "day_covered",
    ]
    return (
        with_group_aggregates(
            validated, _DAY_KEYS, [is_covered.alias("day_covered")], ["response_id"]
        )
        .filter(col("reason").isNotNull())
        .select("source", *output_cols)
        .distinct()
    )


def _validate_weight_responses(responses: DataFrame) -> DataFrame:
    raw_weight = col("total_average.weight")
    is_usable = parse_weight(raw_weight).isNotNull()
    return responses.withColumns(
        {
            "source": lit("weight"),
            "requested_date": col("weigh_date"),
            "is_usable": is_usable,
            "reason": when(raw_weight.isNull(), "no_weight").when(
                ~is_usable, "unreadable_weight"
            ),
            "broken_count": lit(None).cast("long"),
        }
    )


def _validate_stress_responses(responses: DataFrame) -> DataFrame:
    points = coalesce("stress_values", array())
    malformed_count = size(
        F.filter(points, lambda p: get(p, 0).isNull() | get(p, 1).isNull())
    )
    is_usable = exists(points, lambda p: get(p, 0).isNotNull() & (get(p, 1) > 0))
    reason = (
        when(size(points) == 0, "no_series")
        .when(~col("is_usable"), "no_valid_point")
        .when(col("broken_count") > 0, "broken_points")
    )
    return responses.withColumns(
        {
            "source": lit("stress"),
            "requested_date": col("sample_date"),
            "is_usable": is_usable.eqNullSafe(True),
            "broken_count": malformed_count.cast("long"),
        }
    ).withColumn("reason", reason)
