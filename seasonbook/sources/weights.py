"""Body-composition responses: at most one weight per athlete and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from seasonbook.functions.calories import is_grams, normalize_weight, parse_weight
from seasonbook.operators.rows import last_per_key
from seasonbook.sources.response_files import (
    ResponseFiles,
    ResponseFormat,
    validate_json_objects,
)

RESPONSE_SCHEMA = "totalAverage STRUCT<weight: STRING>"
WEIGHT_DAY_KEYS = ["athlete_id", "weigh_date"]
RESPONSE_ORDER = ["fetched_at", "response_id"]


def _validate_weights(downloads: DataFrame) -> DataFrame:
    return validate_json_objects(
        downloads,
        "weight_days",
        RESPONSE_SCHEMA,
        lambda keys: array_contains(keys, "totalAverage"),
        total_average=col("parsed.totalAverage"),
    )


WEIGHT_FORMAT = ResponseFormat("athlete_id BIGINT, weigh_date DATE", _validate_weights)


def read_weight_files(spark: SparkSession, folder: str) -> ResponseFiles:
    """Read files under `athlete_id=<id>/weigh_date=<date>/` into the `weight_days` schema."""
    return ResponseFiles.of(WEIGHT_FORMAT.read(spark, folder))


def get_daily_weights(responses_df: DataFrame) -> DataFrame:
    """Return the weight in kilograms from the latest response for each athlete and day.

    If that response has no parseable weight, the day is dropped: the reading was withdrawn, so
    there is no fallback to an older response.
    """
    reading = col("reading")
    readings_df = responses_df.select(
        *WEIGHT_DAY_KEYS,
        *RESPONSE_ORDER,
        parse_weight(col("total_average.weight")).alias("reading"),
    )
    return (
        last_per_key(readings_df, WEIGHT_DAY_KEYS, RESPONSE_ORDER)
        .filter(reading.isNotNull())
        .select(
            *WEIGHT_DAY_KEYS,
            "response_id",
            normalize_weight(reading).alias("weight_kg"),
            is_grams(reading).alias("from_grams"),
        )
    )
