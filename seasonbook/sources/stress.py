"""Daily stress responses: a time series of `[epoch milliseconds, score]` samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode_outer,
    from_json,
    get,
    lit,
    timestamp_micros,
    transform,
    try_multiply,
)

from seasonbook.sources.response_files import (
    ResponseFiles,
    ResponseFormat,
    validate_json_objects,
)

# Read samples as JSON strings and parse each separately, so a malformed one cannot affect the rest.
SERIES_FIELD = "stressValuesArray"
RESPONSE_SCHEMA = f"{SERIES_FIELD} ARRAY<STRING>"
SAMPLE_KEYS = ["athlete_id", "epoch_ms", "score"]


def _validate_stress(downloads: DataFrame) -> DataFrame:
    def parse_sample(sample_json: Column) -> Column:
        elements = F.slice(from_json(sample_json, "ARRAY<STRING>"), 1, 2)
        return transform(elements, lambda element: element.try_cast("long"))

    return validate_json_objects(
        downloads,
        "stress_days",
        RESPONSE_SCHEMA,
        lambda keys: array_contains(keys, SERIES_FIELD),
        stress_values=transform(col("parsed")[SERIES_FIELD], parse_sample),
    )


STRESS_FORMAT = ResponseFormat("athlete_id BIGINT, sample_date DATE", _validate_stress)


def read_stress_files(spark: SparkSession, folder: str) -> ResponseFiles:
    """Read files under `athlete_id=<id>/sample_date=<date>/` into the `stress_days` schema."""
    return ResponseFiles.of(STRESS_FORMAT.read(spark, folder))


def explode_valid_samples(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per valid sample, without deduplicating refetched samples.

    A score of 0 or less means that the watch took no measurement.
    """
    metadata_columns = [
        name for name in responses_df.columns if name != "stress_values"
    ]
    return (
        responses_df.select(
            *metadata_columns, explode_outer("stress_values").alias("point")
        )
        .select(
            *metadata_columns,
            get("point", 0).alias("epoch_ms"),
            get("point", 1).alias("score"),
        )
        .filter(col("epoch_ms").isNotNull() & (col("score") > 0))
    )


def get_distinct_stress_samples(responses_df: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the earliest sample date and fetch time of each."""
    return (
        explode_valid_samples(responses_df)
        .groupBy(*SAMPLE_KEYS)
        .agg(
            F.min("sample_date").alias("sample_date"),
            F.min("fetched_at").alias("fetched_at"),
        )
        .select(
            *SAMPLE_KEYS,
            timestamp_micros(try_multiply("epoch_ms", lit(1000))).alias("sample_ts"),
            "sample_date",
            col("fetched_at").alias("first_fetched_at"),
        )
    )
