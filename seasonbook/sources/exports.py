"""Read and validate yearly exports, each a JSON array of activities for one athlete-year.

An export is valid if its body is one complete JSON array of objects. Anything else is treated as a
corrupt download and yields no activities; truncated files are never partially loaded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    from_json,
    posexplode,
    raise_error,
    regexp_replace,
    schema_of_variant,
    when,
)

from seasonbook.functions.times import parse_local_time
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.rows import last_per_key, with_columns_once
from seasonbook.sources.json_bodies import (
    STRICT_JSON_OPTIONS,
    rejection_reason,
    is_array_of_objects,
)
from seasonbook.sources.response_files import ResponseFormat, judge

# Maps each measure column to its JSON field.
MEASURE_FIELDS = {
    "duration": "duration",
    "distance": "distance",
    "calories": "calories",
    "elevation_gain": "elevationGain",
    "average_speed": "averageSpeed",
}

# Text fields are declared as VARIANT because STRING would also accept numbers and objects.
ACTIVITY_FIELDS = """
    activityId: BIGINT, activityName: VARIANT, activityType: STRUCT<typeKey: VARIANT>,
    startTimeLocal: VARIANT, duration: DOUBLE, distance: DOUBLE, calories: DOUBLE,
    elevationGain: DOUBLE, averageSpeed: DOUBLE"""
BODY_SCHEMA = f"ARRAY<STRUCT<{ACTIVITY_FIELDS}>>"

# Matches the key of a text field that holds an object or array. Parsing that value as a VARIANT
# could fail the whole file, so the key is renamed to one that the parser skips.
_NESTED_TEXT_FIELD = r'"(?:activityName|typeKey|startTimeLocal)"(?=\s*:\s*[\[{])'


def _validate_exports(downloads: DataFrame) -> DataFrame:
    body = col("body")
    return judge(downloads, "activity_exports", is_array_of_objects(body), body=body)


EXPORT_FORMAT = ResponseFormat("athlete_id BIGINT, log_year INT", _validate_exports)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files under `athlete_id=<id>/log_year=<year>/` into the `activity_exports` schema.

    Invalid exports are included, since every consumer of that table validates and quarantines rows.
    """
    files = EXPORT_FORMAT.read(spark, folder).dropna(subset=ATHLETE_YEAR_KEY)
    body = coalesce("body", "refused_text").alias("body")
    return files.select("export_id", *ATHLETE_YEAR_KEY, "fetched_at", body)


def filter_valid_exports(exports: DataFrame) -> DataFrame:
    return exports.filter(is_array_of_objects(col("body")))


def classify_exports(exports: DataFrame) -> DataFrame:
    """Label invalid exports with a `verdict` of `blank`, `malformed` or `wrong_shape`.

    For valid exports, both `verdict` and `body` are set to null.
    """
    body = col("body")
    classified = with_columns_once(
        exports, verdict=when(~is_array_of_objects(body), rejection_reason(body))
    )
    return classified.withColumn("body", when(col("verdict").isNotNull(), body))


def get_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return invalid exports with their `verdict`, deduplicated by `export_id`."""
    invalid_exports = classify_exports(exports).filter(col("verdict").isNotNull())
    return invalid_exports.dropDuplicates(["export_id"])


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the latest valid export for each athlete-year."""
    return last_per_key(
        filter_valid_exports(exports), ATHLETE_YEAR_KEY, ["fetched_at", "export_id"]
    )


def explode_activities(valid_exports: DataFrame) -> DataFrame:
    """Explode the body of each valid export into one row per activity, indexed by `element_no`.

    A field that is missing or has the wrong JSON type is null; the other fields are preserved.
    """
    passthrough_columns = [name for name in valid_exports.columns if name != "body"]
    elements = posexplode(_parse_body(col("body"))).alias("element_no", "element")
    columns = (
        column.alias(name) for name, column in activity_columns(col("element")).items()
    )
    return valid_exports.select(*passthrough_columns, elements).select(
        *passthrough_columns, "element_no", *columns
    )


def parse_activities(text: Column, schema: str) -> Column:
    """Parse well-formed JSON using a schema that includes `ACTIVITY_FIELDS`."""
    return from_json(
        regexp_replace(text, _NESTED_TEXT_FIELD, '""'), schema, STRICT_JSON_OPTIONS
    )


def activity_columns(activity: Column) -> dict[str, Column]:
    """Return the typed columns of a parsed activity, keyed by column name."""
    return {
        "activity_id": activity["activityId"],
        "activity_name": _variant_to_string(activity["activityName"]),
        "type_key": _variant_to_string(activity["activityType"]["typeKey"]),
        "start_time_local": _variant_to_string(activity["startTimeLocal"]),
    } | {measure: activity[field] for measure, field in MEASURE_FIELDS.items()}


def read_activities(exports: DataFrame) -> DataFrame:
    """Return the activities of all valid exports, deduplicating redelivered exports first."""
    deduplicated = exports.select(
        "export_id", *ATHLETE_YEAR_KEY, "body"
    ).dropDuplicates(["export_id"])
    activities = explode_activities(filter_valid_exports(deduplicated))
    key_columns = ["export_id", "element_no"]
    return activities.select(
        *key_columns, *(name for name in activities.columns if name not in key_columns)
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Return one row per export with its `verdict` and, if valid, its data quality metrics."""
    body, elements = col("body"), col("elements")
    parsed = with_columns_once(
        exports.dropDuplicates(["export_id"]),
        elements=when(is_array_of_objects(body), _parse_body(body)),
    )
    count = array_size(elements)
    status = (
        when(count > 0, "ok")
        .when(count == 0, "empty")
        .otherwise(rejection_reason(body))
    )
    invalid_starts = F.filter(
        elements["startTimeLocal"],
        lambda s: parse_local_time(_variant_to_string(s)).isNull(),
    )
    missing_measures = [
        when(array_max(elements[field]).isNull(), field)
        for field in sorted(MEASURE_FIELDS.values())
    ]
    return parsed.select(
        "export_id",
        *ATHLETE_YEAR_KEY,
        status.alias("verdict"),
        count.cast("long").alias("activities"),
        array_size(invalid_starts).cast("long").alias("unreadable_starts"),
        when(count > 0, concat_ws(",", *missing_measures)).alias("absent_measures"),
    )


def _parse_body(body: Column) -> Column:
    """Parse the activities in a valid body. Raise on failure rather than return an empty year."""
    parsed = parse_activities(body, BODY_SCHEMA)
    return coalesce(parsed, raise_error("a valid export could not be read"))


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
