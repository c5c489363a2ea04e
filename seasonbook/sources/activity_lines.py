"""Batch and streaming readers for bulk activity data in JSON Lines format.

A yearly export is one JSON array, which a single task must read in full. A JSON Lines file is
splittable across tasks, and a truncated line does not affect other records. Each line is an
activity with the same fields as in an export, plus three metadata fields:

    {"seq": 1, "athlete_id": 7, "log_year": 2024, "activityId": 5, "duration": 3600}

Tasks cannot determine a line's position, so `seq` is the tiebreaker and must be unique. The
optional `received_at` field defaults to the file's modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when, xxhash64

from seasonbook.functions.times import parse_instant
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.rows import with_columns_once
from seasonbook.sources.exports import (
    ACTIVITY_FIELDS,
    activity_columns,
    parse_activities,
)
from seasonbook.sources.json_bodies import is_object
from seasonbook.sources.response_files import (
    ResponseFiles,
    read_json_lines,
    judge,
    missing_request_reason,
)
from seasonbook.sources.tables import create_stream_reader

_LINE_SCHEMA = f"""STRUCT<
    seq: BIGINT, athlete_id: BIGINT, log_year: INT, received_at: STRING, {ACTIVITY_FIELDS}>"""


def read_activity_lines(spark: SparkSession, path: str) -> ResponseFiles:
    """Read a `.jsonl` file, or all under a folder, into `activity_log` rows and rejected lines.

    A line is rejected unless it is one complete object with all three metadata fields. Any other
    field that is missing or has the wrong JSON type is null. Blank lines are skipped.
    """
    return ResponseFiles.of(_validate_lines(read_json_lines(spark.read, path)))


def stream_activity_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the valid and invalid lines of each new file, with their validation `verdict`."""
    return _validate_lines(
        read_json_lines(create_stream_reader(spark, files_per_batch), folder)
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    body = col("body")
    line = col("line")
    is_json_object = col("is_whole")
    lines = with_columns_once(
        lines.withColumnRenamed("text", "body"), is_whole=is_object(body)
    )
    lines = with_columns_once(
        lines, line=when(is_json_object, parse_activities(body, _LINE_SCHEMA))
    )
    key_columns = {name: line[name] for name in ATHLETE_YEAR_KEY}
    metadata_columns = {
        "id": coalesce(line["seq"], xxhash64("file", body)),
        "received_at": coalesce(parse_instant(line["received_at"]), "modified_at"),
        "flaw": when(
            is_json_object, missing_request_reason(line["seq"], *key_columns.values())
        ),
    }
    data_columns = activity_columns(line)
    data_columns["activity_type"] = struct(
        data_columns.pop("type_key").alias("type_key")
    )
    return judge(
        lines.withColumns(key_columns | metadata_columns),
        "activity_log",
        is_json_object,
        **data_columns,
    )
