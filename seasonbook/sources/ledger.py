"""Read the legacy ledger of events uploaded before the migration to this library.

A ledger file is a JSON array of event ids under `athlete_id=<id>/`. It is valid only if it is
exactly one complete array of strings. A missing ledger is treated as empty, but a blank file is
invalid: it indicates a crash during a rewrite, and treating it as empty would re-upload every event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    raise_error,
    when,
)

from seasonbook import filesystem
from seasonbook.operators.rows import with_columns_once
from seasonbook.sources.json_bodies import (
    STRICT_JSON_OPTIONS,
    rejection_reason,
    is_array_of_strings,
)
from seasonbook.sources.response_files import read_downloads
from seasonbook.sources.tables import SCHEMAS, empty_table, read_table, table_path

LEDGER_REQUEST_SCHEMA = "athlete_id BIGINT"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `sync_ledger` table from an input folder, or return an empty table if missing."""
    if not filesystem.exists(spark, table_path(folder, "sync_ledger")):
        return empty_table(spark, SCHEMAS["sync_ledger"])
    return read_table(spark, folder, "sync_ledger")


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ledger files into the `sync_ledger` schema. An invalid file fails the query."""
    if not filesystem.exists(spark, folder):
        return empty_table(spark, SCHEMAS["sync_ledger"])
    files = validate_ledger_files(read_downloads(spark, folder, LEDGER_REQUEST_SCHEMA))
    error = raise_error(
        format_string("the ledger file %s is refused: %s", "file", "reason")
    )
    return files.select(
        "athlete_id", explode(coalesce("event_ids", error)).alias("event_id")
    )


def validate_ledger_files(files: DataFrame) -> DataFrame:
    """Return each file's `event_ids`, or the `reason` the entire file was rejected.

    Expects the output of `files_to_downloads`.
    """
    body = col("body")
    reason = coalesce("flaw", when(~is_array_of_strings(body), rejection_reason(body)))
    event_ids = when(
        col("reason").isNull(), from_json(body, "ARRAY<STRING>", STRICT_JSON_OPTIONS)
    )
    return with_columns_once(files, reason=reason).select(
        "athlete_id",
        "file",
        col("fetched_at").alias("modified_at"),
        "reason",
        event_ids.alias("event_ids"),
    )
