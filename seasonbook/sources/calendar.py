"""Read and parse paginated calendar responses, where each page holds a list of entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    when,
)

from seasonbook.functions.times import parse_instant
from seasonbook.operators.rows import with_columns_once
from seasonbook.sources.response_files import (
    ResponseFiles,
    ResponseFormat,
    validate_json_objects,
)
from seasonbook.sources.tables import CALENDAR_ENTRIES_TYPE

_EVENT_TIME = "STRUCT<dateTime: STRING, date: STRING>"
PAGE_SCHEMA = f"""
    pageToken STRING, nextPageToken STRING,
    items ARRAY<STRUCT<id: STRING, summary: STRING, start: {_EVENT_TIME}, end: {_EVENT_TIME}>>"""
RAW_ENTRY_SCHEMA = """
    page_id BIGINT, entry_no INT, athlete_id BIGINT, fetched_at TIMESTAMP, event_id STRING,
    summary STRING, start_text STRING, end_text STRING"""
LISTED_EVENT_SCHEMA = (
    f"{RAW_ENTRY_SCHEMA}, start_ts TIMESTAMP, end_ts TIMESTAMP, timing STRING"
)


def _validate_pages(downloads: DataFrame) -> DataFrame:
    return validate_json_objects(
        downloads,
        "calendar_pages",
        PAGE_SCHEMA,
        lambda keys: ~array_contains(keys, "error"),
        page_token=col("parsed.pageToken"),
        next_page_token=col("parsed.nextPageToken"),
        entries=col("parsed.items").cast(CALENDAR_ENTRIES_TYPE),
    )


PAGE_FORMAT = ResponseFormat("athlete_id BIGINT", _validate_pages)


def read_page_files(spark: SparkSession, folder: str) -> ResponseFiles:
    """Read files under `athlete_id=<id>/` into the `calendar_pages` schema.

    A response does not include the token it was requested with. To follow pagination, save that
    token in the file as `pageToken`. An invalid file produces no page, so its listing appears
    incomplete.
    """
    return ResponseFiles.of(PAGE_FORMAT.read(spark, folder))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `page_id`. Only queries that count listings need this shuffle."""
    return pages.dropDuplicates(["page_id"])


def explode_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, with its position and raw start and end times."""
    entry = col("entry")
    return pages.select("*", posexplode("entries").alias("entry_no", "entry")).select(
        "page_id",
        "entry_no",
        "athlete_id",
        "fetched_at",
        entry["id"].alias("event_id"),
        entry["summary"].alias("summary"),
        entry["start_at"]["date_time"].alias("start_text"),
        entry["end_at"]["date_time"].alias("end_text"),
    )


def extract_event_titles(pages: DataFrame) -> DataFrame:
    """Extract the id and title of each entry that has an id, without reading its timestamps."""
    entries = inline(arrays_zip("entries.id", "entries.summary")).alias(
        "event_id", "summary"
    )
    return pages.select("athlete_id", "fetched_at", entries).filter(
        col("event_id").isNotNull()
    )


def parse_listed_events(pages: DataFrame) -> DataFrame:
    """Return entries that have an id, with `start_ts` and `end_ts` parsed as timestamps.

    `timing` indicates whether the times are usable: `untimed` (such as all-day entries),
    `unreadable`, `negative` or `timed`. An event appears once for each time it was listed.
    """
    start_text = col("start_text")
    end_text = col("end_text")
    start, end = col("start_ts"), col("end_ts")
    timing = (
        when(end >= start, "timed")
        .when(end < start, "negative")
        .when((start_text != "") & (end_text != ""), "unreadable")
        .otherwise("untimed")
    )
    return with_columns_once(
        explode_entries(pages).filter(
            col("athlete_id").isNotNull() & col("event_id").isNotNull()
        ),
        start_ts=parse_instant(start_text),
        end_ts=parse_instant(end_text),
    ).withColumn("timing", timing)


def entries_without_id(pages: DataFrame) -> DataFrame:
    """Return entries with no id, which cannot be synced because the ledger cannot track them."""
    return (
        explode_entries(pages)
        .filter(col("event_id").isNull())
        .withColumn("reason", lit("no_id"))
    )
