"""Import each athlete's ledger file of uploaded event IDs without risking duplicate uploads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from seasonbook import filesystem
from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators.rows import last_per_key, union_by_name
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules, find_sessions
from seasonbook.sources.calendar import parse_listed_events
from seasonbook.sources.ledger import LEDGER_REQUEST_SCHEMA, validate_ledger_files
from seasonbook.sources.response_files import files_to_downloads, read_whole_files
from seasonbook.sources.tables import empty_table, create_stream_reader
from seasonbook.stores.batches import BatchTable
from seasonbook.stores.file_sink import SinkTable
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import materialize, new_scratch_path

_log = logging.getLogger(__name__)

_FILE_STATUS_SCHEMA = (
    "athlete_id BIGINT, file STRING, modified_at TIMESTAMP, reason STRING"
)


def import_ledger_files(state: SyncState, ledger_dir: str) -> DataFrame:
    """Confirm the event IDs in all valid files and return each file with any rejection `reason`.

    A rejected file contributes no IDs and is logged as an error. If it is the athlete's latest file,
    their uploads are put on hold until a valid replacement is imported; other athletes are
    unaffected. Owners overwrite these files, so every import reads all of them. Holds are added
    first and released last, so an interrupted run is safe. The import is idempotent.
    """
    if not filesystem.exists(state.spark, ledger_dir):
        return empty_table(state.spark, _FILE_STATUS_SCHEMA)
    files, event_ids = _read_ledger_files(state.spark, ledger_dir)
    for rejected in files.filter(col("reason").isNotNull()).toLocalIterator():
        _log.error("the ledger file %s is refused: %s", rejected.file, rejected.reason)

    holds = state.ledger.holds
    previous_holds = holds.read_latest()
    latest_files = last_per_key(files, ATHLETE_KEY, ["modified_at", "reason"])
    new_holds = latest_files.filter(col("reason").isNotNull()).select(
        previous_holds.columns
    )
    _set_holds(
        holds, new_holds.union(previous_holds.join(new_holds, ATHLETE_KEY, "left_anti"))
    )
    if not state.ledger.confirmed.unknown(event_ids).isEmpty():
        state.adopt(event_ids)
    _set_holds(
        holds, new_holds.union(previous_holds.join(files, ATHLETE_KEY, "left_anti"))
    )
    return files


def ledger_status(
    state: SyncState,
    files: DataFrame,
    pages: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the status after importing `files` for each athlete with a ledger file or calendar.

    `status` is `refused` if the athlete is on hold, `loaded` if they have a file, else `missing`.
    `ledger_ids` counts their stored IDs and is null while on hold. `sessions_due` counts the
    sessions that a sync over all dates would upload.
    """
    sources = {
        "page": pages,
        "file": files.dropna(subset=ATHLETE_KEY),
        "hold": state.ledger.holds.read_latest(),
        "id": state.ledger.read(),
        "session": state.still_to_send(
            find_sessions(parse_listed_events(pages), rules)
        ),
    }
    counts = {name: count_if(col("fact") == name) for name in sources}
    is_on_hold = counts["hold"] > 0
    has_file = counts["file"] > 0
    status = when(is_on_hold, "refused").when(has_file, "loaded").otherwise("missing")
    return (
        union_by_name(
            *(
                df.select(*ATHLETE_KEY, lit(name).alias("fact"))
                for name, df in sources.items()
            )
        )
        .groupBy(*ATHLETE_KEY)
        .agg(
            status.alias("status"),
            when(~is_on_hold, counts["id"]).alias("ledger_ids"),
            counts["session"].alias("sessions_due"),
        )
    )


def _read_ledger_files(
    spark: SparkSession, ledger_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return file statuses and event IDs, using the streaming checkpoint to find zero-byte files."""
    validated = validate_ledger_files(
        files_to_downloads(
            read_whole_files(create_stream_reader(spark), ledger_dir),
            LEDGER_REQUEST_SCHEMA,
        )
    )
    path = new_scratch_path(spark, "ledger-files")
    sink = SinkTable(
        spark,
        path,
        f"{path}/_checkpoint",
        f"{_FILE_STATUS_SCHEMA}, event_ids ARRAY<STRING>",
    )
    sink.catch_up(validated)
    non_empty_files = sink.read()
    empty_files = (
        sink.consumed_files().distinct().join(non_empty_files, "file", "left_anti")
    )
    validated_empty = validate_ledger_files(
        files_to_downloads(
            empty_files.withColumn("text", lit("")), LEDGER_REQUEST_SCHEMA
        )
    )
    files = materialize(
        union_by_name(non_empty_files, validated_empty).drop("event_ids"),
        "ledger-verdicts",
    )
    return files, non_empty_files.select(
        *ATHLETE_KEY, explode("event_ids").alias("event_id")
    )


def _set_holds(holds: BatchTable, desired: DataFrame) -> None:
    desired = desired.filter(col("athlete_id").isNotNull())
    current = holds.read_latest()
    if (
        not desired.union(current)
        .groupBy(*desired.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        holds.append(desired)
