"""Queries that estimate, sync and audit basketball sessions from calendar events."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from seasonbook.keys import EVENT_KEY
from seasonbook.operators import calendar_audit, estimates, recovery, sessions, uploads
from seasonbook.operators.overlaps import recorded_overlaps
from seasonbook.operators.page_chains import page_chains
from seasonbook.operators.session_weights import (
    apply_athlete_settings,
    attach_last_weight,
    attach_weight,
)
from seasonbook.plans.ingestion import add_sessions_to_review
from seasonbook.plans.session_sync import SyncRun, sync_sessions
from seasonbook.plans.upload_replies import record_uploads, redeliver
from seasonbook.queries.dataset import Dataset
from seasonbook.sources import calendar
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import materialize, new_scratch_path, run_concurrently

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 12, 31)
NOW = datetime(2026, 1, 1, tzinfo=UTC)

_STRESS_COLUMNS = ["samples", "mean_stress", "multiplier"]


def estimate_session_calories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate calories for unsynced sessions; quarantine matching entries with invalid times."""
    dataset = Dataset(spark, data_dir)
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    entries = materialize(sessions.matching_entries(dataset.entries()), "entries")
    unsynced = sessions.unsynced_events(
        sessions.find_sessions(entries), dataset.ledger()
    )
    pending, _ = run_concurrently(
        spark,
        lambda: materialize(unsynced, "sessions"),
        lambda: state.quarantine.add(sessions.rejected_entries(entries)),
    )
    return dataset.estimator().estimate(pending).drop("time_zone")


def personal_session_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calories for unsynced sessions using per-athlete time zones and fallback weights."""
    dataset = Dataset(spark, data_dir)
    estimator = replace(dataset.estimator(), settings=dataset.table("athlete_settings"))
    return estimator.estimate(dataset.stored_sessions(only_unsynced=True))


def session_sync_job(
    spark: SparkSession,
    data_dir: str,
    start: date | None = FIRST_DAY,
    end: date | None = LAST_DAY,
    dry_run: bool = False,
    output_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Sync a date range and return the outbox with one column per payload field.

    The sync is repeated to simulate scheduled runs. It is idempotent, so only the first run finds
    anything to send.
    """
    dataset = Dataset(spark, data_dir)
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    for _ in range(runs):
        sync_run = sync_sessions(
            *dataset.sync_inputs(state, dry_run),
            state,
            start=start,
            end=end,
            dry_run=dry_run,
            earlier_ledger=dataset.ledger(),
        )
        if dry_run:
            sync_run.write_listing(state)
    return state.outbox.read().select(*EVENT_KEY, *uploads.payload_fields())


def session_sync_dry_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview the uploads for the week before `now` without modifying the outbox or ledger."""
    dataset = Dataset(spark, data_dir)
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    inputs = dataset.sync_inputs(state, dry_run=True)
    sync_run = sync_sessions(
        *inputs, state, now=now, dry_run=True, earlier_ledger=dataset.ledger()
    )
    return estimates.preview_estimates(sync_run.write_listing(state))


def explain_session_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every pending session with its weight source and the reason for its multiplier."""
    dataset = Dataset(spark, data_dir)
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    return SyncRun(
        dataset.stored_sessions(only_unsynced=True), dataset.estimator()
    ).write_listing(state)


def record_upload_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge successful upload responses into the ledger and report on each recorded event."""
    dataset = Dataset(spark, data_dir)
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    state.adopt(dataset.ledger())
    record_uploads(state, results := dataset.table("upload_results"))
    return uploads.ledger_report(
        state.ledger.confirmed.read(), dataset.ledger(), results
    )


def outbox_redelivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the sync, then requeue each payload whose upload attempts have all failed.

    The job is repeated to simulate scheduled runs. Reruns requeue nothing without a new response.
    """
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    for _ in range(runs):
        session_sync_job(spark, data_dir, output_dir=state.path, runs=1)
        redeliveries = redeliver(
            state, Dataset(spark, data_dir).table("upload_results")
        )
    fields = uploads.payload_fields(
        "activity_name", "start_time_local", "duration", "calories"
    )
    return redeliveries.select(*EVENT_KEY, "failures", "last_attempt_id", *fields)


def upload_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads whose attempts have all failed, with their latest error."""
    dataset = Dataset(spark, data_dir)
    backlog = uploads.retry_backlog(dataset.table("upload_results"), dataset.ledger())
    return backlog.drop("last_attempt_id")


def sync_into_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the activity log into a store, add unsynced sessions and report the change per year."""
    dataset = Dataset(spark, data_dir)
    store = ActivityStore(spark, output_dir or new_scratch_path(spark, "store"))
    store.import_log(dataset.table("activity_log"))
    pending = dataset.stored_sessions(only_unsynced=True)
    return add_sessions_to_review(store, dataset.estimator().estimate(pending))


def pending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's queue of unsynced games and practices."""
    return sessions.order_sessions(
        Dataset(spark, data_dir).unsynced_sessions().drop("end_date")
    )


def calendar_entries_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 3, 1),
    end: date = date(2025, 3, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Return all calendar entries in a past date range as candidates for a backfill.

    New pages are added to the sync's interval index, and only periods in the range are read.
    """
    state = SyncState(spark, output_dir or new_scratch_path(spark, "sync"))
    indexed_entries = Dataset(spark, data_dir).filed_entries(state)
    events = sessions.events_in_range(
        indexed_entries, sessions.SyncRange.of(start, end)
    )
    return events.select(
        "page_id", "entry_no", *EVENT_KEY, "summary", "start_ts", "end_ts"
    ).distinct()


def rejected_calendar_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate session entries with invalid times so their owners can correct them."""
    rejected = sessions.rejected_entries(Dataset(spark, data_dir).entries())
    return rejected.distinct()


def calendar_event_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar event by the reason the sync includes or skips it."""
    dataset = Dataset(spark, data_dir)
    entries = calendar.parse_listed_events(
        calendar.deduplicate_pages(dataset.table("calendar_pages"))
    )
    return calendar_audit.classify_event_outcomes(entries, dataset.ledger())


def edited_synced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were rescheduled or renamed after being synced."""
    dataset = Dataset(spark, data_dir)
    return calendar_audit.edited_synced_events(dataset.entries(), dataset.ledger())


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent titles that match no keyword, for tuning the keyword list."""
    pages = Dataset(spark, data_dir).table("calendar_pages")
    return calendar_audit.frequent_unmatched_titles(
        calendar.extract_event_titles(pages)
    )


def calendar_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position in its listing, to find incomplete listings and orphan pages."""
    return page_chains(Dataset(spark, data_dir).table("calendar_pages"))


def monthly_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games and practices by athlete and month."""
    dataset = Dataset(spark, data_dir)
    return sessions.monthly_session_load(dataset.sessions(), dataset.ledger())


def sessions_already_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded activities that overlap each unsynced session, to detect double counting."""
    dataset = Dataset(spark, data_dir)
    return recorded_overlaps(
        dataset.stored_sessions(only_unsynced=True), dataset.activities()
    )


def session_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day body weight for each session, or the fixed fallback if there is none."""
    dataset = Dataset(spark, data_dir)
    with_weight = attach_weight(dataset.sessions(), dataset.weights())
    return with_weight.select(*EVENT_KEY, "local_date", "weight_kg", "used_fallback")


def session_weights_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest body weight as of each session, with the age of that reading."""
    dataset = Dataset(spark, data_dir)
    with_weight = attach_last_weight(dataset.sessions(), dataset.weights())
    return with_weight.select(
        *EVENT_KEY, "local_date", "weigh_date", "age_days", "weight_kg"
    )


def session_local_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's local start time and weight using per-athlete settings."""
    dataset = Dataset(spark, data_dir)
    settings = dataset.table("athlete_settings")
    with_settings = apply_athlete_settings(
        dataset.stored_sessions(), dataset.weights(), settings
    )
    return with_settings.select(
        *EVENT_KEY, "time_zone", "start_local", "weight_kg", "weight_source"
    )


def post_session_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean stress in the two hours after each session, and the resulting multiplier."""
    dataset = Dataset(spark, data_dir)
    with_stress = recovery.post_session_stress(
        dataset.stored_sessions(), dataset.table("stress_days")
    )
    return with_stress.select(
        *EVENT_KEY, "window_start_ms", "window_end_ms", *_STRESS_COLUMNS
    )


def post_session_stress_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-session stress from the end date's document only, matching earlier uploads."""
    dataset = Dataset(spark, data_dir)
    with_stress = recovery.post_session_stress(
        dataset.stored_sessions(), dataset.table("stress_days"), same_day=True
    )
    return with_stress.select(*EVENT_KEY, "end_date", *_STRESS_COLUMNS)


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's stress curve for the two hours after games and after practices."""
    dataset = Dataset(spark, data_dir)
    return recovery.recovery_curve(
        dataset.stored_sessions(), dataset.table("stress_days")
    )


def late_stress_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose multiplier changes due to stress data arriving after their listing."""
    dataset = Dataset(spark, data_dir)
    entries = calendar.extract_event_titles(dataset.table("calendar_pages"))
    responses = dataset.table("stress_days")
    return recovery.late_stress_corrections(
        dataset.stored_sessions(), entries, responses
    )


def stress_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each athlete's stress on active days, on the day after, and on other rest days."""
    dataset = Dataset(spark, data_dir)
    return recovery.stress_by_day_type(
        dataset.table("stress_days"), dataset.activities()
    )
