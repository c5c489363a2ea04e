"""Calendar sync: convert calendar events to upload payloads in an outbox and update the ledger."""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    exists,
    get,
    lit,
    unix_millis,
    zeroifnull,
)

from seasonbook.functions.times import TIME_BUCKET_BITS, MILLIS_PER_DAY
from seasonbook.operators.estimates import estimate_sessions, explain_sessions
from seasonbook.operators.recovery import with_recovery_window
from seasonbook.operators.sessions import (
    DEFAULT_RULES,
    SessionRules,
    SyncRange,
    events_in_range,
    find_sessions,
    rejected_entries,
    unsynced_events,
)
from seasonbook.operators.uploads import activity_payloads
from seasonbook.sources.weights import get_daily_weights
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import materialize, run_concurrently

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Estimator:
    """Lookup tables and rules for estimating session calories.

    If `settings` is given, each athlete's time zone and fallback weight apply. `stress_by_date` is
    used to look up responses by date rather than by sample timestamp.
    """

    weight_responses: DataFrame
    stress_responses: DataFrame
    rules: SessionRules = DEFAULT_RULES
    settings: DataFrame | None = None
    stress_by_date: DataFrame | None = None

    def estimate(self, sessions: DataFrame) -> DataFrame:
        weights = get_daily_weights(self.weight_responses)
        return estimate_sessions(
            sessions, weights, self.stress_responses, self.rules, self.settings
        )

    def explain(self, sessions: DataFrame) -> DataFrame:
        """Return the estimates with the source of each weight and multiplier."""
        by_date = (
            self.stress_responses
            if self.stress_by_date is None
            else self.stress_by_date
        )
        responses = (self.weight_responses, self.stress_responses, by_date)
        return explain_sessions(sessions, *responses, self.rules, self.settings)

    def around(self, sessions: DataFrame) -> "Estimator":
        """Return a copy with the lookup tables filtered to the sessions' time range.

        Triggers one small Spark job. A run usually covers a few days, so filtering avoids reading
        or shuffling years of responses.
        """
        bounds = (F.min(unix_millis("start_ts")), F.max("last_ms"))
        min_ms, max_ms = (
            with_recovery_window(sessions).agg(*map(zeroifnull, bounds)).first()
        )
        # In any time zone, the local date is at most a day away from the UTC date.
        epoch_days = (min_ms // MILLIS_PER_DAY - 1, max_ms // MILLIS_PER_DAY + 1)
        date_bounds = [date_from_unix_date(lit(day)) for day in epoch_days]
        has_sample_in_range = exists(
            "stress_values", lambda sample: get(sample, 0).between(min_ms, max_ms)
        )
        if "period" in self.stress_responses.columns:
            has_sample_in_range &= col("period").between(
                min_ms >> TIME_BUCKET_BITS, max_ms >> TIME_BUCKET_BITS
            )
        return replace(
            self,
            weight_responses=self.weight_responses.filter(
                col("weigh_date").between(*date_bounds)
            ),
            stress_responses=self.stress_responses.filter(has_sample_in_range),
            stress_by_date=self.stress_responses.filter(
                col("sample_date").between(*date_bounds)
            ),
        )


def sync_sessions(
    entries: DataFrame,
    estimator: Estimator,
    state: SyncState,
    *,
    start: date | None = None,
    end: date | None = None,
    now: datetime | None = None,
    dry_run: bool = False,
    earlier_ledger: DataFrame | None = None,
) -> "SyncRun":
    """Send unsynced sessions from `start` through `end`, defaulting to the week before `now`.

    A dry run finds the same sessions but does not modify `state`. `earlier_ledger` lists events
    that were uploaded by other means. Matching entries with invalid timestamps cannot be filtered
    by date range, so all of them are quarantined, once each.
    """
    sync_range = SyncRange.of(start, end, now)
    sessions = find_sessions(events_in_range(entries, sync_range), estimator.rules)
    if earlier_ledger is not None:
        sessions = unsynced_events(sessions, earlier_ledger)
    if dry_run:
        return SyncRun(_materialize_pending(sessions, state), estimator)
    tasks = [lambda: send_sessions(sessions, entries, estimator, state)]
    if earlier_ledger is not None:
        tasks.append(lambda: state.adopt(earlier_ledger))
    return run_concurrently(state.spark, *tasks)[0]


@dataclass(frozen=True)
class SyncRun:
    """The materialized `sessions` that a run sent, or that a dry run would have sent."""

    sessions: DataFrame
    estimator: Estimator

    def listing(self) -> DataFrame:
        """Return each session with its estimates and how they were derived."""
        return self.estimator.around(self.sessions).explain(self.sessions)

    def write_listing(self, state: SyncState) -> DataFrame:
        """Append the full listing to `state.listing` as a new batch and return the stored rows."""
        batch_dir = state.listing.folder(state.listing.append(self.listing()))
        stored_listing = state.listing.read_latest()
        _log.info("%d sessions listed in %s", stored_listing.count(), batch_dir)
        return stored_listing


def send_sessions(
    sessions: DataFrame, entries: DataFrame, estimator: Estimator, state: SyncState
) -> SyncRun:
    """Send the sessions that have not been sent yet and quarantine invalid entries."""

    def send_pending() -> SyncRun:
        state.record_sent()
        pending = _materialize_pending(sessions, state)
        if not pending.isEmpty():
            state.send(activity_payloads(estimator.around(pending).estimate(pending)))
        return SyncRun(pending, estimator)

    invalid_entries = rejected_entries(entries, estimator.rules)
    return run_concurrently(
        state.spark, send_pending, lambda: state.quarantine.add(invalid_entries)
    )[0]


def _materialize_pending(sessions: DataFrame, state: SyncState) -> DataFrame:
    return materialize(state.still_to_send(sessions), "pending")
