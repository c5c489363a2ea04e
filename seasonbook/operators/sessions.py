"""Extract basketball sessions from calendar listings.

Listings overlap, so an event usually appears many times, and its times or title may change between
listings. An entry qualifies if its title contains a keyword and its timestamps are valid. A session
is an event with at least one qualifying entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, trunc

from seasonbook.functions.calories import FALLBACK_KG
from seasonbook.functions.measures import SECONDS_PER_HOUR
from seasonbook.functions.times import (
    DEFAULT_TIME_ZONE,
    session_duration,
    to_local_time,
)
from seasonbook.functions.titles import (
    GAME_MARKERS,
    SESSION_KEYWORDS,
    contains_any,
    session_kind,
)
from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.intervals import INTERVAL_INDEX, may_overlap
from seasonbook.operators.rows import first_per_key
from seasonbook.operators.running import with_row_number

LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class SessionRules:
    """Configuration for session detection and estimation.

    With `same_day_stress`, only the stress document for the session's end date is used. This
    matches the behaviour of earlier uploads, but truncates the recovery window at midnight.
    """

    keywords: Sequence[str] = SESSION_KEYWORDS
    game_markers: Sequence[str] = GAME_MARKERS
    time_zone: str = DEFAULT_TIME_ZONE
    fallback_kg: float = FALLBACK_KG
    same_day_stress: bool = False

    def matches(self, title: Column) -> Column:
        return contains_any(title, self.keywords)


DEFAULT_RULES = SessionRules()


@dataclass(frozen=True)
class SyncRange:
    """The time range of events to sync."""

    start: datetime
    end: datetime

    @classmethod
    def of(
        cls,
        start: date | None = None,
        end: date | None = None,
        now: datetime | None = None,
    ) -> "SyncRange":
        """Build an inclusive range of full UTC days, or default to the week before `now`."""
        if start is None and end is None:
            now = now or datetime.now(UTC)
            if now.tzinfo is None:
                raise ValueError("now must have a time zone")
            return cls(now.astimezone(UTC) - LOOKBACK, now.astimezone(UTC))
        if start is None or end is None:
            raise ValueError("give both a start and an end date, or neither")
        if end < start:
            raise ValueError(f"the range ends on {end}, before it starts on {start}")
        return cls(
            datetime.combine(start, time.min, UTC),
            datetime.combine(end, time(23, 59, 59), UTC),
        )


def events_in_range(entries: DataFrame, sync_range: SyncRange) -> DataFrame:
    """Return the entries that overlap the range, including those still in progress at its end.

    If the interval index columns are present, they are used to prune the scan to periods near the
    range. Entries that end before they start are excluded.
    """
    if set(INTERVAL_INDEX) <= set(entries.columns):
        entries = entries.filter(may_overlap(sync_range.start, sync_range.end))
    start, end = col("start_ts"), col("end_ts")
    return entries.filter(
        (end > sync_range.start) & (start < sync_range.end) & (start <= end)
    )


def matching_entries(
    entries: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    return entries.filter(rules.matches(col("summary")))


def qualifying_entries(
    entries: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    return matching_entries(entries, rules).filter(col("timing") == "timed")


def rejected_entries(
    entries: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return matching entries with invalid times and the `reason`, excluding all-day entries."""
    invalid = matching_entries(entries, rules).filter(
        col("timing").isin("unreadable", "negative")
    )
    return invalid.drop("start_ts", "end_ts", *INTERVAL_INDEX).withColumnRenamed(
        "timing", "reason"
    )


def find_sessions(
    entries: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    as_first_listed: bool = False,
) -> DataFrame:
    """Return one row per session, with its kind, local start time and duration.

    Qualifying entries are deduplicated per event, keeping the first by start time, end time and
    title. With `as_first_listed`, the earliest `fetched_at` takes precedence over these.
    """
    order_by = ["start_ts", "end_ts", "summary", "end_text"]
    if as_first_listed:
        order_by.insert(0, "fetched_at")
    candidates = qualifying_entries(entries, rules).select(*EVENT_KEY, *order_by)
    start, end = col("start_ts"), col("end_ts")
    return first_per_key(candidates, EVENT_KEY, order_by).select(
        *EVENT_KEY,
        "summary",
        session_kind(col("summary"), rules.game_markers).alias("session_kind"),
        start,
        end,
        to_local_time(start, rules.time_zone).alias("start_local"),
        session_duration(start, end).alias("duration_s"),
        # This date uses the event's own UTC offset, which may differ from the local offset.
        substring("end_text", 1, 10).try_cast("date").alias("end_date"),
    )


def unsynced_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop events already recorded in the athlete's ledger."""
    return events.join(ledger.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_anti")


def mark_synced(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add an `is_synced` flag indicating whether each event is in the ledger."""
    synced = ledger.select(*EVENT_KEY).distinct().withColumn("is_synced", lit(True))
    return events.join(synced, EVENT_KEY, "left").fillna({"is_synced": False})


def order_sessions(sessions: DataFrame) -> DataFrame:
    """Add `queue_no`, a row number per athlete ordered by start time and event ID."""
    return with_row_number(sessions, ATHLETE_KEY, ["start_ts", "event_id"], "queue_no")


def monthly_session_load(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate session count, hours and unsynced count by athlete, local month and kind."""
    month_start = trunc(col("start_local").cast("date"), "month").alias("month_start")
    return (
        mark_synced(sessions, ledger)
        .groupBy(*ATHLETE_KEY, month_start, "session_kind")
        .agg(
            count("*").alias("sessions"),
            (F.sum("duration_s") / SECONDS_PER_HOUR).alias("hours"),
            count_if(~col("is_synced")).alias("unsynced"),
        )
    )
