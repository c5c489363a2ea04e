"""Audit which calendar events are synced or skipped, and which changes the sync misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    lit,
    struct,
    when,
)

from seasonbook.keys import EVENT_KEY
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules, mark_synced

# Entry stages, ordered from the earliest rejection to queued for sync.
STAGES = ("not_matched", "untimed", "unreadable", "negative", "pending")
MIN_TITLE_SHARE = 0.0075


def classify_event_outcomes(
    entries: DataFrame, ledger: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each event's `outcome`: `synced`, or else the furthest stage among its entries."""
    stages = lit(list(STAGES))
    timing = col("timing")
    stage = (
        when(~rules.matches(col("summary")), "not_matched")
        .when(timing == "timed", "pending")
        .otherwise(timing)
    )
    events = entries.groupBy(*EVENT_KEY).agg(
        element_at(stages, F.max(array_position(stages, stage)).cast("int")).alias(
            "outcome"
        ),
        count("*").alias("listings"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    outcome = when(col("is_synced"), "synced").otherwise(col("outcome"))
    return mark_synced(events, ledger).withColumn("outcome", outcome).drop("is_synced")


def edited_synced_events(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return synced events whose first and latest versions differ; edits are never resynced."""
    version = struct(
        "fetched_at", "page_id", "entry_no", "start_ts", "end_ts", "summary"
    )
    old, new = col("old"), col("new")
    same_start, same_end, same_title = (
        old[field].eqNullSafe(new[field]) for field in ("start_ts", "end_ts", "summary")
    )
    return (
        entries.groupBy(*EVENT_KEY)
        .agg(F.min(version).alias("old"), F.max(version).alias("new"))
        .filter(~(same_start & same_end & same_title))
        .join(ledger.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_semi")
        .select(
            *EVENT_KEY,
            (~(same_start & same_end)).alias("time_changed"),
            (~same_title).alias("title_changed"),
            old["start_ts"].alias("old_start_ts"),
            new["start_ts"].alias("new_start_ts"),
            new["end_ts"].alias("new_end_ts"),
            new["summary"].alias("new_summary"),
        )
    )


def frequent_unmatched_titles(
    entries: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    min_share: float = MIN_TITLE_SHARE,
) -> DataFrame:
    """Return titles that match no keyword and cover at least `min_share` of unmatched events.

    Counting distinct events requires a shuffle anyway, so exact counts cost no more than a sketch.
    """
    title = col("summary")
    counts = (
        entries.filter((title != "") & ~rules.matches(title))
        .groupBy(title)
        .agg(count_distinct(*EVENT_KEY).alias("event_count"))
    )
    unmatched_total = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumn("unmatched_total", unmatched_total).filter(
        col("event_count") >= col("unmatched_total") * min_share
    )
