"""Score event titles against the ledger to find likely errors in the session keyword list.

The ledger only has positive examples: an absent event may simply not have been synced yet. Each
feature is therefore scored by its events' sync rate, relative to the baseline rate of all keyword
matches. A score of 1 equals the baseline and 0 means never synced. A title is scored on two
independent features:

* its words, ignoring case, accents and spacing;
* its events' time slots: weekday or weekend, start hour, and duration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
    try_divide,
    weekday,
    when,
)

from seasonbook.functions.times import session_duration
from seasonbook.keys import EVENT_KEY
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.rows import first_per_key, last_per_key
from seasonbook.operators.sessions import DEFAULT_RULES, SessionRules, mark_synced
from seasonbook.workspace import materialize

SCORE_THRESHOLD = 0.5

# Smoothing for word scores: a pseudo-count of titles with a score of zero.
_WORD_PRIOR = 10
# Smoothing for time scores: a pseudo-count of events that agree with the keywords.
_TIME_PRIOR = 5
_WORD_PATTERN = r"\(\p{L}+\)|\p{L}+|\p{So}"


def suggest_session_titles(
    entries: DataFrame, ledger: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return timed events for which the keywords and the ledger-based scores disagree.

    `missed` events match no keyword but have words or times typical of sessions. `doubtful` events
    match a keyword, but their title's time slots are atypical of sessions. `telling_word` is the
    title's most predictive word. A renamed event is scored under each of its titles. The result is
    empty if no events have been synced.
    """
    events = materialize(mark_synced(_first_listings(entries), ledger), "events")
    matches_keyword = rules.matches(col("summary"))
    is_synced = col("is_synced").cast("int")
    baseline_rate = events.filter(matches_keyword).agg(avg(is_synced)).first()[0]
    titles = materialize(
        _aggregate_title_scores(events, try_divide(is_synced, lit(baseline_rate))),
        "titles",
    )

    event_count, word_score, time_score = map(
        col, ("title_events", "word_score", "time_score")
    )
    smoothed_sum = (
        col("slot_score") * event_count + matches_keyword.cast("int") * _TIME_PRIOR
    )
    is_missed = ~matches_keyword & (greatest(word_score, time_score) >= SCORE_THRESHOLD)
    is_doubtful = matches_keyword & (time_score < SCORE_THRESHOLD)
    suggestions = (
        titles.filter(col("title_score").isNotNull())
        .join(_select_predictive_words(titles), "summary", "left")
        .fillna({"word_score": 0.0})
        .withColumn("time_score", smoothed_sum / (event_count + _TIME_PRIOR))
        .withColumn(
            "suggestion", when(is_missed, "missed").when(is_doubtful, "doubtful")
        )
        .filter(col("suggestion").isNotNull())
    )
    return events.join(prepare_for_skew_join(suggestions), "summary").select(
        *EVENT_KEY,
        "summary",
        "suggestion",
        "is_synced",
        event_count,
        "telling_word",
        word_score,
        time_score
    )


def _first_listings(entries: DataFrame) -> DataFrame:
    """Return one row per timed event and title, with its first-seen `slot` in event-local time."""
    half_hours = floor(session_duration(col("start_ts"), col("end_ts")) / 1800)
    slot = concat_ws(
        " ",
        weekday(substring("start_text", 1, 10).try_cast("date")) >= 5,
        substring("start_text", 12, 2),
        least(half_hours, lit(12)),
    )
    order_columns = ["fetched_at", "page_id", "entry_no"]
    timed_entries = entries.filter(
        (col("timing") == "timed") & col("summary").isNotNull()
    )
    listings = timed_entries.select(
        *EVENT_KEY, *order_columns, "summary", slot.alias("slot")
    )
    return first_per_key(listings, [*EVENT_KEY, "summary"], order_columns).drop(
        *order_columns
    )


def _aggregate_title_scores(events: DataFrame, event_score: Column) -> DataFrame:
    """Compute each title's event count, mean event score and event-weighted mean slot score."""
    event_count = F.sum("events")
    mean_score = F.sum("score") / event_count
    title_slot_stats = events.groupBy("summary", "slot").agg(
        count("*").alias("events"), F.sum(event_score).alias("score")
    )
    slot_scores = title_slot_stats.groupBy("slot").agg(mean_score.alias("slot_score"))
    return (
        title_slot_stats.join(prepare_for_skew_join(slot_scores), "slot")
        .groupBy("summary")
        .agg(
            event_count.alias("title_events"),
            mean_score.alias("title_score"),
            (F.sum(col("slot_score") * col("events")) / event_count).alias(
                "slot_score"
            ),
        )
    )


def _select_predictive_words(titles: DataFrame) -> DataFrame:
    """Assign each title one word, scored by the smoothed mean of all titles assigned to that word.

    Titles are weighted equally, so a frequent missed title cannot dominate its word's score. Of a
    title's words that reach `SCORE_THRESHOLD`, the one found in the most titles is chosen. Words
    are then rescored on their assigned titles only. This discounts incidental words such as place
    names, which only score well because they co-occur with a more predictive word.
    """
    normalized_title = regexp_replace(
        translate(lower("summary"), "äöü", "aou"), r"\p{M}|(?<=\()\s+|\s+(?=\))", ""
    )
    words = array_distinct(regexp_extract_all(normalized_title, lit(_WORD_PATTERN), 0))
    title_words = titles.select(
        "summary", "title_score", explode(words).alias("telling_word")
    )

    def with_word_scores(df: DataFrame) -> DataFrame:
        score = F.sum("title_score") / (count("*") + _WORD_PRIOR)
        scores = df.groupBy("telling_word").agg(
            score.alias("word_score"),
            when(score >= SCORE_THRESHOLD, count("*")).alias("spread"),
        )
        return df.join(prepare_for_skew_join(scores), "telling_word")

    best_words = last_per_key(
        with_word_scores(title_words),
        ["summary"],
        ["spread", "word_score", "telling_word"],
    )
    return with_word_scores(best_words.select(title_words.columns)).select(
        "summary", "telling_word", "word_score"
    )
