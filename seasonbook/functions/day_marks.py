"""A year's active days encoded as a string of 365 or 366 flags, `1` for active and `0` for rest.

The flags are aggregated into a bitmap of six 61-bit words. This fixed-size aggregate supports
partial aggregation before the shuffle, is unaffected by duplicates and arrival order, and can be
used as streaming state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bit_or,
    call_function,
    concat,
    flatten,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from seasonbook.functions.times import days_in_year

ACTIVE = "1"
REST = "0"

_BITMAP_WORDS = 6
_DAYS_PER_WORD = 61


def collect_day_flags(day_no: Column, year: Column) -> Column:
    """Aggregate a group's day numbers into a flag string. `year` must be a grouping column."""
    word_index = ((day_no - 1) / _DAYS_PER_WORD).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(-day_no, _DAYS_PER_WORD))
    words = [
        bit_or(when(word_index == i, bit).otherwise(0)) for i in range(_BITMAP_WORDS)
    ]
    flags = concat(*(lpad(F.bin(word), _DAYS_PER_WORD, REST) for word in words))
    return left(flags, days_in_year(year))


def day_flags_from_counts(daily_counts: Column) -> Column:
    """Convert an array of daily activity counts to a flag string."""
    flags = transform(
        daily_counts, lambda count: when(count > 0, ACTIVE).otherwise(REST)
    )
    return array_join(flags, "")


def run_positions(flags: Column) -> Column:
    """Return each day's position (`run_day`) in its streak or break, with the `run_length`."""

    def expand(length: Column) -> Column:
        days = sequence(lit(1), length)
        return transform(
            days, lambda n: struct(n.alias("run_day"), length.alias("run_length"))
        )

    runs = regexp_extract_all(flags, lit(f"{ACTIVE}+|{REST}+"), 0)
    return flatten(transform(transform(runs, F.length), expand))


def active_days(flags: Column) -> Column:
    return F.length(replace(flags, lit(REST)))


def rest_days(flags: Column) -> Column:
    return F.length(replace(flags, lit(ACTIVE)))


def longest_active_streak(flags: Column) -> Column:
    return F.length(array_max(split(flags, f"{REST}+")))


def longest_off_streak(flags: Column) -> Column:
    """Return the length of the longest break, including those at the start and end of the year."""
    return F.length(array_max(split(flags, f"{ACTIVE}+")))


def last_active_day(flags: Column) -> Column:
    """Return the day number of the last active day, or 0 if there is none."""
    return F.length(_trim_trailing_rest_days(flags))


def latest_streak(flags: Column) -> Column:
    """Return the length of the streak that ends on the last active day."""
    return F.length(substring_index(_trim_trailing_rest_days(flags), REST, -1))


def _trim_trailing_rest_days(flags: Column) -> Column:
    return rtrim(flags, lit(REST))
