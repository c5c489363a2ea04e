"""A time interval index that uses two partition columns to prune range queries.

Partitioning by start time alone gives an overlap query no lower bound, because a long event may
have started at any earlier time; partitioning by end time gives no upper bound. Intervals are
therefore first bucketed into length classes, each sixteen times the previous one. An overlapping
interval starts at most its class's maximum length before the range, which bounds its start `period`
on both sides. Longer classes use longer periods, so a query scans few partitions per class.
"""

import operator
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, unix_millis, when

INTERVAL_INDEX = ["length_class", "period"]
INTERVAL_INDEX_SCHEMA = "length_class INT, period BIGINT"

# Intervals in a class are shorter than 2^bits milliseconds: 37 hours, 25 days, 13 months, and so
# on, up to over ten thousand years. A class's period length equals the next class's upper bound.
_STEP_BITS = 4
_LENGTH_BITS = range(27, 52, _STEP_BITS)


def interval_index(start: Column, end: Column) -> dict[str, Column]:
    """Return the index columns for an interval between timestamps; null unless `start <= end`."""
    start_ms = unix_millis(start)
    length_ms = when(start <= end, unix_millis(end) - start_ms)
    length_class = sum(
        (length_ms >= 1 << bits).cast("int") for bits in _LENGTH_BITS[:-1]
    )
    period_bits = _LENGTH_BITS.start + _STEP_BITS * (length_class + 1)
    period = call_function("shiftright", start_ms, period_bits)
    return dict(zip(INTERVAL_INDEX, (length_class, period)))


def may_overlap(start: datetime, end: datetime) -> Column:
    """Return a partition filter that keeps every interval that may overlap the inclusive range."""
    start_ms, end_ms = map(_epoch_millis, (start, end))
    length_class, period = map(col, INTERVAL_INDEX)

    def is_candidate_period(bits: int) -> Column:
        period_bits = bits + _STEP_BITS
        return period.between(
            start_ms - (1 << bits) >> period_bits, end_ms >> period_bits
        )

    predicates = (
        (length_class == class_index) & is_candidate_period(bits)
        for class_index, bits in enumerate(_LENGTH_BITS)
    )
    return reduce(operator.or_, predicates)


def _epoch_millis(instant: datetime) -> int:
    return (instant - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)
