"""Formatting of numbers, times and deltas for reports and payloads."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    dayofmonth,
    get,
    hour,
    lit,
    lpad,
    minute,
    month,
    replace,
    second,
    when,
    year,
)

from seasonbook.functions.measures import percent_delta

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Templates for `format_time`: report highlights, the sync preview and upload payloads.
MONTH_DAY = "{month}/{day}"
PREVIEW_TIME = "{day}.{month}.{year} {hour}:{minute}"
PAYLOAD_TIME = "{year}-{month}-{day}T{hour}:{minute}:{second}.000"

# The delta label used whenever the base is zero, even if the new value is also zero.
ZERO_BASE_LABEL = "+∞%"

_TIME_FIELDS = {
    "year": (year, 4),
    "month": (month, 2),
    "day": (dayofmonth, 2),
    "hour": (hour, 2),
    "minute": (minute, 2),
    "second": (second, 2),
}


def fill(template: str, **values: Column) -> Column:
    """Render a template, replacing each `{name}` with the given value or else the named column.

    The result is null if any value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)


def format_metric(
    value: Column, digits: int | Column = 0, grouped: bool | Column = False
) -> Column:
    """Format a number with fixed decimals, rounding the exact double value half to even.

    `format_string` is not used because it rounds the double's shortest decimal representation,
    so it prints 0.35, whose exact value is slightly lower, as 0.4.
    """
    text = call_function("format_number", value, lit(digits))
    return when(lit(grouped), text).otherwise(replace(text, lit(",")))


def delta_label(base: Column, value: Column) -> Column:
    """Format the percent change to one decimal, with a plus sign if it is positive."""
    delta = percent_delta(base, value)
    sign = when(delta > 0, "+").otherwise("")
    return coalesce(
        concat(sign, format_metric(delta, 1), lit("%")), lit(ZERO_BASE_LABEL)
    )


def format_time(time: Column, template: str) -> Column:
    """Format a wall-clock time or date with a template, regardless of the session time zone."""
    fields = {
        name: lpad(extract(time).cast("string"), width, "0")
        for name, (extract, width) in _TIME_FIELDS.items()
        if name in template
    }
    return fill(template, **fields)


def month_name(month_no: Column) -> Column:
    return _lookup_name(MONTH_NAMES, month_no - 1)


def weekday_name(weekday_no: Column) -> Column:
    return _lookup_name(WEEKDAY_NAMES, weekday_no)


def _lookup_name(names: Sequence[str], index: Column) -> Column:
    return get(lit(list(names)), index)
