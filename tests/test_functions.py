import math
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from seasonbook.functions import calories, formatting, measures, times, titles
from tests.building import utc

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, *columns):
    """Apply a column function to lists of values, keeping their order."""
    table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
    result_df = spark.createDataFrame(table).select(
        column_fn(*map(col, table.column_names))
    )
    return result_df.toArrow().column(0).to_pylist()


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Pacific/Apia"])
def test_wall_clock_times_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    raw_timestamps = [
        "2024-03-31 02:30:00",
        "2011-12-30T12:00:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    parsed = [datetime.fromisoformat(text) for text in raw_timestamps]
    micros = [(ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in parsed]

    def format_payload_time(ts):
        return formatting.format_time(ts, formatting.PAYLOAD_TIME)

    def parse_and_evaluate(column_fn):
        return evaluate(
            spark, lambda text: column_fn(times.parse_local_time(text)), raw_timestamps
        )

    assert evaluate(spark, times.parse_local_time, raw_timestamps) == parsed
    assert parse_and_evaluate(times.wall_clock_micros) == micros
    assert parse_and_evaluate(format_payload_time) == [
        f"{ts:%Y-%m-%dT%H:%M:%S}.000" for ts in parsed
    ]
    assert parse_and_evaluate(lambda ts: times.calendar_parts(ts)["hour_of_day"]) == [
        2,
        12,
        23,
    ]
    assert parse_and_evaluate(lambda ts: times.calendar_parts(ts)["weekday_no"]) == [
        6,
        4,
        2,
    ]


def test_parse_instant_requires_utc_offset(spark):
    equivalent_inputs = [
        "2025-01-10T23:30:00Z",
        "2025-01-11T05:00:00.000+05:30",
        "2025-01-10T18:30:00-05:00",
    ]
    invalid_inputs = [
        "2025-01-10T23:30:00",
        "2025-01-10T23:30:00+0100",
        "2025-02-30T10:00:00Z",
        "",
    ]
    assert (
        evaluate(spark, times.parse_instant, equivalent_inputs)
        == [utc("2025-01-10 23:30")] * 3
    )
    assert evaluate(spark, times.parse_instant, invalid_inputs) == [None] * 4


@FEW_EXAMPLES
@given(st.lists(st.datetimes(datetime(1971, 1, 1), datetime(2037, 1, 1)), min_size=50))
def test_local_time_matches_zoneinfo(spark, timestamps):
    dst_edge_cases = [
        utc("2024-10-27 00:30"),
        utc("2024-10-27 01:30"),
        utc("2024-03-31 01:00"),
    ]
    instants = [utc(ts.isoformat()) for ts in timestamps] + dst_edge_cases
    berlin_times = [
        instant.astimezone(ZoneInfo("Europe/Berlin")) for instant in instants
    ]
    expected = [ts.replace(tzinfo=None) for ts in berlin_times]
    assert evaluate(spark, times.to_local_time, instants) == expected


def test_is_time_zone_accepts_only_exact_iana_names(spark):
    valid_zones = ["Asia/Kolkata", "UTC", "Etc/GMT+5", "EST", "GMT-0"]
    invalid_zones = [
        "europe/berlin",
        " UTC",
        "+01:00",
        "PST",
        "GMT+2",
        "SystemV/EST5",
        "Mars/Base",
        "",
    ]
    results = evaluate(
        spark, lambda name: times.is_time_zone(spark, name), valid_zones + invalid_zones
    )
    assert results == [True] * len(valid_zones) + [False] * len(invalid_zones)
    assert all(
        evaluate(
            spark,
            times.to_local_time,
            [utc("2025-01-01")] * len(valid_zones),
            valid_zones,
        )
    )


@FEW_EXAMPLES
@given(st.lists(st.floats(-1e12, 1e12), min_size=50))
def test_number_formatting_matches_python(spark, numbers):
    numbers = numbers + [step / 20 for step in range(-400, 400)] + [-0.0, 1234567.5]

    def format_both_styles(value):
        return array(
            formatting.format_metric(value, 1), formatting.format_metric(value, 0, True)
        )

    assert evaluate(spark, format_both_styles, numbers) == [
        [f"{n:.1f}", f"{n:,.0f}"] for n in numbers
    ]


def test_delta_labels(spark):
    cases = {
        (0.0, 0.0): "+∞%",
        (0.0, 4.0): "+∞%",
        (5.0, 5.0): "0.0%",
        (5.0, 0.0): "-100.0%",
        (10000.0, 9999.0): "-0.0%",
        (10000.0, 10001.0): "+0.0%",
        (1.0, 21.0): "+2000.0%",
    }
    assert evaluate(spark, formatting.delta_label, *zip(*cases)) == list(cases.values())


@FEW_EXAMPLES
@given(st.lists(st.floats(allow_nan=False), min_size=100))
def test_magnitude_is_monotonic(spark, numbers):
    bins = evaluate(spark, measures.magnitude, sorted([*numbers, -math.inf, math.inf]))
    assert bins == sorted(bins)


def test_keywords_match_literally(spark):
    matching = [
        "🏀",
        "Basketballtraining",
        "Sales Training",
        "A (Heim)",
        "B (Auswärts)",
    ]
    non_matching = [
        "Krafttraining",
        "basketball",
        "Heim",
        "(Auswa\N{COMBINING DIAERESIS}rts)",
        "",
        None,
    ]

    def has_session_keyword(title):
        return titles.contains_any(title, titles.SESSION_KEYWORDS)

    assert (
        evaluate(spark, has_session_keyword, matching + non_matching)
        == [True] * 5 + [False] * 6
    )
    assert (
        evaluate(spark, titles.session_kind, matching)
        == ["TRAINING"] * 3 + ["SPIEL"] * 2
    )


def test_weights_above_300_are_treated_as_grams(spark):
    readings = ["85000", "85.5", "300", "301", "0", "80,5", "8e1", "NaN", " 80", ".5"]

    def parse_weight_kg(text):
        return calories.normalize_weight(calories.parse_weight(text))

    assert (
        evaluate(spark, parse_weight_kg, readings)
        == [85, 85.5, 300, 0.301, 0] + [None] * 5
    )


def test_multiplier_tier_lower_bounds_are_exclusive(spark):
    stress_means = [70.01, 70.0, 55.01, 55.0, 40.01, 40.0, 25.01, 25.0]
    expected = [1.2, 1.1, 1.1, 1.0, 1.0, 0.9, 0.9, 0.8]
    assert (
        evaluate(spark, calories.intensity_multiplier, [10] * 8, stress_means)
        == expected
    )
    assert (
        evaluate(spark, calories.intensity_multiplier, [9, 0, None], [99.0, None, None])
        == [1] * 3
    )
