from datetime import date

import pytest
from pyspark.sql import functions as F

from seasonbook.operators import (
    consistency,
    energy,
    heatmap,
    records,
    sports,
    summary,
    totals,
)
from seasonbook.reports.review import format_summary_metrics
from tests.building import (
    activity,
    collect_as_dict,
    make_classified_activities,
    collect_sorted,
)
from tests.two_seasons import TWO_SEASONS


@pytest.fixture
def seasons(spark):
    return make_classified_activities(spark, TWO_SEASONS)


@pytest.fixture
def leap_year(seasons):
    return seasons.filter("log_year = 2024")


def test_annual_totals(seasons):
    assert collect_sorted(totals.annual_totals(seasons)) == [
        (1, 2024, 6, 10.0, 150.0, 1400.0, 6300.0),
        (1, 2025, 3, 2.5, 50.0, 200.0, 1500.0),
    ]


def test_consistency_counts_breaks_at_year_boundaries(seasons):
    assert collect_sorted(consistency.training_consistency(seasons)) == [
        (1, 2024, 5, 361, 3, 305),
        (1, 2025, 3, 362, 2, 302),
    ]


def test_highlight_ties_resolve_to_earlier_row(seasons):
    highlights = collect_sorted(records.season_highlights(seasons), "log_year", "seq")
    assert highlights == [(2024, 2)] * 3 + [(2025, 7)] * 3


def test_fastest_ride_minimum_distance_is_inclusive(seasons):
    assert collect_sorted(records.fastest_ride(seasons)) == [
        (1, 2024, 1, date(2024, 1, 1), 50, 25.2, 2)
    ]
    assert collect_as_dict(
        records.fastest_ride(seasons, min_km=40), "log_year", "seq"
    ) == {2024: 1, 2025: 7}


def test_null_metrics_produce_only_calorie_highlight(spark):
    null_metrics_df = make_classified_activities(
        spark, [activity("2024-05-01 10:00:00", None)]
    )
    assert collect_as_dict(
        records.season_highlights(null_metrics_df), "highlight", "record_value"
    ) == {"most_calories": 0}


def test_minor_sports_are_grouped_as_other(leap_year):
    shares = collect_as_dict(
        sports.sport_distribution(leap_year), "sport", "sport_rank", "share_pct"
    )
    assert shares == {
        "Cycling": (1, 60),
        "Basketball": (2, 15),
        "Running": (3, 15),
        "Other": (4, 10),
    }


def test_sport_at_exactly_five_percent_is_not_grouped_as_other(spark):
    rows = [
        activity("2024-05-01 01:00:00", 19 * 3600),
        activity("2024-05-02 10:00:00", kind="hiking"),
    ]
    hours = collect_as_dict(
        sports.sport_distribution(make_classified_activities(spark, rows)),
        "sport",
        "hours",
    )
    assert hours == {"Running": 19, "Walking/Hiking": 1}


def test_null_duration_counts_as_zero_in_mean(spark):
    rows = [
        activity("2024-05-01 10:00:00", 3600),
        activity("2024-05-02 10:00:00", None),
    ]
    metrics_df = sports.sport_year_metrics(make_classified_activities(spark, rows))
    assert collect_sorted(metrics_df, "activities", "hours", "mean_hours") == [
        (2, 1.0, 0.5)
    ]


def test_calorie_trend_starts_with_partial_window(leap_year):
    trend = collect_as_dict(
        energy.calorie_trend(leap_year), "calendar_date", "trend_14d"
    )
    january_values = [trend[date(2024, 1, day)] for day in (1, 2, 3, 14, 15)]
    assert len(trend) == 366
    assert january_values == pytest.approx(
        [3450, 3950, 3883.33, 2757.14, 2685.71], abs=0.005
    )


def test_calorie_trend_accepts_custom_window_and_resting_rate(leap_year):
    trend = collect_as_dict(
        energy.calorie_trend(leap_year, days=2, resting=2000),
        "calendar_date",
        "trend_2d",
    )
    assert [trend[date(2024, 1, day)] for day in range(1, 6)] == [
        3000,
        3500,
        3650,
        2650,
        2000,
    ]


def test_heatmap_includes_hours_past_year_end(leap_year):
    heatmap_df = heatmap.time_of_week_heatmap(leap_year.filter("seq IN (1, 6)"))
    assert heatmap_df.count() == 168
    assert collect_sorted(
        heatmap_df.filter("hours > 0"), "weekday_name", "hour_of_day", "hours"
    ) == [
        ("Mon", 10, 0.5),
        ("Mon", 11, 1.0),
        ("Mon", 12, 0.5),
        ("Tue", 23, 0.5),
        ("Wed", 0, 1.0),
    ]


def test_split_by_hour_preserves_duration_with_bounded_row_count(spark):
    durations = [0.000001, 1, 3600, 604_799, 604_800, 604_801, 3e9, 1e300]
    rows = [
        activity("2024-05-05 23:59:59.5", float(seconds))
        for seconds in [*durations, 0, -5]
    ]
    grouped_segments = heatmap.split_by_hour(
        make_classified_activities(spark, rows)
    ).groupBy("duration")
    segment_totals = collect_sorted(
        grouped_segments.agg(F.sum("micros") / 1e6, F.count("*"))
    )
    assert [seconds for _, seconds, _ in segment_totals] == pytest.approx(
        durations, rel=1e-12
    )
    assert max(count for _, _, count in segment_totals) == 169


def test_box_plot(spark):
    daily_calories = [100, 200, 300, 400, 500, 5000, 0]
    rows = [
        activity(f"2024-05-0{day} 10:00:00", calories=kcal)
        for day, kcal in enumerate(daily_calories, 1)
    ]
    box_plot_df = energy.daily_calorie_distribution(
        make_classified_activities(spark, rows)
    )
    assert collect_sorted(box_plot_df) == [
        (1, 2024, 6, 225, 350, 475, 100, 500, [5000])
    ]


def test_box_plot_whisker_is_clamped_to_quartile(spark):
    daily_calories = [100, 100, 100, 900]
    rows = [
        activity(f"2024-05-0{day} 10:00:00", calories=kcal)
        for day, kcal in enumerate(daily_calories, 1)
    ]
    box_plot_df = energy.daily_calorie_distribution(
        make_classified_activities(spark, rows)
    )
    assert collect_sorted(box_plot_df, "q3", "whisker_high", "outliers") == [
        (300, 300, [900])
    ]


def test_format_summary_metrics(leap_year):
    assert collect_sorted(format_summary_metrics(summary.year_summary(leap_year)))[0][
        2:
    ] == (
        "10.0 h",
        "150 km",
        "1400 m",
        "6,300 kcal",
        "4.0 h on 01/02 (Cycling)",
        "80.0 km on 01/02 (Cycling)",
        "2000 kcal in a single session on 01/02",
        "25.2 km/h avg over 50.0 km on 01/01",
    )
