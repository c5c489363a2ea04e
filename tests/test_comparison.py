from datetime import date

import pytest

from seasonbook.operators import comparison
from seasonbook.operators.comparison import YearPair
from tests.building import (
    activity,
    collect_as_dict,
    make_classified_activities,
    collect_sorted,
)
from tests.two_seasons import TWO_SEASONS

YEARS = YearPair(2024, 2025)


@pytest.fixture
def seasons(spark):
    new_athlete_activity = activity(
        "2025-06-01 10:00:00", kind="road_biking", athlete_id=2
    )
    return make_classified_activities(spark, [*TWO_SEASONS, new_athlete_activity])


def test_year_pair_rejects_identical_years():
    with pytest.raises(ValueError, match="itself"):
        YearPair(2024, 2024)


def test_deltas(seasons):
    deltas_df = comparison.year_deltas(seasons, YEARS)
    assert collect_as_dict(
        deltas_df, "metric", "value_1", "value_2", "delta_label"
    ) == {
        "hours": (10, 2.5, "-75.0%"),
        "activities": (6, 3, "-50.0%"),
        "distance_km": (150, 50, "-66.7%"),
        "elevation_m": (1400, 200, "-85.7%"),
        "calories": (6300, 1500, "-76.2%"),
        "rest_days": (361, 362, "+0.3%"),
        "longest_active_streak": (3, 2, "-33.3%"),
        "longest_off_streak": (305, 302, "-1.0%"),
    }


def test_deltas_allow_later_year_as_baseline(seasons):
    deltas_df = comparison.year_deltas(seasons, YearPair(2025, 2024), ["hours"])
    assert collect_sorted(deltas_df) == [(1, "hours", 2.5, 10, 300, "+300.0%")]


def test_excludes_athletes_with_only_one_year(seasons):
    eligibility_df = comparison.comparable_athletes(seasons, YEARS)
    assert collect_sorted(eligibility_df) == [
        (1, 6, 3, True, None),
        (2, 0, 1, False, 2024),
    ]
    assert collect_sorted(comparison.ride_progression(seasons, YEARS), "seq") == [
        (1,),
        (2,),
        (7,),
    ]


def test_top_sports_rank_by_both_years_and_skip_empty_metrics(seasons):
    top_sports_df = comparison.yoy_top_sports(seasons, YEARS)
    ranked_sports = [
        sport
        for _, sport in collect_sorted(
            top_sports_df.filter("metric = 'hours'"), "sport_rank", "sport"
        )
    ]
    assert ranked_sports == ["Cycling", "Running", "Basketball", "Other", "Strength"]
    assert collect_as_dict(
        top_sports_df.filter("sport = 'Strength'"), "metric", "value_2", "delta_pct"
    ) == {
        "hours": (0.5, None),
        "activities": (1, None),
        "mean_hours": (0.5, None),
    }


def test_monthly_volume_has_every_month(seasons):
    hours_by_month = collect_as_dict(
        comparison.monthly_volume(seasons, YEARS), "month_name", "hours_1", "hours_2"
    )
    active_months = {
        month: hours for month, hours in hours_by_month.items() if hours != (0, 0)
    }
    assert len(hours_by_month) == 12
    assert active_months == {
        "Jan": (7.75, 0),
        "Feb": (0.75, 0),
        "Mar": (0, 2.5),
        "Dec": (1.5, 0),
    }


@pytest.mark.parametrize(("horizon", "hours"), [(365, 8.5), (366, 10.0)])
def test_cumulative_hours_include_day_366_only_within_horizon(seasons, horizon, hours):
    cumulative_df = comparison.cumulative_hours(seasons, YEARS, horizon)
    assert collect_sorted(cumulative_df, "day_of_year", "cumulative_1", "cumulative_2")[
        -1
    ] == (horizon, hours, 2.5)


@pytest.mark.parametrize(
    ("other", "shares"),
    [("merge", [15, 60, 10, 15, 0]), ("overwrite", [16.22, 64.86, 2.70, 16.22, 0])],
)
def test_mix_shift(seasons, other, shares):
    mix_rows = collect_sorted(comparison.sport_mix_shift(seasons, YEARS, other=other))
    assert [row[2] for row in mix_rows] == [
        "Basketball",
        "Cycling",
        "Other",
        "Running",
        "Strength",
    ] * 2
    assert [row[4] for row in mix_rows] == pytest.approx(
        [*shares, 0, 40, 0, 40, 20], abs=0.005
    )


def test_mix_shift_rejects_unknown_mode(seasons):
    with pytest.raises(ValueError, match="merge"):
        comparison.sport_mix_shift(seasons, YEARS, other="drop")


def test_leap_day_cutoff_clamps_to_february_28_in_baseline_year(spark):
    start_times = ["2023-02-28 10:00:00", "2023-03-01 10:00:00", "2024-02-29 10:00:00"]
    ytd_df = comparison.year_to_date(
        make_classified_activities(spark, map(activity, start_times)),
        YearPair(2023, 2024),
    )
    assert collect_sorted(ytd_df) == [
        (1, date(2024, 2, 29), 1, 1, 1.0, 1.0, 58, 59, 0.0)
    ]
