import math

import pytest

from seasonbook.operators import activities
from seasonbook.operators.rows import union_by_name
from tests.building import LABELS, activity, collect_as_dict, make_df, collect_sorted


def test_every_input_row_is_either_accepted_or_rejected(spark, odd_rows):
    raw_df = make_df(spark, "activity_log", odd_rows["activity_log"])
    rejected_df = activities.rejected_activities(raw_df)
    accepted_df = activities.normalize_activities(raw_df)
    assert sorted(
        collect_sorted(accepted_df, "seq") + collect_sorted(rejected_df, "seq")
    ) == collect_sorted(raw_df, "seq")
    assert rejected_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert set(collect_sorted(rejected_df, "reason")) == {("unreadable_start",)}


def test_missing_measures_default_to_zero_but_nan_duration_becomes_null(spark):
    raw_df = make_df(
        spark,
        "activity_log",
        [activity("2024-05-01 10:00:00", math.nan, calories=math.nan)],
    )
    columns = ("sport", "duration_hours", "distance_km", "calories")
    assert collect_sorted(activities.normalize_activities(raw_df), *columns) == [
        ("Running", None, 0, 0)
    ]
    missing_columns_df = raw_df.drop("duration", "distance", "activity_type")
    assert collect_sorted(
        activities.normalize_activities(missing_columns_df), *columns
    ) == [("Other", 0, 0, 0)]


def test_missing_start_time_column_raises(spark):
    with pytest.raises(ValueError, match="start_time_local"):
        activities.clean_activities(
            make_df(spark, "activity_log", []).drop("start_time_local")
        )


@pytest.mark.parametrize("form", ["dictionary", "short table", "long table"])
def test_sport_lookup_requires_exact_key_match(spark, form):
    expected = {
        "cycling": "Commuting (Bike)",
        "gravel_cycling": "Cycling",
        "Running": "Other",
        "running ": "Other",
        None: "Other",
    }
    raw_df = make_df(
        spark,
        "activity_log",
        [activity("2024-05-01 10:00:00", kind=k) for k in expected],
    )
    extra_labels = [{"type_key": f"key {i}", "sport": "Rare"} for i in range(100)]
    labels = {
        "dictionary": activities.SPORT_LABELS,
        "short table": make_df(spark, "sport_labels", LABELS),
        "long table": make_df(spark, "sport_labels", extra_labels + LABELS),
    }[form]
    labelled_df = activities.classify_sport(activities.clean_activities(raw_df), labels)
    assert collect_as_dict(labelled_df, "type_key", "sport") == expected


def test_empty_lookup_table_defaults_sport_to_other(spark):
    raw_df = make_df(spark, "activity_log", [activity("2024-05-01 10:00:00")])
    normalized_df = activities.normalize_activities(
        raw_df, make_df(spark, "sport_labels", [])
    )
    assert collect_sorted(normalized_df, "sport") == [("Other",)]


def test_log_years_can_be_assigned_unioned_and_filtered(spark):
    raw_df = make_df(
        spark, "activity_log", [activity("2023-12-31 23:00:00", distance=5.0)]
    ).drop("log_year")
    explicit_year_df = activities.with_log_year(raw_df.drop("distance"), 2024)
    unioned_df = union_by_name(
        activities.with_log_year(raw_df), explicit_year_df, explicit_year_df
    )
    assert collect_sorted(unioned_df, "log_year", "distance") == [
        (2023, 5.0),
        (2024, None),
        (2024, None),
    ]

    labelled_df = activities.classify_sport(activities.clean_activities(unioned_df))
    assert (
        activities.filter_activities(
            labelled_df, years=[2024], sports=["Running"]
        ).count()
        == 2
    )
    assert activities.filter_activities(labelled_df, sports=["Cycling"]).isEmpty()
