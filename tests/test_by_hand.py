"""Small made-up cases whose results were worked out by hand, without the SQL definitions."""

import math
from datetime import date, datetime, timedelta

import pytest

from seasonbook.queries import comparison, history, ingestion, live, review, sessions
from tests.building import (
    activity,
    make_export_activity,
    entry,
    make_export,
    epoch_millis,
    make_page,
    make_upload_attempt,
    collect_sorted,
    make_stress_series,
    make_stress_response,
    make_ledger_rows,
    utc,
    weight,
    write_tables,
)
from tests.side_by_side import check_queries_concurrently

CASES = {}
SESSION_END_MS = epoch_millis("2025-03-01T19:00:00Z")


def register_case(
    query, columns: str, expected: list[tuple], where: str = "true", **tables
) -> None:
    CASES[query] = (tables, where, columns.split(), expected)


def on(day: str, duration=3600.0, kind="running", **fields) -> dict:
    return activity(f"{day} 10:00:00", duration, kind, **fields)


def march(day: int) -> date:
    return date(2025, 3, day)


register_case(
    review.active_day_calendar,
    "calendar_date activities run_day run_length",
    [
        (date(2024, 1, 1), 0, 1, 1),
        (date(2024, 1, 2), 2, 1, 2),
        (date(2024, 1, 3), 1, 2, 2),
        (date(2024, 12, 31), 0, 363, 363),
    ],
    where="calendar_date < '2024-01-04' OR calendar_date > '2024-12-30'",
    activity_log=[
        *map(on, ["2024-01-02", "2024-01-02", "2024-01-03"]),
        on("2023-12-31", log_year=2024),
    ],
)
register_case(
    history.all_time_streaks,
    "first_date streak_days activities rest_days_before streak_rank",
    [
        (date(2024, 12, 20), 1, 1, None, 2),
        (date(2024, 12, 31), 2, 3, 10, 1),
        (date(2025, 1, 3), 1, 1, 1, 3),
    ],
    activity_log=[
        *map(on, ["2024-12-20", "2024-12-31", "2025-01-01", "2025-01-01", "2025-01-03"])
    ],
)
register_case(
    history.personal_record_history,
    "seq metric record_value previous_value",
    [(3, "duration", 60, None), (6, "duration", 61, 60), (7, "duration", 5, None)],
    activity_log=[
        *(
            on(f"2025-03-0{day}", duration, seq=day)
            for day, duration in enumerate([0.0, math.nan, 60.0, 60.0, 30.0, 61.0], 1)
        ),
        on("2025-03-07", 5.0, "walking", seq=7),
    ],
)
register_case(
    history.overlap_free_hours,
    "athlete_id logged_hours covered_hours blocks largest_block",
    [(1, 7, 5, 2, 4), (2, 2**32 + 1, 2**32, 1, 2)],
    activity_log=[
        on("2025-03-01", 3 * 3600.0),
        *(activity(f"2025-03-01 {hour}:00:00") for hour in (10, 11, 13, 15)),
        on("2025-03-01", 2**32 * 3600.0, athlete_id=2),
        on("2025-09-01", athlete_id=2),
    ],
)
register_case(
    history.monthly_energy_and_weight,
    "month_no active_calories total_calories mean_kg last_kg change_kg",
    [
        (1, 0, 62_000, 81, 80, None),
        (2, 500, 58_500, 78.5, 78.5, -1.5),
        (3, 0, 62_000, *[None] * 3),
    ],
    where="month_no <= 3",
    activity_log=[on("2024-02-10", calories=500.0)],
    athlete_settings=[{"athlete_id": 1, "resting_kcal": 2000}],
    weight_days=[
        weight("2023-12-31", "90"),
        weight("2024-01-05", "82000"),
        weight("2024-01-20", "80"),
        weight("2024-02-01", "78.5"),
        weight("2024-02-02", "0"),
    ],
)
register_case(
    history.calibrate_sport_met,
    "sport activities athletes met_q1 met_median met_q3",
    [("Running", 3, 1, 6, 8, 14)],
    activity_log=[
        *(
            on("2025-03-01", 1800.0, calories=kcal)
            for kcal in (100.0, 200.0, 500.0, 0.0)
        ),
        on("2025-03-02", calories=900.0),
    ],
    weight_days=[weight("2025-03-01", "50000")],
)
register_case(
    history.sport_leaderboards,
    "place athlete_id hours",
    [(1, 12, 2), *((place, place - 1, 1) for place in range(2, 11))],
    activity_log=[
        on("2025-03-01", athlete_id=athlete) for athlete in (*range(1, 13), 12)
    ],
)
register_case(
    history.athlete_year_percentiles,
    "athlete_id place ahead_of_pct",
    [(0, 1, 0), (1, 1, 50), (2, 1, 50), (3, 3, 0)],
    where="metric = 'hours'",
    activity_log=[
        on("2024-03-01", athlete_id=0),
        *(
            on("2025-03-01", time, athlete_id=n)
            for n, time in enumerate([60.0, 60.0, None], 1)
        ),
    ],
)
register_case(
    history.community_volume_rollup,
    "grain log_year sport month_no activities athletes",
    [
        ("month", 2025, "Running", 3, 2, 2),
        ("month", 2025, "Running", 12, 1, 1),
        ("sport", 2025, "Running", 0, 3, 2),
        ("total", 0, "All", 0, 3, 2),
        ("year", 2025, "All", 0, 3, 2),
    ],
    activity_log=[
        on("2025-03-01"),
        on("2025-03-02", athlete_id=2),
        on("2024-12-31", log_year=2025),
    ],
)
register_case(
    comparison.yoy_all_years,
    "log_year metric value_1 value_2 delta_pct",
    [(2025, "calories", 0, 7, None), (2025, "hours", 2, 1, -50)],
    where="metric IN ('hours', 'calories')",
    activity_log=[
        on("2022-03-01"),
        on("2024-03-01", 7200.0),
        on("2025-03-01", calories=7.0),
    ],
)
register_case(
    ingestion.export_changes,
    "activity_id change_kind calories_before calories_after",
    [(2, "changed", None, 0), (3, "removed", None, None), (4, "added", None, 9)],
    activity_log=[
        on("2024-05-01", kind=None, activity_id=n, calories=math.nan) for n in (1, 2, 3)
    ],
    activity_exports=[
        make_export(
            [
                make_export_activity(activityId=n, calories=kcal)
                for n, kcal in ((1, None), (2, 0), (4, 9))
            ]
        ),
        make_export([], "2025-01-01"),
        make_export("[{", "2027-01-01"),
    ],
)
register_case(
    ingestion.activity_quality_findings,
    "seq finding rejected",
    [
        (2, "missing_duration", False),
        (2, "repeated_id", False),
        (2, "unreadable_start", True),
        (3, "missing_calories", False),
        (3, "missing_type", False),
        (3, "negative_duration", False),
        (3, "outside_year", False),
    ],
    activity_log=[
        on("2024-03-01", 0.0, " yoga", seq=1, activity_id=5, calories=0.0),
        on("2025-02-30", math.nan, seq=2, activity_id=5, calories=1.0),
        on("2000-01-01", -1.0, "", seq=3, log_year=2025),
    ],
)
register_case(
    ingestion.unmapped_sport_keys,
    "key_rank type_key activities first_year last_year",
    [(1, "", 2, 2024, 2025), (2, "Running", 1, 2025, 2025), (3, "yoga", 1, 2025, 2025)],
    activity_log=[
        on("2024-03-01", kind=None),
        *(on("2025-03-01", kind=kind) for kind in ("", "yoga", "Running", "running")),
    ],
)
register_case(
    ingestion.double_recorded_activities,
    "first_seq duration copies activity_ids",
    [(1, None, 3, [7, 8])],
    activity_log=[
        on("2025-03-01", None, seq=1, activity_id=8),
        on("2025-03-01", None, seq=2, activity_id=8),
        activity("2025-03-01T10:00:00.000", math.nan, seq=3, activity_id=7),
        *(on("2025-03-02", activity_id=9) for _ in range(2)),
    ],
)
register_case(
    ingestion.flag_outlier_activities,
    "metric metric_value upper_fence",
    [("duration", 51, 50)],
    activity_log=[
        on("2025-03-01", float(time)) for time in (0, 1, 10, 10, 10, 20, 20, 20, 50, 51)
    ],
)
register_case(
    ingestion.unusable_response_warnings,
    "source response_id reason broken_count day_covered",
    [
        ("stress", 1, "no_series", 0, True),
        ("stress", 2, "broken_points", 3, True),
        ("stress", 3, "no_valid_point", 1, False),
        ("weight", 1, "no_weight", None, True),
        ("weight", 4, "unreadable_weight", None, False),
    ],
    weight_days=[
        weight(f"2025-03-0{day}", text, response_id=number)
        for number, (day, text) in enumerate(
            [(1, None), (1, "80"), (2, "80"), (2, "80,5")], 1
        )
    ]
    * 2,
    stress_days=[
        make_stress_response("2025-03-01", [], response_id=1),
        make_stress_response(
            "2025-03-01", [[1, 30, 9], None, [2], [None, 5], [3, -1]], response_id=2
        ),
        make_stress_response("2025-03-02", [[1, 0], [2, None]], response_id=3),
    ],
)
register_case(
    sessions.calendar_event_triage,
    "event_id outcome listings",
    [
        ("a", "synced", 1),
        ("b", "not_matched", 1),
        ("c", "untimed", 1),
        ("d", "negative", 2),
        ("e", "pending", 2),
    ],
    calendar_pages=[
        make_page(
            *(entry(event, "Krafttraining") for event in "abe"),
            entry("c", end=""),
            entry("d", end="soon"),
            entry("d", minutes=-1),
            entry("e", minutes=0),
        )
    ]
    * 2,
    sync_ledger=make_ledger_rows("a"),
)
register_case(
    sessions.edited_synced_events,
    "event_id time_changed title_changed",
    [("moved", True, False), ("retitled", False, True)],
    calendar_pages=[
        make_page(*map(entry, ["moved", "retitled", "same", "unsynced"])),
        make_page(entry("same", "changed in between"), fetched="2025-03-03"),
        make_page(
            entry("moved", minutes=61),
            entry("retitled", None),
            entry("same", start="2025-03-01T19:00:00+01:00"),
            entry("unsynced", None),
            fetched="2025-03-04",
        ),
    ],
    sync_ledger=make_ledger_rows("moved", "retitled", "same"),
)
register_case(
    sessions.monthly_session_load,
    "month_start session_kind sessions hours unsynced",
    [(march(1), "SPIEL", 1, 1.5, 1), (march(1), "TRAINING", 2, 2, 1)],
    calendar_pages=[
        make_page(
            entry("a"),
            entry("b", start="2025-02-28T23:30:00Z"),
            entry("c", "(Heim)", minutes=90),
        )
    ],
    sync_ledger=make_ledger_rows("a", "a"),
)
register_case(
    sessions.sessions_already_recorded,
    "event_id overlapping overlapping_basketball",
    [("endless", 4, 1), ("hour", 2, 1)],
    calendar_pages=[
        make_page(entry("hour"), entry("endless", end="9999-12-31T00:00:00Z"))
    ],
    activity_log=[
        *(
            activity(f"2025-03-01 {time}")
            for time in ("18:00:00", "18:00:01", "20:00:00")
        ),
        activity("2025-03-01 19:59:59", kind="basketball"),
        on("2025-08-01"),
    ],
)
register_case(
    sessions.session_weights_as_of,
    "event_id age_days weight_kg",
    [("after", 8, 80), ("before", None, 100)],
    calendar_pages=[
        make_page(entry("before"), entry("after", start="2025-03-09T23:30:00Z"))
    ],
    weight_days=[
        weight("2025-03-02", "80"),
        weight("2025-03-05", "n/a"),
        weight("2025-03-11", "70"),
    ],
)
register_case(
    sessions.recovery_curve,
    "minutes_after sessions samples mean_stress",
    [(0, 2, 4, 70), (15, 2, 2, 50), (105, 2, 2, 20)],
    calendar_pages=[make_page(entry("a"), entry("b"))],
    stress_days=[
        make_stress_response("2025-03-01", [[SESSION_END_MS + delay, score]])
        for delay, score in {
            -1: 1,
            0: 80,
            899_999: 60,
            900_000: 50,
            7_200_000: 20,
        }.items()
    ],
)
register_case(
    sessions.late_stress_corrections,
    "event_id samples_then multiplier_then samples_now multiplier_now",
    [("early", 9, 1.0, 10, 0.9)],
    calendar_pages=[
        make_page(entry("early")),
        make_page(entry("late"), fetched="2025-03-03"),
    ],
    stress_days=[
        make_stress_response(
            "2025-03-01", make_stress_series("2025-03-01T19:00:00Z", count, 40), fetched
        )
        for count, fetched in ((9, "2025-03-02"), (10, "2025-03-03"))
    ],
)
register_case(
    sessions.stress_by_day_type,
    "day_type measured_days samples mean_stress high_share",
    [("active", 1, 1, 70, 0), ("day_after", 1, 1, 71, 1), ("rest", 2, 4, 30, 0.25)],
    activity_log=[on("2025-03-01", None)],
    stress_days=[
        make_stress_response(
            f"2025-03-0{day}",
            make_stress_series(f"2025-03-0{day}T12:00:00Z", count, score),
        )
        for day, count, score in (
            (1, 1, 70),
            (2, 1, 71),
            (3, 3, 10),
            (3, 2, 10),
            (4, 1, 90),
        )
    ],
)
register_case(
    sessions.upload_retry_backlog,
    "event_id failures last_attempt_at last_status_code",
    [("failing", 2, utc("2025-06-02"), None)],
    upload_results=[
        *[make_upload_attempt("failing", 500)] * 2,
        make_upload_attempt("failing", None, "2025-06-02"),
        make_upload_attempt("recovered", 299),
        make_upload_attempt("recovered", 300, "2025-06-02"),
        make_upload_attempt("recorded", 500),
    ],
    sync_ledger=make_ledger_rows("recorded"),
)
register_case(
    sessions.pending_sessions,
    "queue_no event_id start_local duration_s",
    [
        (1, "B", datetime(2025, 3, 1, 19), 3600),
        (2, "a", datetime(2025, 3, 1, 19), 3600),
        (3, "night", datetime(2025, 3, 30, 1, 30), 3600),
    ],
    calendar_pages=[
        make_page(
            entry(
                "night",
                start="2025-03-30T01:30:00+01:00",
                end="2025-03-30T03:30:00.9+02:00",
            ),
            entry("a", start="2025-04-01T10:00:00Z"),
            *map(entry, ["a", "B", "done"]),
        )
    ],
    sync_ledger=make_ledger_rows("done") + make_ledger_rows("a", athlete_id=2),
)
register_case(
    sessions.explain_session_estimates,
    "event_id weight_basis samples mean_stress stress_basis calories",
    [
        ("1", "measured", 10, 70, "measured", 480),
        ("2", "unusable", 0, None, "too_few", 800),
        ("3", "no_response", 0, None, "no_series", 800),
    ],
    calendar_pages=[
        make_page(*(entry(day, start=f"2025-03-0{day}T18:00:00Z") for day in "123"))
    ],
    weight_days=[weight("2025-03-01", "50"), weight("2025-03-02", "n/a")],
    stress_days=[
        make_stress_response(
            "2025-03-01",
            [*make_stress_series("2025-03-01T19:03:00Z", 9, 70), [SESSION_END_MS, 79]],
        ),
        make_stress_response("2025-03-02", [None]),
        make_stress_response("2025-03-03", []),
    ],
)
register_case(
    live.stream_annual_totals,
    "log_year activities hours longest_seq",
    [(2024, 1, 0, None), (2025, 3, 2, 2)],
    activity_log=[
        on("2024-03-01", None),
        *(
            on("2025-03-01", time, seq=n)
            for n, time in enumerate([math.nan, 3600.0, 3600.0], 1)
        ),
    ],
)
register_case(
    live.stream_calorie_windows,
    "last_date activities mean_daily_calories",
    [
        (date(2024, 12, 31), 1, 2460),
        *((date(2025, 1, 1) + timedelta(days), 2, 2480) for days in range(13)),
        (date(2025, 1, 14), 1, 2470),
    ],
    activity_log=[on("2024-12-31", calories=140.0), on("2025-01-01", calories=280.0)],
)


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")

    def check(query):
        tables, where, columns, expected = CASES[query]
        result = query(spark, write_tables(root / query.__name__, tables))
        assert collect_sorted(result.filter(where), *columns) == expected

    return check_queries_concurrently(request, check)


@pytest.mark.parametrize("query", CASES)
def test_the_result_is_as_worked_out_by_hand(checks, query):
    checks[query].result()
