"""Tests for the source readers. The malformed JSON is intentional test data."""

from datetime import date
from pathlib import Path

import pytest

from seasonbook.queries import ingestion
from seasonbook.sources import calendar, exports, ledger, stress, weights
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.download_store import DownloadStore
from seasonbook.stores.sync_state import SyncState
from tests.building import (
    collect_as_dict,
    make_export_activity,
    entry,
    make_export,
    make_df,
    make_page,
    collect_sorted,
    save,
    utc,
    write_tables,
)

EXPECTED_VERDICTS = {
    None: "blank",
    " \r\n\t": "blank",
    "\N{NO-BREAK SPACE}": "malformed",
    '[{"duration": 1}': "malformed",
    '[{"duration": 1},]': "malformed",
    '[{"duration": 1}] trailing': "malformed",
    '[{"duration": 1}]]': "malformed",
    '[],[{"seal": 0}]]': "malformed",
    "[{'duration': 1}]": "malformed",
    '[{"duration": NaN}]': "malformed",
    '[{"ignored": [1,,2]}]': "malformed",
    '[{"activityName": "raw\nbreak"}]': "malformed",
    '{"duration": 1}': "wrong_shape",
    '[{"duration": 1}, null]': "wrong_shape",
    "[[{}]]": "wrong_shape",
    "null": "wrong_shape",
    " [ ] ": "empty",
    "[{}]": "ok",
    '[{"duration": 1, "duration": 2}]': "ok",
}


def test_export_must_be_single_complete_object_array(spark):
    rows = [
        make_export(body, export_id=export_id)
        for export_id, body in enumerate(EXPECTED_VERDICTS)
    ]
    exports_df = make_df(spark, "activity_exports", rows * 2)
    expected = dict(enumerate(EXPECTED_VERDICTS.values()))
    expected_invalid = {
        export_id: verdict
        for export_id, verdict in expected.items()
        if verdict not in ("ok", "empty")
    }
    assert (
        collect_as_dict(exports.audit_exports(exports_df), "export_id", "verdict")
        == expected
    )
    assert (
        collect_as_dict(exports.get_invalid_exports(exports_df), "export_id", "verdict")
        == expected_invalid
    )
    assert collect_sorted(exports.read_activities(exports_df), "duration") == [
        (2.0,),
        (None,),
    ]


def test_type_mismatch_nulls_only_that_field(spark):
    body = [
        {
            "activityId": 1.5,
            "activityName": 7,
            "activityType": "run",
            "duration": "60",
            "calories": 1,
        },
        {
            "activityType": {"typeKey": {"a": 1}},
            "duration": {"duration": 5},
            "calories": 2,
        },
        {
            "activityId": 2**53 + 1,
            "activityName": '"ü"\n🏀',
            "duration": [6],
            "calories": 3e0,
        },
    ]
    activities_df = exports.read_activities(
        make_df(spark, "activity_exports", [make_export(body)])
    )
    columns = (
        "element_no",
        "activity_id",
        "activity_name",
        "type_key",
        "duration",
        "calories",
    )
    assert collect_sorted(activities_df, *columns) == [
        (0, None, None, None, None, 1),
        (1, None, None, None, None, 2),
        (2, 2**53 + 1, '"ü"\n🏀', None, None, 3),
    ]


@pytest.mark.parametrize(
    "name", ['{"x": {"a": 1, "a": 2}, "duration": 7}', '[{"x": {"a": 1, "a": 2}}]']
)
def test_nested_duplicate_keys_do_not_affect_other_fields(spark, name):
    body = f'[{{"activityName": {name}, "calories": 1}}, {{"calories": 2}}]'
    activities_df = exports.read_activities(
        make_df(spark, "activity_exports", [make_export(body)])
    )
    assert collect_sorted(activities_df, "calories", "duration") == [
        (1, None),
        (2, None),
    ]


def test_readers_quarantine_invalid_input(spark, tmp_path):
    input_tables = {
        "activity_exports": [
            make_export("[{", export_id=1),
            make_export([make_export_activity()]),
        ]
        * 2,
        "calendar_pages": [make_page(entry(None), entry("e"))] * 2,
    }
    data_dir = write_tables(tmp_path / "in", input_tables)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert ingestion.read_activity_exports(spark, data_dir, output_dir).count() == 1
        assert collect_sorted(
            ingestion.read_calendar_events(spark, data_dir, output_dir), "entry_no"
        ) == [(1,)]
    assert collect_sorted(
        ActivityStore(spark, output_dir).quarantine(), "export_id", "body"
    ) == [(1, "[{")]
    assert collect_sorted(
        SyncState(spark, output_dir).quarantine.read(), "entry_no", "reason"
    ) == [(0, "no_id")]


def test_export_files(spark, tmp_path):
    save(
        tmp_path,
        "athlete_id=7/log_year=2024/a.json",
        [make_export_activity(activityName="Tür"), make_export_activity()],
    )
    save(tmp_path, "athlete_id=8/log_year=2025/a.json", "[{")
    save(tmp_path, "athlete_id=8/log_year=2025/b.json", "")
    save(tmp_path, "athlete_id=8/log_year=2025/notes.txt", "[]")
    exports_df = exports.read_export_files(spark, str(tmp_path))
    columns = ("athlete_id", "log_year", "element_no", "activity_name")
    assert exports_df.dtypes == make_df(spark, "activity_exports", []).dtypes
    assert collect_sorted(exports.read_activities(exports_df), *columns) == [
        (7, 2024, 0, "Tür"),
        (7, 2024, 1, None),
    ]
    assert collect_sorted(
        exports.get_invalid_exports(exports_df), "athlete_id", "verdict"
    ) == [
        (8, "blank"),
        (8, "malformed"),
    ]


def test_page_files(spark, tmp_path):
    times = {
        "start": {"dateTime": "2025-03-01T19:00:00+01:00"},
        "end": {"date": "2025-03-02"},
    }
    save(
        tmp_path,
        "athlete_id=7/1.json",
        {"nextPageToken": "t", "items": [{"id": "e", **times}]},
    )
    save(tmp_path, "athlete_id=7/2.json", {"pageToken": "t", "kind": "events"})
    save(tmp_path, "athlete_id=7/cut off.json", '{"items": [{"id": "lost"}')
    save(tmp_path, "athlete_id=7/empty file.json", "")
    save(tmp_path, "athlete_id=7/error.json", {"error": {"code": 503}})
    save(tmp_path, "athlete_id=7/shape.json", {"items": "none"})
    pages_df, rejected_df = calendar.read_page_files(spark, str(tmp_path))
    assert {
        Path(file).name: reason
        for file, reason in collect_sorted(rejected_df, "file", "reason")
    } == {
        "cut%20off.json": "malformed",
        "empty%20file.json": "blank",
        "error.json": "wrong_shape",
        "shape.json": "wrong_shape",
    }
    assert pages_df.dtypes == make_df(spark, "calendar_pages", []).dtypes
    assert collect_sorted(pages_df, "page_token", "next_page_token") == [
        ("t", None),
        (None, "t"),
    ]
    assert collect_sorted(
        calendar.parse_listed_events(pages_df),
        "athlete_id",
        "event_id",
        "start_ts",
        "timing",
    ) == [(7, "e", utc("2025-03-01 18:00"), "untimed")]


def test_weight_files(spark, tmp_path):
    averages = [
        {"weight": 81500.0},
        {"weight": "79.5"},
        {"weight": None},
        {},
        "none",
        None,
    ]
    for day, average in enumerate(averages, 1):
        save(
            tmp_path,
            f"athlete_id=7/weigh_date=2025-03-0{day}/r.json",
            {"totalAverage": average},
        )
    responses_df, rejected_df = weights.read_weight_files(spark, str(tmp_path))
    assert collect_sorted(rejected_df, "reason") == [("wrong_shape",)]
    assert responses_df.dtypes == make_df(spark, "weight_days", []).dtypes
    assert collect_as_dict(
        weights.get_daily_weights(responses_df), "weigh_date", "weight_kg"
    ) == {
        date(2025, 3, 1): 81.5,
        date(2025, 3, 2): 79.5,
    }


def test_stress_files(spark, tmp_path):
    points = [
        [1500, 30],
        [2000, -1],
        [3000],
        [4000, None],
        None,
        "gap",
        [5000, 40, "MEASURED"],
    ]
    save(
        tmp_path,
        "athlete_id=7/sample_date=2025-03-01/r.json",
        {"stressValuesArray": points},
    )
    save(
        tmp_path,
        "athlete_id=7/sample_date=2025-03-02/r.json",
        {"stressValuesArray": points[:1]},
    )
    save(tmp_path, "athlete_id=7/sample_date=2025-03-03/r.json", "<html>")
    responses_df, rejected_df = stress.read_stress_files(spark, str(tmp_path))
    assert collect_sorted(rejected_df, "reason") == [("malformed",)]
    samples_df = stress.get_distinct_stress_samples(responses_df)
    assert responses_df.dtypes == make_df(spark, "stress_days", []).dtypes
    assert collect_sorted(samples_df, "sample_ts", "score", "sample_date") == [
        (utc("1970-01-01 00:00:01.5"), 30, date(2025, 3, 1)),
        (utc("1970-01-01 00:00:05"), 40, date(2025, 3, 1)),
    ]


def test_invalid_downloads_are_logged_or_quarantined(spark, tmp_path, caplog):
    partition_dir = "in/weight_days/athlete_id=7/weigh_date=2025-03-01"
    save(tmp_path, f"{partition_dir}/a.json", {"totalAverage": {"weight": "n/a"}})
    save(
        tmp_path, f"{partition_dir}/b.json", '{"totalAverage": {"weight": 80}} trailing'
    )
    output_dir = str(tmp_path / "out")
    downloads_dir = str(tmp_path / "in")
    warnings_df = ingestion.unusable_response_warnings(
        spark, "unused", output_dir, downloads_dir
    )
    assert collect_sorted(warnings_df, "reason", "day_covered") == [
        ("unreadable_weight", False)
    ]
    assert collect_sorted(
        DownloadStore(spark, f"{output_dir}/tables").quarantine(), "reason"
    ) == [("malformed",)]
    assert "1 unusable responses" in caplog.text


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('["a", "b', "malformed"),
        ('["a"]["b"]', "malformed"),
        ("", "blank"),
        (" \n", "blank"),
    ],
)
@pytest.mark.side_by_side
def test_ledger_files(spark, tmp_path, text, reason):
    save(tmp_path, "athlete_id=7/ids.json", ["a", "b"])
    save(tmp_path, "athlete_id=8/ids.json", [])
    assert collect_sorted(ledger.read_ledger_files(spark, str(tmp_path))) == [
        (7, "a"),
        (7, "b"),
    ]
    save(tmp_path, "athlete_id=9/ids.json", text)
    with pytest.raises(Exception, match=f"athlete_id=9/ids.json is refused: {reason}"):
        ledger.read_ledger_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("read", [ledger.read_ledger, ledger.read_ledger_files])
def test_missing_ledger_returns_empty_dataframe(spark, tmp_path, read):
    ledger_df = read(spark, str(tmp_path / "absent"))
    assert (ledger_df.columns, ledger_df.count()) == (["athlete_id", "event_id"], 0)
