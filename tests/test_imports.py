"""Tests for importing downloads and ledger files. The malformed JSON is intentional test data."""

import json
import os
import re
from datetime import date
from pathlib import Path

import pytest

from seasonbook.operators.sessions import SyncRange, events_in_range
from seasonbook.plans.file_import import import_downloads, import_files
from seasonbook.plans.ledger_import import import_ledger_files, ledger_status
from seasonbook.queries import ingestion, live, sessions
from seasonbook.queries.dataset import Dataset
from seasonbook.sources.activity_lines import read_activity_lines
from seasonbook.stores.sync_state import SyncState
from tests.building import (
    collect_as_dict,
    make_export_activity,
    entry,
    make_page,
    collect_sorted,
    save,
    utc,
    weight,
    write_tables,
)
from tests.plan_checks import get_physical_plan, with_settings
from tests.stopping import stopped_before_commit

DAY_PATH_TEMPLATE = "weight_days/athlete_id=7/weigh_date=2025-03-0{}"


def to_json_lines(*values: object) -> str:
    return "\n".join(
        value if isinstance(value, str) else json.dumps(value) for value in values
    )


def make_weight_body(reading: object) -> dict:
    return {"totalAverage": {"weight": reading}}


def listing(**events: tuple[str, str]) -> dict:
    return {
        "items": [
            {
                "id": event_id,
                "summary": "Training",
                "start": {"dateTime": start},
                "end": {"dateTime": end},
            }
            for event_id, (start, end) in events.items()
        ]
    }


def line(seq: int, **fields) -> dict:
    return {"seq": seq, "athlete_id": 7, "log_year": 2024} | make_export_activity(
        **fields
    )


def collect_rejections(df) -> list[tuple]:
    return sorted(
        (Path(file).name, reason)
        for file, reason in collect_sorted(df, "file", "reason")
    )


@pytest.mark.side_by_side
def test_incremental_import_reads_only_new_files_regardless_of_mtime(spark, tmp_path):
    downloads_dir = tmp_path / "the downloads"
    tables_dir = str(tmp_path / "tables")
    imported_file = save(
        downloads_dir, f"{DAY_PATH_TEMPLATE.format(1)}/a.json", make_weight_body(80)
    )
    first_run = import_downloads(spark, str(downloads_dir), tables_dir)
    assert collect_sorted(first_run.report()) == [("weight_days", 7, 1, 1, 1, 80.0)]

    imported_file.write_text("refused if it were opened again")
    os.utime(
        save(
            downloads_dir,
            f"{DAY_PATH_TEMPLATE.format(2)}/a.json",
            make_weight_body(81000),
        ),
        (86_400, 86_400),
    )
    second_run = import_downloads(spark, str(downloads_dir), tables_dir)
    assert collect_sorted(second_run.report()) == [("weight_days", 7, 2, 1, 2, 161.0)]
    assert collect_sorted(second_run.store.journal.read_latest(), "modified_at") == [
        (utc("1970-01-02"),)
    ]
    assert second_run.store.quarantine().isEmpty()


@pytest.mark.side_by_side
def test_invalid_downloads_are_quarantined_once_without_affecting_valid_ones(
    spark, tmp_path
):
    request = {"athlete_id": 8, "weigh_date": "2025-03-01"}
    bundle = to_json_lines(
        *[
            {
                "id": 1,
                **request,
                "fetched_at": "2025-03-02T08:00:00Z",
                "body": make_weight_body(70),
            }
        ]
        * 2,
        {"id": 2, **request, "body": json.dumps(make_weight_body("71"))},
        "",
        *[{"id": 3, **request, "body": None}] * 2,
        {"id": 4, "athlete_id": 8, "body": make_weight_body(72)},
        '{"id": 5, "athlete_id": 8, "weigh_date": "2025-03-01", "body": {"totalAverage": null}',
    )
    files = {
        f"{DAY_PATH_TEMPLATE.format(1)}/no bytes.json": "",
        f"{DAY_PATH_TEMPLATE.format(1)}/cut.json": '{"totalAverage": {"weight": 8',
        f"{DAY_PATH_TEMPLATE.format(1)}/error.json": {"error": 503},
        "weight_days/stray.json": make_weight_body(60),
        "weight_days/blank.jsonl": "\n \n",
        "weight_days/bundle.jsonl": bundle,
        "activity_exports/athlete_id=7/log_year=2024/only.json": "",
    }
    for path, content in files.items():
        save(tmp_path / "in", path, content)
    for _ in range(2):
        store = import_downloads(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).store
    assert collect_rejections(store.quarantine()) == [
        ("blank.jsonl", "blank"),
        ("bundle.jsonl", "blank"),
        ("bundle.jsonl", "malformed"),
        ("bundle.jsonl", "no_request"),
        ("cut.json", "malformed"),
        ("error.json", "wrong_shape"),
        ("no%20bytes.json", "blank"),
        ("only.json", "blank"),
        ("stray.json", "no_request"),
    ]
    stored_df = store.table("weight_days").distinct()
    assert collect_sorted(stored_df, "response_id", "total_average.weight") == [
        (1, "70"),
        (2, "71"),
    ]
    assert collect_as_dict(stored_df, "response_id", "fetched_at")[1] == utc(
        "2025-03-02 08:00"
    )


@pytest.mark.parametrize(
    "interrupted", ["calendar_pages.parquet", "entries", "imports"]
)
@pytest.mark.side_by_side
def test_interrupted_import_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, interrupted
):
    downloads_dir = str(tmp_path / "in")
    tables_dir = str(tmp_path / "out")
    for name in "ab":
        times = ("2025-03-01T18:00:00Z", "2025-03-01T19:00:00.5Z")
        save(
            tmp_path,
            f"in/calendar_pages/athlete_id=7/{name}.json",
            listing(**{name: times}),
        )
    save(tmp_path, "in/calendar_pages/athlete_id=7/empty.json", "")
    with stopped_before_commit(interrupted, tables_dir):
        import_downloads(spark, downloads_dir, tables_dir, files_per_batch=1)
    resumed_run = import_downloads(spark, downloads_dir, tables_dir, files_per_batch=1)
    assert collect_sorted(resumed_run.report()) == [
        ("calendar_pages", 7, 1, 2, 2, 7201.0)
    ]
    assert collect_sorted(resumed_run.store.entries.table.read(), "event_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_rejections(resumed_run.store.quarantine()) == [
        ("empty.json", "blank")
    ]


@pytest.mark.side_by_side
def test_jobs_and_streams_run_on_imported_tables(spark, tmp_path):
    events = listing(
        season=("2024-09-01T00:00:00Z", "2025-09-01T00:00:00Z"),
        march=("2025-03-01T18:00:00Z", "2025-03-01T19:00:00Z"),
        june=("2025-06-01T18:00:00Z", "2025-06-01T19:00:00Z"),
    )
    save(tmp_path, "in/calendar_pages/athlete_id=7/1.json", events)
    save(tmp_path, "in/sync_ledger/athlete_id=7/ids.json", ["june"])
    save(
        tmp_path,
        "in/activity_log/bulk.jsonl",
        to_json_lines(line(1), '{"seq": 2', line(3)),
    )
    store = import_files(
        spark, str(tmp_path / "in"), tables_dir := str(tmp_path / "out")
    ).store

    day_events_df = events_in_range(
        store.entries.table.read(), SyncRange.of(*[date(2025, 3, 1)] * 2)
    )
    assert re.search(
        r"PartitionFilters: [^]]*length_class", get_physical_plan(day_events_df)
    )
    for result_df in (
        day_events_df,
        sessions.session_sync_job(spark, tables_dir, runs=1),
    ):
        assert collect_sorted(result_df, "event_id") == [("march",), ("season",)]
    assert collect_sorted(
        live.stream_annual_totals(spark, tables_dir), "activities", "hours"
    ) == [(2, 2.0)]
    assert collect_sorted(ingestion.normalize_activities(spark, tables_dir), "seq") == [
        (1,),
        (3,),
    ]


@pytest.mark.side_by_side
def test_import_raises_if_it_would_shadow_existing_rows(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "out", {"weight_days": [weight("2025-03-01", "80")]}
    )
    save(tmp_path / "in", f"{DAY_PATH_TEMPLATE.format(2)}/a.json", make_weight_body(81))
    with pytest.raises(ValueError, match="not imported"):
        import_downloads(spark, str(tmp_path / "in"), tables_dir)
    assert Dataset(spark, tables_dir).weights().count() == 1


@pytest.mark.side_by_side
def test_large_activity_file_is_split_across_partitions(spark, tmp_path):
    valid_lines = [line(seq, activityName=f"Tür\n{seq}") for seq in range(3000)]
    invalid_lines = [
        json.dumps(line(-1))[:-1],
        json.dumps(line(-2)) + " {}",
        [line(-3)],
        line("first"),
    ]
    path = save(
        tmp_path,
        "bulk.jsonl",
        to_json_lines(*valid_lines[:1000], *invalid_lines, " ", *valid_lines[1000:]),
    )
    session = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"})
    activities_df, rejected_df = read_activity_lines(session, str(path))
    assert activities_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert collect_sorted(activities_df, "seq", "activity_name") == [
        (n, f"Tür\n{n}") for n in range(3000)
    ]
    assert collect_as_dict(rejected_df, "refused_text", "reason") == dict(
        zip(
            to_json_lines(*invalid_lines).splitlines(),
            ["malformed", "malformed", "wrong_shape", "no_request"],
        )
    )


@pytest.mark.side_by_side
def test_type_mismatch_in_json_line_nulls_only_that_field(spark, tmp_path):
    mistyped_line = line(
        1, activityName={"a": 1}, activityType="run", duration="60", calories=5
    )
    timestamped_line = line(
        2, activityType={"typeKey": "running"}, received_at="2025-01-01T01:00:00+01:00"
    )
    os.utime(
        save(tmp_path, "bulk.jsonl", to_json_lines(mistyped_line, timestamped_line)),
        (86_400, 86_400),
    )
    activities_df, _ = read_activity_lines(spark, str(tmp_path))
    columns = (
        "activity_name",
        "activity_type.type_key",
        "duration",
        "calories",
        "received_at",
    )
    assert collect_as_dict(activities_df, "seq", *columns) == {
        1: (None, None, None, 5, utc("1970-01-02")),
        2: (None, "running", 3600, None, utc("2025-01-01")),
    }


def test_ledger_file_must_be_single_complete_string_array(spark, tmp_path, caplog):
    expected_reasons = {
        '["a", "a", "A", ""]': None,
        " [ ]\n": None,
        "": "blank",
        " \r\n\t": "blank",
        '["a", "b"': "malformed",
        '["a"]["b"]': "malformed",
        '["a"],["b"]': "malformed",
        '["a", 1]': "wrong_shape",
        '["a", null]': "wrong_shape",
        '[["a"]]': "wrong_shape",
        '{"a": "b"}': "wrong_shape",
        '"a"': "wrong_shape",
    }
    for athlete_id, text in enumerate(expected_reasons):
        save(tmp_path, f"in/athlete_id={athlete_id}/ids.json", text)
    state = SyncState(spark, str(tmp_path / "out"))
    files_df = import_ledger_files(state, str(tmp_path / "in"))
    assert collect_as_dict(files_df, "athlete_id", "reason") == dict(
        enumerate(expected_reasons.values())
    )
    assert collect_sorted(state.ledger.read()) == [(0, ""), (0, "A"), (0, "a")]
    assert caplog.text.count("is refused") == 10
    assert "athlete_id=2/ids.json is refused: blank" in caplog.text

    output_paths = set((tmp_path / "out").rglob("*"))
    import_ledger_files(state, str(tmp_path / "in"))
    assert import_ledger_files(state, str(tmp_path / "absent")).isEmpty()
    assert set((tmp_path / "out").rglob("*")) == output_paths


@pytest.mark.parametrize("repaired_name", ["ids.json", "restored.json"])
@pytest.mark.side_by_side
def test_rejected_ledger_blocks_athlete_sync_until_valid_file_is_imported(
    spark, tmp_path, repaired_name
):
    pages = [
        make_page(entry("old"), entry("new"), athlete_id=athlete_id)
        for athlete_id in (1, 2)
    ]
    dataset = Dataset(
        spark, write_tables(tmp_path / "tables", {"calendar_pages": pages})
    )
    state = SyncState(spark, str(tmp_path / "out"))
    ledger_dir = str(tmp_path / "in")

    def sync_and_collect_outbox() -> list[tuple]:
        outbox_df = sessions.session_sync_job(
            spark, dataset.folder, output_dir=state.path, runs=1
        )
        return collect_sorted(outbox_df, "athlete_id", "event_id")

    save(tmp_path, "in/athlete_id=1/ids.json", "")
    status_df = ledger_status(
        state, import_ledger_files(state, ledger_dir), dataset.table("calendar_pages")
    )
    assert collect_sorted(status_df) == [(1, "refused", None, 0), (2, "missing", 0, 2)]
    save(tmp_path, f"in/athlete_id=1/{repaired_name}", ["old"])
    with stopped_before_commit("confirmed", state.path):
        import_ledger_files(state, ledger_dir)
    assert sync_and_collect_outbox() == [(2, "new"), (2, "old")]
    import_ledger_files(state, ledger_dir)
    assert sync_and_collect_outbox() == [(1, "new"), (2, "new"), (2, "old")]
