import json
import os
import re
from datetime import date

import pytest

from seasonbook.operators.sessions import SyncRange, events_in_range, find_sessions
from seasonbook.plans.session_sync import Estimator, sync_sessions
from seasonbook.plans.upload_replies import redeliver
from seasonbook.queries import sessions as queries
from seasonbook.queries.dataset import Dataset
from seasonbook.sources.calendar import parse_listed_events
from seasonbook.stores.sync_state import SyncState
from tests.building import (
    add_file,
    collect_as_dict,
    entry,
    make_df,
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
from tests.plan_checks import (
    SMALL_BROADCAST_CONF,
    get_physical_plan,
    count_shuffles_above,
    with_settings,
)
from tests.stopping import corrupt_files_without, stopped_before_commit

MARCH_RANGE = {"start": date(2025, 3, 1), "end": date(2025, 3, 31)}
ENTRIES = [
    entry("game", '🏀 "Owls"\n(Heim)', "2025-03-01T18:00:00.250Z", 120),
    entry("practice", start="2025-03-20T18:00:00Z"),
    entry("april", start="2025-04-02T18:00:00Z"),
    entry("uploaded"),
    entry("dentist", "Dentist", end="later"),
    entry("backwards", minutes=-5),
    entry("vague", end="later"),
    entry("all day", start=None, end=None),
]


@pytest.fixture
def state(spark, tmp_path):
    return SyncState(spark, str(tmp_path))


@pytest.fixture
def sync(spark, state):
    high_stress_response = make_stress_response(
        "2025-03-01", make_stress_series("2025-03-01T20:03:00Z", 10, 80)
    )
    estimator = Estimator(
        make_df(spark, "weight_days", [weight("2025-03-01", "80000")]),
        make_df(spark, "stress_days", [high_stress_response]),
    )
    pages_df = make_df(spark, "calendar_pages", [make_page(*ENTRIES)] * 2)
    existing_ledger_df = make_df(spark, "sync_ledger", make_ledger_rows("uploaded"))
    return lambda **options: sync_sessions(
        parse_listed_events(pages_df),
        estimator,
        state,
        earlier_ledger=existing_ledger_df,
        **options,
    )


def ids(df):
    return [event_id for (event_id,) in collect_sorted(df, "event_id")]


def test_sync_writes_expected_payload_to_outbox(sync, tmp_path):
    sync(now=utc("2025-03-02"))
    files = tmp_path.glob("outbox/*/*/*.json")
    (line,) = (
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    )
    assert json.loads(line)["payload"] == {
        "activityTypeDTO": {"typeKey": "basketball"},
        "accessControlRuleDTO": {"typeId": 2, "typeKey": "private"},
        "timeZoneUnitDTO": {"unitKey": "Europe/Berlin"},
        "activityName": '🏀 "Owls"\n(Heim)',
        "metadataDTO": {"autoCalcCalories": False},
        "summaryDTO": {
            "startTimeLocal": "2025-03-01T19:00:00.000",
            "distance": 0.0,
            "duration": 7200.0,
            "calories": 1003.0,
        },
    }


def test_each_run_sends_only_new_sessions(sync, state):
    assert ids(sync(**MARCH_RANGE).sessions) == ["game", "practice"]
    assert ids(sync(**MARCH_RANGE).sessions) == []
    assert len(state.outbox.batches()) == 1
    assert ids(sync(start=date(2025, 3, 15), end=date(2025, 4, 15)).sessions) == [
        "april"
    ]
    assert ids(state.outbox.read()) == ["april", "game", "practice"]
    assert ids(state.ledger.read()) == ["april", "game", "practice", "uploaded"]
    assert collect_sorted(state.quarantine.read(), "event_id", "reason") == [
        ("backwards", "negative"),
        ("vague", "unreadable"),
    ]


def test_dry_run_writes_nothing_and_matches_real_run(sync, tmp_path):
    dry_run_rows = collect_sorted(sync(dry_run=True, **MARCH_RANGE).listing())
    assert list(tmp_path.iterdir()) == []
    assert dry_run_rows == collect_sorted(sync(**MARCH_RANGE).listing())
    assert ids(sync(dry_run=True, **MARCH_RANGE).sessions) == []


def test_interruption_before_outbox_commit_records_no_sessions(sync, state):
    with stopped_before_commit("outbox"):
        sync(**MARCH_RANGE)
    assert (ids(state.outbox.read()), ids(state.ledger.read())) == ([], ["uploaded"])
    sync(**MARCH_RANGE)
    assert ids(state.outbox.read()) == ["game", "practice"]


@pytest.mark.parametrize("interrupted", ["ledger", "_RECORDED"])
def test_interruption_between_outbox_and_ledger_commits_creates_no_duplicates(
    sync, state, interrupted
):
    sync(now=utc("2020-01-01"))
    with stopped_before_commit(interrupted):
        sync(**MARCH_RANGE)
    assert ids(state.outbox.read()) == ["game", "practice"]
    assert state.outbox.unrecorded() and "uploaded" in ids(state.ledger.read())
    assert ids(sync(dry_run=True, **MARCH_RANGE).sessions) == []
    sync(**MARCH_RANGE)
    assert ids(state.outbox.read()) == ["game", "practice"]
    assert ids(state.ledger.read()) == ["game", "practice", "uploaded"]


def test_incomplete_date_range_raises_before_any_write(sync, tmp_path):
    with pytest.raises(ValueError, match="both"):
        sync(start=date(2025, 3, 1))
    assert list(tmp_path.iterdir()) == []


def test_estimator_filters_responses_to_dates_near_sessions(spark):
    days = ["2024-03-01", "2025-02-28", "2025-03-01", "2025-03-02", "2025-09-01"]
    estimator = Estimator(
        make_df(spark, "weight_days", [weight(day, "80") for day in days]),
        make_df(
            spark,
            "stress_days",
            [
                make_stress_response(day, make_stress_series(f"{day}T21:00Z", 5, 50))
                for day in days
            ],
        ),
    )
    sessions_df = find_sessions(
        parse_listed_events(make_df(spark, "calendar_pages", [make_page(entry("e"))]))
    )
    filtered_estimator = estimator.around(sessions_df)
    assert [
        str(day)
        for (day,) in collect_sorted(filtered_estimator.weight_responses, "weigh_date")
    ] == days[1:4]
    assert collect_sorted(filtered_estimator.stress_responses, "sample_date") == [
        (date(2025, 3, 1),)
    ]


@pytest.mark.side_by_side
def test_bucketed_ledger_is_not_shuffled_during_lookup(spark, tmp_path):
    input_tables = {
        "calendar_pages": [make_page(*ENTRIES)],
        "sync_ledger": make_ledger_rows("uploaded"),
    }
    data_dir = write_tables(tmp_path / "in", input_tables)
    output_dir = str(tmp_path / "out")
    queries.session_sync_job(
        spark, data_dir, output_dir=output_dir, runs=1, **MARCH_RANGE
    )
    session = with_settings(spark, {"spark.sql.shuffle.partitions": 64})
    pending_df = SyncState(session, output_dir).still_to_send(
        Dataset(session, data_dir).sessions()
    )
    assert count_shuffles_above(pending_df, "Bucketed: true") == [0, 0]
    assert ids(pending_df) == ["april"]


@pytest.mark.side_by_side
def test_past_week_query_prunes_partitions_and_includes_year_long_event(
    spark, tmp_path
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    out_of_range_entries = [
        entry(year, start=f"{year}-03-01T18:00:00Z") for year in ("2024", "2026")
    ]
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path / "the input",
            {"calendar_pages": [make_page(*out_of_range_entries)]},
        ),
    )
    dataset.sync_inputs(state := SyncState(spark, str(tmp_path)))
    # Corrupt the initial input and its ingested partitions so that any later read of them fails.
    processed_files = [
        *tmp_path.glob("inputs/**/*.parquet"),
        *tmp_path.glob("*/calendar_pages*/*"),
    ]
    for file in processed_files:
        file.write_bytes(bytes(file.stat().st_size))
    year_long_entry = entry(
        "season", start="2024-03-01T00:00:00Z", minutes=365 * 24 * 60
    )
    misdated_response = make_stress_response(
        "1999-01-01", make_stress_series("2025-03-01T19:00Z", 10, 80)
    )
    add_file(
        tmp_path / "the input",
        "calendar_pages",
        [make_page(entry("new"), year_long_entry)],
    )
    add_file(tmp_path / "the input", "stress_days", [misdated_response])
    entries_df, estimator = dataset.sync_inputs(state)

    week_events_df = events_in_range(entries_df, SyncRange.of(now=utc("2025-03-02")))
    stress_df = estimator.around(find_sessions(week_events_df)).stress_responses
    for pruned_df in (week_events_df, stress_df):
        assert re.search(
            r"PartitionFilters: [^]]*period#\w+ >=[^]]*period#\w+ <=",
            get_physical_plan(pruned_df),
        )
    assert (len(processed_files), ids(week_events_df), stress_df.count()) == (
        3,
        ["new", "season"],
        1,
    )


@pytest.mark.side_by_side
def test_files_are_ingested_exactly_once_despite_interruption(spark, tmp_path):
    input_tables = {"calendar_pages": [make_page(entry("first"))]}
    dataset = Dataset(spark, write_tables(tmp_path, input_tables))
    state = SyncState(spark, str(tmp_path))
    assert ids(dataset.filed_entries(state)) == ["first"]
    add_file(tmp_path, "calendar_pages", [make_page(entry("second"))])
    with stopped_before_commit("entries", state.path):
        dataset.filed_entries(state)
    for _ in range(2):
        assert ids(dataset.filed_entries(state)) == ["first", "second"]


@pytest.mark.side_by_side
def test_single_file_table_is_reingested_when_overwritten(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    state = SyncState(spark, str(tmp_path))
    for version in (1, 2):
        add_file(
            tmp_path / "draft",
            "calendar_pages",
            [make_page(entry(f"version {version}"))],
        )
        (staged_file,) = tmp_path.glob("draft/*/*")
        os.utime(
            staged_file.replace(tmp_path / "calendar_pages.parquet"), (version, version)
        )
        assert ids(dataset.filed_entries(state)) == [f"version {version}"]


@pytest.mark.side_by_side
def test_first_dry_run_does_not_copy_historical_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"calendar_pages": [make_page(entry("e"))]}
    )
    dry_run_df = queries.session_sync_dry_run(
        spark, data_dir, utc("2025-03-02"), f"{tmp_path}/out"
    )
    assert ids(dry_run_df) == ["e"]
    assert [folder.name for folder in (tmp_path / "out").iterdir()] == ["listing"]


@pytest.mark.side_by_side
def test_redelivery_reads_only_outbox_file_containing_event(spark, tmp_path):
    session = with_settings(spark, {})
    state = SyncState(session, str(tmp_path))
    payload_expr = "named_struct('activityName', 'Training ' || id) AS payload"
    for start_id in (0, 30):
        ids_df = session.range(start_id, start_id + 30, numPartitions=3)
        state.send(
            ids_df.selectExpr(
                "1L AS athlete_id", "string(id) AS event_id", payload_expr
            )
        )
    part_files = list(tmp_path.glob("outbox/*/*/*.json"))
    # Corrupt the other part files so that reading any of them raises a checksum error.
    for file in (file for file in part_files if "Training 42" not in file.read_text()):
        file.write_bytes(bytes(file.stat().st_size))
    redeliveries_df = redeliver(
        state, make_df(session, "upload_results", [make_upload_attempt("42", 500)])
    )
    assert (
        len(part_files),
        collect_sorted(redeliveries_df, "payload.activityName"),
    ) == (6, [("Training 42",)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        state.outbox.read().collect()


@pytest.mark.side_by_side
def test_single_event_lookup_prunes_large_ledger_to_one_bucket(spark, tmp_path):
    session = with_settings(spark, SMALL_BROADCAST_CONF)
    state = SyncState(session, str(tmp_path), buckets=8)
    events_df = session.range(100).selectExpr(
        "1L AS athlete_id", "string(id) AS event_id"
    )
    state.send(
        events_df.selectExpr("*", "named_struct('activityName', 'Training') AS payload")
    )
    assert corrupt_files_without(tmp_path / "ledger", "event_id", "42") == 7
    assert (
        ids(
            state.still_to_send(make_df(session, "sync_ledger", make_ledger_rows("42")))
        )
        == []
    )
    assert ids(
        redeliver(
            state, make_df(session, "upload_results", [make_upload_attempt("42", 500)])
        )
    ) == ["42"]


def test_failed_upload_is_redelivered_until_it_succeeds(spark, sync, state):
    upload_results = []

    def redeliver_after(*new_results: dict) -> dict:
        upload_results.extend(new_results)
        redeliveries_df = redeliver(
            state, make_df(spark, "upload_results", upload_results)
        )
        return collect_as_dict(redeliveries_df, "event_id", "failures")

    sync(**MARCH_RANGE)
    with stopped_before_commit("redeliveries"):
        redeliver_after(
            make_upload_attempt("game", 500), make_upload_attempt("never sent", 500)
        )
    assert redeliver_after() == redeliver_after() == {"game": 1}
    outbox_df = state.outbox.read().filter("event_id = 'game'")
    assert collect_sorted(
        state.redeliveries.read(), *outbox_df.columns
    ) == collect_sorted(outbox_df)
    assert redeliver_after(make_upload_attempt("game", None, at="2025-01-01")) == {
        "game": 2
    }
    assert (
        redeliver_after(
            make_upload_attempt("game", 200),
            make_upload_attempt("game", 503, at="2025-12-01"),
        )
        == {}
    )
    assert ids(state.redeliveries.read()) == ["game", "game"]
    assert ids(state.ledger.confirmed.read()) == ["game", "uploaded"]


def test_ledger_records_only_successful_uploads_and_is_append_only(
    spark, state, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", {"sync_ledger": make_ledger_rows("old", "old")}
    )
    queries.record_upload_results(spark, data_dir, state.path)
    upload_results = [
        make_upload_attempt("old", 500),
        make_upload_attempt("new", 200),
        make_upload_attempt("new", 201),
        make_upload_attempt("silent", None),
    ]
    add_file(tmp_path / "in", "upload_results", upload_results * 2)
    add_file(tmp_path / "in", "sync_ledger", make_ledger_rows("added"))
    with stopped_before_commit("confirmed"):
        queries.record_upload_results(spark, data_dir, state.path)
    assert ids(state.ledger.read()) in (["old"], ["added", "old"])
    for _ in range(2):
        report_df = queries.record_upload_results(spark, data_dir, state.path)
        status_by_event = collect_as_dict(
            report_df, "event_id", "newly_recorded", "successes"
        )
        assert status_by_event == {
            "added": (False, 0),
            "new": (True, 2),
            "old": (False, 0),
        }
