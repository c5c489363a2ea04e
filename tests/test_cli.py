import json
from pathlib import Path

import pytest

from seasonbook.cli import main
from seasonbook.queries.catalog import all_queries
from seasonbook.sources.tables import read_table
from tests.building import (
    add_file,
    make_export_activity,
    entry,
    make_page,
    make_upload_attempt,
    save,
    write_tables,
)
from tests.two_seasons import TWO_SEASONS

MARCH_ARGS = ["--start", "2025-03-01", "--end", "2025-03-31"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    input_tables = {
        "activity_log": TWO_SEASONS,
        "calendar_pages": [make_page(entry("e"))],
        "upload_results": [make_upload_attempt("e", 500)],
        "athlete_settings": [{"athlete_id": 1, "time_zone": "Asia/Tokyo"}],
    }
    path_args = [
        "--data",
        write_tables(tmp_path / "in", input_tables),
        "--output",
        str(tmp_path / "out"),
    ]

    def run_cli(*arguments: str) -> str:
        main([*arguments, *path_args])
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


@pytest.mark.parametrize(
    ("arguments", "period"),
    [(["review", "2025"], "2025"), (["compare", "2024", "2025"], "2024_vs_2025")],
)
def test_report_commands_print_output_directory(run, arguments, period):
    printed_period, output_dir = run(*arguments).strip().split(": ")
    assert printed_period == period
    assert len(list(Path(output_dir).glob("*/*.md"))) == 1


def test_sync(run):
    assert "01.03.2025 19:00" in run("sync", *MARCH_ARGS, "--dry-run")
    assert "02.03.2025 03:00" in run(
        "sync", *MARCH_ARGS, "--dry-run", "--athlete-settings"
    )
    assert run("sync", *MARCH_ARGS).startswith("1 sessions")
    assert run("sync", *MARCH_ARGS).startswith("0 sessions")
    assert run("redeliver").startswith("1 failed uploads")


def test_dry_run_writes_all_sessions_without_truncating_titles(run, tmp_path):
    title = "Training " + "with a long title " * 5
    add_file(
        tmp_path / "in",
        "calendar_pages",
        [make_page(*(entry(f"{n}", title) for n in range(30)))],
    )
    summary, output_dir = (
        run("sync", *MARCH_ARGS, "--dry-run").splitlines()[-1].split(" explained in ")
    )
    lines = [
        line
        for file in Path(output_dir).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert summary.startswith("31 sessions") and len(lines) == 31
    assert sum(json.loads(line)["summary"] == title for line in lines) == 30


def test_rejected_ledger_file_fails_import_and_blocks_athlete_sync(run, tmp_path):
    save(tmp_path, "ledgers/athlete_id=1/ids.json", "")
    with pytest.raises(SystemExit, match="1 ledger files were refused"):
        run("import-ledger", str(tmp_path / "ledgers"))
    assert run("sync", *MARCH_ARGS).splitlines()[-1].startswith("0 sessions")


def test_query_writes_result_to_parquet(spark, run, tmp_path):
    run("query", "annual_totals")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_invalid_arguments_exit_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("compare", "2024", "2024")
    assert "itself" in capsys.readouterr().err


def test_import_and_review_end_to_end(spark, tmp_path):
    export_path = (
        tmp_path / "downloads/activity_exports/athlete_id=7/log_year=2024/year.json"
    )
    export_path.parent.mkdir(parents=True)
    export_path.write_text(
        json.dumps([make_export_activity(activityType={"typeKey": "hiking"})])
    )
    data_args = ["--data", str(tmp_path / "tables")]
    for _ in range(2):
        main(["import", *data_args, str(tmp_path / "downloads")])
    assert read_table(spark, str(tmp_path / "tables"), "activity_exports").count() == 1

    main(["review", *data_args, "--output", str(tmp_path / "out")])
    (review_path,) = tmp_path.glob("out/**/year_review_2024_athlete_7.md")
    assert "1.0 h on 05/01 (Walking/Hiking)" in review_path.read_text(encoding="utf-8")
