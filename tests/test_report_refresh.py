from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from seasonbook.plans.reporting import publish_reviews
from seasonbook.queries.comparison import report_refresh_job
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.report_folder import ReportFolder
from tests.building import (
    activity,
    add_file,
    make_export_activity,
    make_export,
    collect_sorted,
    write_tables,
)
from tests.stopping import stopped_before_commit


@pytest.mark.side_by_side
def test_refresh_rebuilds_or_removes_only_affected_reports_despite_interruption(
    spark, tmp_path
):
    log_rows = [
        activity(f"{year}-05-01 10:00:00", athlete_id=n)
        for year in (2024, 2025)
        for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", {"activity_log": log_rows})
    output_dir = str(tmp_path / "out")
    reviews, comparisons = (
        ReportFolder(spark, f"{output_dir}/{name}")
        for name in ("reviews", "comparisons")
    )

    def refresh():
        return report_refresh_job(spark, data_dir, output_dir=output_dir)

    refresh()
    initial_files = set(collect_sorted(reviews.markdown_files()))
    exports = [
        make_export([make_export_activity()] * count, athlete_id=n)
        for n, count in ((1, 3), (2, 0), (3, 1))
    ]
    add_file(tmp_path / "in", "activity_exports", exports)
    with stopped_before_commit("runs", f"{output_dir}/reviews"):
        refresh()
    expected_changes = [
        (1, "2024", "rebuilt", 1, 3, 1, 3),
        (1, "2024_vs_2025", "rebuilt", 2, 4, 2, 4),
        (1, "2025", "kept", 1, 1, 1, 1),
        (2, "2024", "removed", 1, None, 1, None),
        (2, "2024_vs_2025", "removed", 2, None, 2, None),
        (2, "2025", "kept", 1, 1, 1, 1),
        (3, "2024", "created", None, 1, None, 1),
    ]
    assert collect_sorted(refresh()) == expected_changes
    assert collect_sorted(comparisons.read("documents"), "athlete_id") == [(1,)]

    files = collect_sorted(reviews.markdown_files())
    assert {file[:2] for file in initial_files.intersection(files)} == {
        (1, "2025"),
        (2, "2025"),
    }
    stored_df = ActivityStore(spark, f"{output_dir}/refreshed_store").read()
    full_run = publish_reviews(
        stored_df, None, str(tmp_path / "full"), markdown_files=False
    )
    documents = [
        (*report_key, Path(path).read_text(encoding="utf-8"))
        for *report_key, path in files
    ]
    assert documents == collect_sorted(
        full_run.folder.read("documents"), "athlete_id", "period", "markdown"
    )

    run_paths = set(Path(output_dir).glob("*/runs/*"))
    assert collect_sorted(refresh()) == expected_changes
    assert set(Path(output_dir).glob("*/runs/*")) == run_paths


def test_log_and_report_tables_are_written_without_sorting(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    max_writers_by_path = {}

    def record_conf_and_write(writer, path, *args, **kwargs):
        max_writers_by_path[path] = int(spark.conf.get(conf_key))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    log_rows = [activity(f"{year}-05-01 10:00:00") for year in (2021, 2022, 2023)]
    data_dir = write_tables(tmp_path / "in", {"activity_log": log_rows})
    output_dir = str(tmp_path / "out")
    changes_df = report_refresh_job(spark, data_dir, output_dir=output_dir)
    assert collect_sorted(changes_df, "period", "outcome") == [
        (f"{year}", "kept") for year in (2021, 2022, 2023)
    ]
    assert any(path.endswith("/calorie_trend") for path in max_writers_by_path)
    assert all(
        limit > len(log_rows)
        for path, limit in max_writers_by_path.items()
        if path.startswith(output_dir)
    )
    assert spark.conf.get(conf_key) == "0"
