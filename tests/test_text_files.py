from pathlib import Path

import pyarrow as pa
import pytest

from seasonbook.stores.text_files import (
    TextFilesWriter,
    list_committed_files,
    write_text_files,
)
from tests.building import collect_sorted

pytestmark = pytest.mark.side_by_side


def read_published_files(spark, output_dir: Path) -> dict[str, str]:
    files = collect_sorted(
        list_committed_files(spark, str(output_dir), "file_name STRING")
    )
    return {name: Path(path).read_bytes().decode() for name, path in files}


def attempt(writer: TextFilesWriter, text: str):
    batch_data = {"period": ["2024"], "file_name": ["a.md"], "text": [text]}
    return writer.write(iter([pa.record_batch(batch_data)]))


def make_numbered_files(spark, file_name_expr: str):
    return spark.range(0, 20, 1, 6).selectExpr(
        "string(2024 + id % 2) period",
        f"{file_name_expr} file_name",
        "repeat('ü\r\n', int(id)) text",
    )


def test_writes_one_file_per_row_and_rejects_overwrite(spark, tmp_path):
    output_dir = tmp_path / "the reports"
    files_df = make_numbered_files(spark, "id || '.md.gz'")
    write_text_files(files_df, str(output_dir))
    with pytest.raises(Exception, match="already holds"):
        write_text_files(files_df, str(output_dir))
    assert read_published_files(spark, output_dir) == {
        f"{n}.md.gz": "ü\r\n" * n for n in range(20)
    }
    assert len(list(output_dir.glob("2025/*/*"))) == 10


def test_only_committed_task_attempt_is_published(spark, tmp_path):
    writer = TextFilesWriter(tmp_path.as_uri())
    attempt(writer, "lost")
    writer.commit([attempt(writer, "won"), writer.write(iter([]))])
    assert [file.read_text() for file in tmp_path.rglob("*.md")] == ["won"]
    attempt(writer, "a straggler")
    assert read_published_files(spark, tmp_path) == {"a.md": "won"}


def test_failed_job_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="cannot name"):
        write_text_files(
            make_numbered_files(spark, "if(id = 19, '../a.md', id || '.md')"),
            str(tmp_path),
        )
    assert read_published_files(spark, tmp_path) == {}


def test_abort_removes_only_its_own_files(tmp_path):
    attempt(TextFilesWriter(tmp_path.as_uri()), "another job's")
    writer = TextFilesWriter(tmp_path.as_uri())
    attempt(writer, "unfinished")
    writer.abort([attempt(writer, "finished"), None])
    assert [file.read_text() for file in tmp_path.rglob("*.md")] == ["another job's"]
