"""Fault injection helpers that fail a job after it writes data but before it commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

_FAILURE_MESSAGE = "stopped for the test"

_failure_points: list[tuple[str, str]] = []


def _should_fail(path: str) -> bool:
    return any(
        path.startswith(root) and f"/{name}/" in f"{path}/"
        for root, name in tuple(_failure_points)
    )


def inject_marker_failure(create_file: Callable) -> Callable:
    """Wrap the commit marker writer so that it fails at the registered failure points."""

    def create_or_fail(spark, path, text=""):
        if _should_fail(path):
            raise RuntimeError(_FAILURE_MESSAGE)
        create_file(spark, path, text)

    return create_or_fail


def inject_insert_failure(insert: Callable) -> Callable:
    """Wrap a bucketed table's insert so that it fails after writing about half of the rows."""

    def insert_or_fail(table, df):
        if _should_fail(table.path):
            insert(table, df.filter(spark_partition_id() % 2 == 0))
            raise RuntimeError(_FAILURE_MESSAGE)
        insert(table, df)

    return insert_or_fail


def inject_sink_failure(start: Callable) -> Callable:
    """Wrap a file sink's start method so that one task fails after emitting all of its rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().partitionId() == 0:
            raise RuntimeError(_FAILURE_MESSAGE)

    def start_or_fail(table, stream, every=None):
        if _should_fail(table.path):
            stream = stream.mapInArrow(fail_after_last_batch, stream.schema)
        return start(table, stream, every)

    return start_or_fail


def corrupt_files_without(folder: Path, column: str, value: object) -> int:
    """Corrupt Parquet files that lack `value` in `column` so reads fail; return the file count."""
    files = folder.glob("*/*.parquet")
    unmatched_files = [
        file for file in files if value not in pq.read_table(file)[column].to_pylist()
    ]
    for file in unmatched_files:
        file.write_bytes(bytes(file.stat().st_size))
    return len(unmatched_files)


@contextmanager
def stopped_before_commit(folder_name: str, root: str = "") -> Iterator[None]:
    """Inject a failure before any commit under `folder_name` and assert that the job raises it."""
    _failure_points.append((root, folder_name))
    try:
        with pytest.raises(Exception, match=_FAILURE_MESSAGE):
            yield
    finally:
        _failure_points.remove((root, folder_name))
