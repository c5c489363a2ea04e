"""A data source that writes each row to its own named UTF-8 file.

    <folder>/<period>/<attempt>/<file_name>     text files
    <folder>/_index/<attempt>.parquet           index of file paths and metadata
    <folder>/_COMMITTED                         manifest of committed task attempts

Spark may retry a task or run it speculatively. Each attempt therefore writes to its own
directories, and the manifest lists the attempts Spark accepted. No data files are renamed, so the
commit costs the same on an object store and for any number of files, and a straggler cannot modify
a published file.
"""

import contextlib
import itertools
import sys
import threading
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from seasonbook import filesystem
from seasonbook.sources.tables import empty_table
from seasonbook.workspace import activated

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INDEX = "_index"
_MANIFEST = "_COMMITTED"
# Spark allows re-registering a data source, but rejects concurrent first registrations.
_registration_lock = threading.Lock()


def write_text_files(files: DataFrame, output_dir: str) -> None:
    """Write rows of `period`, `file_name` and `text` as files in a new directory.

    Any additional columns are stored in the index.
    """
    spark = files.sparkSession
    with activated(spark):
        with _registration_lock:
            spark.dataSource.register(TextFilesDataSource)
        files.write.save(
            filesystem.qualify_path(spark, output_dir),
            TextFilesDataSource.name(),
            "append",
        )


def list_committed_files(
    spark: SparkSession, output_dir: str, columns_ddl: str
) -> DataFrame:
    """Return the index columns in `columns_ddl`, followed by `path`, for each committed file."""
    schema = f"{columns_ddl}, path STRING"
    manifest = f"{output_dir}/{_MANIFEST}"
    attempts = (
        filesystem.exists(spark, manifest)
        and filesystem.read_file(spark, manifest).split()
    )
    if not attempts:
        return empty_table(spark, schema)
    index = spark.read.schema(schema).parquet(
        *(_index_path(output_dir, attempt) for attempt in attempts)
    )
    return index.withColumn("path", concat(lit(f"{output_dir}/"), "path"))


class TextFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "seasonbook_text_files"

    def writer(self, schema, overwrite: bool) -> "TextFilesWriter":
        if overwrite:
            raise ValueError(
                "published files are never overwritten; write to a new folder"
            )
        return TextFilesWriter(self.options["path"])


@dataclass
class TextFilesCommitMessage(WriterCommitMessage):
    """The id of a task attempt that wrote all its files, or `None` if it had no rows."""

    attempt: str | None


class TextFilesWriter(DataSourceArrowWriter):
    def __init__(self, output_uri: str) -> None:
        self._uri = quote(output_uri.replace("s3a://", "s3://", 1), safe=":/@")
        self._job = uuid.uuid4().hex[:12]
        fs, root = FileSystem.from_uri(self._uri)
        if fs.get_file_info(f"{root}/{_MANIFEST}").type != FileType.NotFound:
            raise FileExistsError(f"{output_uri} already holds committed files")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TextFilesCommitMessage:
        context = TaskContext.get()
        attempt = (
            f"{self._job}-{context.taskAttemptId() if context else uuid.uuid4().hex}"
        )
        fs, root = FileSystem.from_uri(self._uri)
        index_batches = (
            _write_batch(fs, root, attempt, batch)
            for batch in iterator
            if batch.num_rows
        )
        if (first_batch := next(index_batches, None)) is None:
            return TextFilesCommitMessage(None)
        fs.create_dir(f"{root}/{_INDEX}")
        with pq.ParquetWriter(
            _index_path(root, attempt), first_batch.schema, fs
        ) as index_writer:
            for index_batch in itertools.chain([first_batch], index_batches):
                index_writer.write_batch(index_batch)
        return TextFilesCommitMessage(attempt)

    def commit(self, messages: list[TextFilesCommitMessage]) -> None:
        accepted_attempts = {message.attempt for message in messages if message.attempt}
        fs, root = FileSystem.from_uri(self._uri)
        fs.create_dir(root)
        self._discard_attempts(keep=accepted_attempts)
        temp_path = f"{root}/{_MANIFEST}.{self._job}"
        with fs.open_output_stream(temp_path) as manifest:
            manifest.write("\n".join(sorted(accepted_attempts)).encode())
        fs.move(temp_path, f"{root}/{_MANIFEST}")

    def abort(self, messages: list[TextFilesCommitMessage | None]) -> None:
        self._discard_attempts(keep=())

    def _discard_attempts(self, keep: Collection[str]) -> None:
        """Delete the output of this job's attempts that are not in `keep`.

        Anything a straggler writes afterwards is never committed.
        """
        fs, root = FileSystem.from_uri(self._uri)
        for child in fs.get_file_info(FileSelector(root, allow_not_found=True)):
            if child.is_file:
                continue
            for entry in fs.get_file_info(FileSelector(child.path)):
                attempt = entry.base_name.removesuffix(".parquet")
                if attempt.startswith(f"{self._job}-") and attempt not in keep:
                    with contextlib.suppress(OSError):
                        (fs.delete_file if entry.is_file else fs.delete_dir)(entry.path)


def _write_batch(
    fs: FileSystem, root: str, attempt: str, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Write one file per row and return the batch with `text` replaced by the file's `path`."""
    periods = list(map(_validate_file_name, batch["period"].to_pylist()))
    file_names = map(_validate_file_name, batch["file_name"].to_pylist())
    for period in set(periods):
        fs.create_dir(f"{root}/{period}/{attempt}")
    paths = [f"{period}/{attempt}/{name}" for period, name in zip(periods, file_names)]
    for path, text in zip(paths, batch["text"].fill_null("")):
        with fs.open_output_stream(f"{root}/{path}", compression=None) as stream:
            stream.write(text.as_buffer())
    return batch.drop_columns("text").append_column("path", pa.array(paths))


def _validate_file_name(name: str | None) -> str:
    if not name or "/" in name or name[0] in "._":
        raise ValueError(f"{name!r} cannot name a published file or folder")
    return name


def _index_path(output_dir: str, attempt: str) -> str:
    return f"{output_dir}/{_INDEX}/{attempt}.parquet"
