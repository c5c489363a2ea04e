"""Append-only tables written in atomic batches.

Each batch is a new folder, `batch=<number>.<label>.<random>`, and is committed only once its marker
file exists. A partially written batch is therefore never read, even on object stores.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seasonbook import filesystem
from seasonbook.sources.tables import to_nullable_ddl, empty_table

_COMMIT_MARKER = "_COMMITTED"
# The JSON writer would otherwise truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Batch:
    """A committed batch. Names sort in write order."""

    name: str

    @property
    def number(self) -> int:
        return int(self.name.split(".")[0])

    @property
    def label(self) -> str:
        return self.name.split(".")[1]


@dataclass(frozen=True)
class BatchTable:
    """A table stored as a folder of batches. It reads as empty until a batch is committed."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        markers = filesystem.find_paths(
            self.spark, self.path, f"batch=*/{_COMMIT_MARKER}"
        )
        return [Batch(folder.removeprefix("batch=")) for folder, _ in markers]

    def last_batch(self) -> Batch | None:
        """Return the latest committed batch without inspecting older ones."""
        for folder in filesystem.iter_names_descending(
            self.spark, self.path, "batch=*"
        ):
            if filesystem.exists(self.spark, f"{self.path}/{folder}/{_COMMIT_MARKER}"):
                return Batch(folder.removeprefix("batch="))
        return None

    def next_number(self) -> int:
        return latest.number + 1 if (latest := self.last_batch()) else 1

    def append(self, df: DataFrame, label: str = "rows") -> Batch:
        batch = Batch(f"{self.next_number():010d}.{label}.{uuid.uuid4().hex[:8]}")
        folder = self.folder(batch)
        df.write.save(
            folder, self.file_format, partitionBy=list(self.partition_by), **_OPTIONS
        )
        filesystem.create_file(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return batch

    def read(self) -> DataFrame:
        """Read a snapshot of all committed batches; later writes do not change the result."""
        return self.read_batches(self.batches()).drop("batch")

    def read_latest(self) -> DataFrame:
        """Read only the latest batch, for tables in which each batch is a full snapshot."""
        return self.read_batches(
            [latest] if (latest := self.last_batch()) else []
        ).drop("batch")

    def read_batches(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, with the batch name in the `batch` partition column."""
        schema = f"{self.schema}, batch STRING"
        if not batches:
            return empty_table(self.spark, schema)
        folders = [self.folder(batch) for batch in batches]
        reader = self.spark.read.options(basePath=self.path, **_OPTIONS)
        return reader.load(folders, self.file_format, schema)

    def folder(self, batch: Batch) -> str:
        return f"{self.path}/batch={batch.name}"


def write_result(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit `df` as the latest batch under `path` and return a DataFrame that reads it back."""
    table = BatchTable(df.sparkSession, path, to_nullable_ddl(df), partition_by)
    return table.read_batches([table.append(df)]).select(df.columns)
