"""Read and write web pages in indexed WARC archives.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. The reader
takes any subset of that index and fetches only those byte ranges, coalescing nearby records into
one request. Responses are written and indexed first, so that each revisit can reference the exact
record that holds its payload.
"""

import functools
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from seasonbook import filesystem
from seasonbook.llm import warc_records
from seasonbook.llm.batching import map_rows
from seasonbook.llm.warc_records import RESPONSE, REVISIT, RecordLocation, Record
from seasonbook.operators.lookups import (
    broadcast_stored_if_small,
    salt,
    salted_join,
    shuffle_partitions,
)
from seasonbook.workspace import materialize, scratch_tables

_METADATA_SCHEMA = "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING"
INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file STRING, offset BIGINT, length BIGINT"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload BINARY"

ByteRange = tuple[int, int]


@dataclass(frozen=True)
class Archive:
    """A folder containing `warc/*.warc.gz` and `index/`. Files not in the index are ignored."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read_records(
        self, index_df: DataFrame, max_gap: int = 64 << 10, max_read: int = 8 << 20
    ) -> DataFrame:
        """Read the stored record for each row of `index_df` and verify its digest.

        Records at most `max_gap` bytes apart share a request, up to `max_read` bytes per request.
        """
        byte_ranges = (
            index_df.select("file", "offset", "length")
            # Use a fixed partition count, because index row size does not reflect the read cost.
            .repartition(
                shuffle_partitions(self.spark), "file", floor(col("offset") / max_read)
            ).sortWithinPartitions("file", "offset")
        )
        read_partition = functools.partial(
            _read_records, uri=self.files_uri(), max_gap=max_gap, max_read=max_read
        )
        return map_rows(byte_ranges, read_partition, RECORD_SCHEMA)

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Read records like `read_records`, resolving revisit payloads against the full index."""
        revisits = index_df.filter(col("record_type") == REVISIT)
        originals = (
            self.index()
            .filter(col("record_type") == RESPONSE)
            .join(
                revisits.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
            .dropDuplicates(["payload_digest"])
        )
        resolved = _fill_from_originals(
            self.read_records(revisits), self.read_records(originals), ["payload"]
        )
        responses = index_df.filter(col("record_type") == RESPONSE)
        return self.read_records(responses).unionByName(resolved)

    def files_uri(self) -> str:
        """Return the URI of the WARC directory in the format that Arrow filesystems expect."""
        folder = filesystem.qualify_path(self.spark, f"{self.folder}/warc")
        return quote(folder.replace("s3a://", "s3://", 1), safe=":/@")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> Archive:
    """Archive rows of `page_id`, `url` and `html` in a new folder shared by all executors.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Null ids sort lowest, and rows tied for
    the largest id are all responses. Null html becomes an empty payload, and a null or empty URL
    becomes `about:blank`. Each row gets a unique record id, and payloads are never split across
    records. Each task attempt writes its own files and the index is committed last, so orphaned
    files from a lost executor are never read.
    """
    archive = Archive(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
        salt(archive.spark, "page_id", "url").alias("salt"),
    )
    content_window = Window.partitionBy("content")
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content", "salt")
        .agg(F.max("page_id").alias("owner"), count("*").alias("copies"))
        .withColumn("owner", F.max("owner").over(content_window))
        .withColumn("copies", F.sum("copies").over(content_window))
        .filter("copies > 1")
    )
    new_writer = functools.partial(
        _RollingWarcWriter,
        uri=archive.files_uri(),
        date=f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        max_file_bytes=max_file_bytes,
        compression_level=compression_level,
    )
    is_revisit = col("copies").isNotNull() & ~col("owner").eqNullSafe(col("page_id"))
    with scratch_tables(archive.spark, "warc") as store:
        pages_to_write = hashed_pages.join(
            broadcast_stored_if_small(store(duplicates, "shared")),
            ["content", "salt"],
            "left",
        )
        pages_to_write = pages_to_write.select(
            "page_id", "url", "payload", when(is_revisit, col("owner"))
        )
        entries = map_rows(
            pages_to_write,
            functools.partial(_write_responses, new_writer),
            INDEX_SCHEMA,
        )
        entries = store(entries, "entries")
        responses = entries.filter(col("record_type") == RESPONSE)
        revisits = _join_original_locations(
            entries.filter(col("record_type") == REVISIT), responses
        )
        revisits = map_rows(
            revisits, functools.partial(_write_revisits, new_writer), INDEX_SCHEMA
        )
        responses.unionByName(revisits).write.parquet(f"{folder}/index")
    return archive


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's `columns` from its original response, which must be in `records`."""
    records = materialize(records, "warc-records")
    responses = records.filter(col("record_type") == RESPONSE)
    revisits = records.filter(col("record_type") == REVISIT)
    originals = responses.dropDuplicates(["payload_digest"])
    return responses.unionByName(_fill_from_originals(revisits, originals, columns))


def coalesce_byte_ranges(
    byte_ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted `(start, end)` byte ranges so that each group can be fetched in one request."""
    group = []
    for start, end in byte_ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _fill_from_originals(
    revisits: DataFrame, originals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    lookup = originals.select("payload_digest", *columns)
    return salted_join(
        revisits.drop(*columns), lookup, ["payload_digest"], ["page_id"], "left"
    )


def _join_original_locations(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each revisit's metadata, followed by the first location of its original response."""
    locations = responses.groupBy(
        "payload_digest", col("page_id").alias("refers_to")
    ).agg(F.min(struct("file", "offset")).alias("original"))
    joined = salted_join(
        revisits, locations, ["payload_digest", "refers_to"], ["page_id", "url"]
    )
    return joined.select(*Record._fields[:-1], "original.*")


class _RollingWarcWriter:
    """Writes records to new WARC files, rolling over when a file reaches `max_file_bytes`."""

    def __init__(
        self, uri: str, date: str, max_file_bytes: int, compression_level: int
    ):
        self._system, self._root = FileSystem.from_uri(uri)
        self._date = date
        self._max_file_bytes = max_file_bytes
        self._level = compression_level
        self._name, self._file = None, None

    def append(
        self, record: Record, original_location: RecordLocation | None = None
    ) -> tuple[str, int, int]:
        """Write a record and return its file, offset and length."""
        if self._file is None or self._file.tell() >= self._max_file_bytes:
            self.close()
            self._system.create_dir(self._root)
            self._name = f"{uuid.uuid4().hex}.warc.gz"
            path = f"{self._root}/{self._name}"
            self._file = self._system.open_output_stream(path, compression=None)
        location = RecordLocation(self._name, self._file.tell())
        gzip_member = warc_records.serialize(
            record, self._date, self._level, location, original_location
        )
        return *location, self._file.write(gzip_member)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _write_responses(
    new_writer: Callable[[], _RollingWarcWriter], pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write responses and yield an index entry per page. Revisit entries have no location yet."""
    with closing(new_writer()) as writer:
        for page_id, url, payload, refers_to in pages:
            record_type = RESPONSE if refers_to is None else REVISIT
            digest = warc_records.payload_digest(payload)
            metadata = (
                page_id,
                warc_records.target_uri(url),
                record_type,
                refers_to,
                digest,
            )
            if record_type == RESPONSE:
                yield *metadata, *writer.append(Record(*metadata, payload))
            else:
                yield *metadata, None, None, None


def _write_revisits(
    new_writer: Callable[[], _RollingWarcWriter], rows: Iterator[tuple]
) -> Iterator[tuple]:
    with closing(new_writer()) as writer:
        for *metadata, file, offset in rows:
            yield *metadata, *writer.append(
                Record(*metadata, None), RecordLocation(file, offset)
            )


def _read_records(
    entries: Iterator[tuple], uri: str, max_gap: int, max_read: int
) -> Iterator[Record]:
    fs, root = FileSystem.from_uri(uri)
    for file_name, file_entries in itertools.groupby(entries, itemgetter(0)):
        byte_ranges = ((offset, offset + length) for _, offset, length in file_entries)
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for group in coalesce_byte_ranges(byte_ranges, max_gap, max_read):
                base_offset = group[0][0]
                data = file.read_at(group[-1][1] - base_offset, base_offset)
                for start, end in group:
                    yield warc_records.parse(
                        data[start - base_offset : end - base_offset]
                    )
