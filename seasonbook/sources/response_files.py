"""Read service responses saved as JSON, recursively from a folder, in either of two formats.

A `.json` file holds one response. The request parameters are encoded in the folder names, as in
`athlete_id=7/log_year=2024/march.json`. The file's modification time is used as the download time,
and its id is a hash of the path and that time.

A JSON Lines file is a bundle, which tasks can read in parallel. Each line is one download:

    {"id": 1, "athlete_id": 7, "log_year": 2024, "fetched_at": "2025-03-01T08:00:00Z", "body": []}

Its `body` is the response, either inline or as a string. Lines with the same `id` are the same
download. A missing `id` defaults to a hash of the path and the line, and a missing `fetched_at` to
the file's modification time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    from_json,
    isnull,
    json_object_keys,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from seasonbook import filesystem
from seasonbook.functions.times import parse_instant
from seasonbook.operators.rows import union_by_name, with_columns_once
from seasonbook.sources.json_bodies import (
    STRICT_JSON_OPTIONS,
    rejection_reason,
    is_object,
)
from seasonbook.sources.tables import SCHEMAS, VALID_VERDICT, create_stream_reader

Reader = DataFrameReader | DataStreamReader

# Columns that a validated download has in addition to those of its table.
PROVENANCE_SCHEMA = "file STRING, refused_text STRING"
# Rejection reason for a download with a missing request parameter, such as the athlete or date.
MISSING_REQUEST_REASON = "no_request"

# Matches the standard JSON Lines extension and the part files of Spark's text writer.
_JSON_LINES_GLOB = "{*.jsonl,part-*.txt}"


class ResponseFiles(NamedTuple):
    """The valid `responses`, and the `broken` ones with their `file` and rejection `reason`."""

    responses: DataFrame
    broken: DataFrame

    @classmethod
    def of(cls, validated_df: DataFrame) -> "ResponseFiles":
        is_usable = col("verdict") == VALID_VERDICT
        rejected_df = validated_df.filter(~is_usable).withColumnRenamed(
            "verdict", "reason"
        )
        return cls(
            validated_df.filter(is_usable).drop("file", "refused_text", "verdict"),
            rejected_df.select("file", "reason", "refused_text"),
        )


@dataclass(frozen=True)
class ResponseFormat:
    """A download type: its `request` schema and a `judge` function that validates and parses it."""

    request: str
    judge: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read and validate all downloads. A zero-byte file is blank and has no download time."""
        files_df = read_downloads(spark, folder, self.request)
        return self.judge(
            union_by_name(files_df, _read_bundles(spark.read, folder, self.request))
        )

    def stream(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream validated downloads from new files. A zero-byte file produces no row."""
        reader = create_stream_reader(spark, files_per_batch)
        files_df = files_to_downloads(read_whole_files(reader, folder), self.request)
        return self.judge(
            union_by_name(files_df, _read_bundles(reader, folder, self.request))
        )


def read_whole_files(reader: Reader, folder: str) -> DataFrame:
    """Read the path, modification time and full `text` of each `.json` file."""
    return _read_text_files(reader, folder, "*.json", whole=True)


def read_json_lines(reader: Reader, folder: str) -> DataFrame:
    """Read the `text` of each non-blank line, with its file's path and modification time."""
    return _read_text_files(reader, folder, _JSON_LINES_GLOB, whole=False).filter(
        col("text").rlike(r"\S")
    )


def read_downloads(spark: SparkSession, folder: str, request_schema: str) -> DataFrame:
    """Read each `.json` file, including empty ones, as a download (see `files_to_downloads`)."""
    text_df = read_whole_files(spark.read, folder)
    # Only paths are selected, so this scan does not open any file.
    listing_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    non_empty_df = listing_df.select(
        filesystem.normalize_file_uri("_metadata.file_path").alias("file")
    )
    empty_df = filesystem.list_scanned_files(text_df).join(
        non_empty_df, "file", "left_anti"
    )
    return files_to_downloads(
        union_by_name(text_df, empty_df.withColumn("text", lit(""))), request_schema
    )


def files_to_downloads(files_df: DataFrame, request_schema: str) -> DataFrame:
    """Convert whole files to downloads: `file`, `id`, request columns, `fetched_at` and `body`."""
    request_columns = (
        regexp_extract("file", f".*/{field.name}=([^/]*)/", 1)
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(request_schema)
    )
    downloads = files_df.select(
        "file",
        xxhash64("file", "modified_at").alias("id"),
        *request_columns,
        col("modified_at").alias("fetched_at"),
        col("text").alias("body"),
    )
    return downloads.withColumn(
        "flaw", missing_request_reason(*StructType.fromDDL(request_schema).names)
    )


def missing_request_reason(*columns: str | Column) -> Column:
    return when(
        array_contains(array(*map(isnull, columns)), True), MISSING_REQUEST_REASON
    )


def judge(
    downloads: DataFrame, table_name: str, is_usable: Column, **content: Column
) -> DataFrame:
    """Add a `verdict` to each download and project it to a table whose first column is the id.

    The `content` columns are set only for valid downloads. Rejected downloads keep their raw body
    in `refused_text`.
    """
    body = col("body")
    is_valid = col("verdict") == VALID_VERDICT
    verdict = coalesce(
        "flaw", when(is_usable, VALID_VERDICT).otherwise(rejection_reason(body))
    )
    id_column, *other_columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return with_columns_once(downloads, verdict=verdict).select(
        col("id").alias(id_column),
        *(
            when(is_valid, content[name]).alias(name) if name in content else name
            for name in other_columns
        ),
        "file",
        when(~is_valid, body).alias("refused_text"),
        "verdict",
    )


def validate_json_objects(
    downloads: DataFrame,
    table_name: str,
    body_schema: str,
    has_expected_keys: Callable[[Column], Column],
    **content: Column,
) -> DataFrame:
    """Validate responses whose body is a single JSON object.

    The body is parsed with `body_schema` into `parsed`, which the `content` columns can reference.
    `has_expected_keys` uses the object's keys to distinguish a real response from an error payload.
    """
    body = col("body")
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    parsed = from_json(body, f"{body_schema}, misfit STRING", options)
    matches_schema = (
        is_object(body)
        & has_expected_keys(json_object_keys(body))
        & col("parsed.misfit").isNull()
    )
    return judge(
        with_columns_once(downloads, parsed=parsed),
        table_name,
        matches_schema,
        **content,
    )


def _read_text_files(
    reader: Reader, folder: str, pattern: str, whole: bool
) -> DataFrame:
    text_df = reader.text(
        folder, wholetext=whole, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return text_df.select(
        filesystem.normalize_file_uri("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("text"),
    )


def _read_bundles(reader: Reader, folder: str, request_schema: str) -> DataFrame:
    """Read JSON Lines bundles as downloads. A malformed line's raw text is used as its body."""
    text = col("text")
    line = col("line")
    is_well_formed = col("is_whole")
    schema = f"id BIGINT, {request_schema}, fetched_at STRING, body STRING"
    lines_df = with_columns_once(
        read_json_lines(reader, folder), is_whole=is_object(text)
    )
    lines_df = with_columns_once(
        lines_df,
        line=when(is_well_formed, from_json(text, schema, STRICT_JSON_OPTIONS)),
    )
    request_columns = [
        line[name].alias(name) for name in StructType.fromDDL(request_schema).names
    ]
    return lines_df.select(
        "file",
        coalesce(line["id"], xxhash64("file", text)).alias("id"),
        *request_columns,
        coalesce(parse_instant(line["fetched_at"]), "modified_at").alias("fetched_at"),
        when(is_well_formed, line["body"]).otherwise(text).alias("body"),
        when(is_well_formed, missing_request_reason(*request_columns))
        .otherwise(rejection_reason(text))
        .alias("flaw"),
    )
