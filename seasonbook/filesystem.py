"""File utilities for any Hadoop-compatible file system that Spark can write to."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def normalize_file_uri(uri: str | Column) -> Column:
    """Normalize `file:///a` to `file:/a`, since Spark reports the same file in both forms."""
    return regexp_replace(uri, r"\A(\w+):///", "$1:/")


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return one `file` row per input file of a scan, including empty files that yield no rows.

    The paths go from Spark's file listing straight into a DataFrame without passing through Python.
    """
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return listing.select(normalize_file_uri("value").alias("file"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, ...]]:
    """Return the paths matching a glob, relative to `folder`, as sorted tuples of segments."""
    depth = pattern.count("/") + 1
    matches = _glob(spark, folder, pattern)
    return sorted(
        tuple(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Iterate over the matching names in a folder in descending order, fetching each lazily."""
    return (
        match.getPath().getName() for match in reversed(_glob(spark, folder, pattern))
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    """Return the `FileStatus` of each glob match. Hadoop sorts them by path."""
    escaped_folder = re.sub(r"([\[\]{}*?])", r"\\\1", folder)
    fs, hadoop_path = locate(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
