"""Helpers for materializing intermediate tables and running independent steps concurrently."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seasonbook import filesystem

Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_dir()


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="seasonbook-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/seasonbook-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet in the checkpoint directory and read it back.

    The table survives executor loss, truncates the lineage and gives the optimizer its actual size.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Within the context, Spark also deletes each step's shuffle files as soon as the step finishes,
    so a multi-step job only needs enough disk for its largest shuffle.
    """
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = filesystem.locate(spark, scratch_dir)

    def materialize_scratch(df: DataFrame, name: str) -> DataFrame:
        return _write_and_read(df, f"{scratch_dir}/{name}-{uuid.uuid4().hex[:12]}")

    try:
        with configured(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield materialize_scratch
    finally:
        fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, without overriding any the session has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily set this thread's active session, which Spark uses to resolve data sources."""
    session_cls = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous = session_cls.getActiveSession()
    session_cls.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_cls.setActiveSession(previous.get() if previous.isDefined() else None)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Results are returned in input order. Any failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
