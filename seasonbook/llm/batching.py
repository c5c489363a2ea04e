"""Batching utilities that bound Python worker memory when row sizes vary widely."""

import ctypes
import functools
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

Item = TypeVar("Item")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few MB, unless the session already sets a limit.

    The setting is read at execution time, so it is left in place. It never affects results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers, whose allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(function: Callable) -> Callable:
    """Decorate a function to call `release_memory` after it returns."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs):
        result = function(*args, **kwargs)
        release_memory()
        return result

    return wrapper


def batches_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total size of `limit`; an oversized item is its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_of(item)
        if batch and batch_size + item_size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, in Arrow batches of bounded size."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in batches
            for row in zip(*(col.to_pylist() for col in batch.columns))
        )
        for outputs in batches_by_size(
            function(inputs), _estimate_row_bytes, BATCH_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*outputs))), schema=arrow_schema)
            outputs.clear()
            release_memory()

    return df.mapInArrow(map_partition, schema)


def _estimate_row_bytes(row: tuple) -> int:
    return sum(64 + (len(value) if hasattr(value, "__len__") else 0) for value in row)
