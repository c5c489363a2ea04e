"""Tables for lookups by key, stored as Spark's native bucketed and sorted Parquet tables.

Spark gets the bucketing metadata from the catalog, so joining or grouping by the keys never
shuffles the table: only the smaller side of the join is shuffled. On first use, a table is
registered as an external table in the session's current database. Losing the catalog entry is
harmless, since the folder name, `buckets=<n>`, has everything needed to register it again.

A sort-merge join reads a bucket only if the other side has a row in the matching partition. Looking
up a few keys therefore reads only a few buckets, regardless of the bucket count.

Appends are atomic per file, not per write. That is safe for both table types defined here, because
each row is valid on its own and writing it again is idempotent.
"""

import hashlib
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from seasonbook import filesystem
from seasonbook.operators.lookups import shuffle_partitions
from seasonbook.operators.rows import last_per_key
from seasonbook.sources.tables import to_nullable_ddl, empty_table
from seasonbook.workspace import new_scratch_path

_ddl_lock = threading.Lock()


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table that is created lazily on the first write and reads as empty until then.

    `buckets` limits join parallelism. It only applies to a new table, and defaults to the
    session's number of shuffle partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    buckets: int | None = field(default=None, kw_only=True)

    @classmethod
    @contextmanager
    def scratch(
        cls, df: DataFrame, keys: Sequence[str], purpose: str
    ) -> Iterator[DataFrame]:
        """Shuffle `df` once into a temporary table in the shared folder, deleted on exit.

        Downstream aggregations, joins and windows whose keys include `keys` then need no further
        shuffle. Unlike a cache, the table survives executor loss.
        """
        spark = df.sparkSession
        table = cls(spark, new_scratch_path(spark, purpose), to_nullable_ddl(df), keys)
        fs, location = filesystem.locate(spark, table.path)
        table_name = table._declare()
        try:
            table._insert(table.aligned(df))
            yield table.read()
        finally:
            spark.sql(f"DROP TABLE {table_name}")
            fs.delete(location, True)

    def exists(self) -> bool:
        return self._stored_buckets() is not None

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.stored_rows()

    def stored_rows(self) -> DataFrame:
        if not self.exists():
            return empty_table(self.spark, self.schema)
        self.spark.catalog.refreshTable(table_name := self._declare())
        return self.spark.table(table_name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the buckets. Otherwise Spark may shuffle the table instead."""
        return df.repartition(self._bucket_count(), *self.keys)

    def copy_to(self, path: str, buckets: int | None = None) -> Self:
        """Compact the table into a new folder, one file per bucket, optionally rebucketing it."""
        target = replace(self, path=path, buckets=buckets or self._bucket_count())
        if target.exists():
            raise ValueError(f"{path} already holds a table")
        target._insert(target.aligned(self.read()))
        return target

    def _insert(self, aligned_df: DataFrame) -> None:
        table_name = self._declare()
        aligned_df.select(self.spark.table(table_name).columns).write.insertInto(
            table_name
        )

    def _stored_buckets(self) -> int | None:
        folders = filesystem.find_paths(self.spark, self.path, "buckets=*")
        if len(folders) > 1:
            raise ValueError(
                f"{self.path} holds several tables; only one of them may be there"
            )
        return int(folders[0][0].removeprefix("buckets=")) if folders else None

    def _bucket_count(self) -> int:
        return self._stored_buckets() or self.buckets or shuffle_partitions(self.spark)

    def _declare(self) -> str:
        buckets = self._bucket_count()
        keys = ", ".join(self.keys)
        location = filesystem.qualify_path(self.spark, f"{self.path}/buckets={buckets}")
        table_name = f"seasonbook_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        # With FileOutputCommitter v1, output from the completed tasks of a crashed job would be
        # committed by the next job, duplicating the rows that it rewrites.
        ddl = f"""
            CREATE TABLE {table_name} ({self.schema}) USING parquet
            OPTIONS ('mapreduce.fileoutputcommitter.algorithm.version' '2')
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"""
        with _ddl_lock:
            if not self.spark.catalog.tableExists(table_name):
                filesystem.create_folder(self.spark, location)
                self.spark.sql(ddl)
        return table_name


@dataclass(frozen=True)
class AppendOnceTable(BucketedTable):
    """An insert-only table with one immutable row per key."""

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return self._aligned_unknown(df) if self.exists() else df

    def look_up(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the table on its keys, adding the stored columns."""
        # Without the merge hint, Spark would broadcast a small `df` and scan every bucket.
        return self.aligned(df).join(self.stored_rows().hint("merge"), list(self.keys))

    def add(self, df: DataFrame) -> None:
        """Insert one row per new key. If interrupted, retry with the same rows."""
        self._insert(self._aligned_unknown(df).dropDuplicates(list(self.keys)))

    def _aligned_unknown(self, df: DataFrame) -> DataFrame:
        # A `left_anti` join would be pushed below the repartition and lose the bucket alignment.
        existing_keys_df = self.stored_rows().select(
            *self.keys, lit(True).alias("is_known")
        )
        joined_df = self.aligned(df).join(existing_keys_df, list(self.keys), "left")
        return joined_df.filter(col("is_known").isNull()).select(df.columns)


@dataclass(frozen=True)
class VersionedTable(BucketedTable):
    """A table in which each key's current row is the one with the highest `version` columns."""

    version: Sequence[str]

    def read(self) -> DataFrame:
        """Read the latest row per key. A key's versions share a bucket, so no shuffle is needed."""
        return last_per_key(self.stored_rows(), self.keys, self.version)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking stored versions. Use for rows known to be newer."""
        self._insert(self.aligned(df))

    def merge(self, df: DataFrame) -> None:
        """Upsert the latest row per key, unless the table has the same or a higher version."""
        incoming_df = last_per_key(self.aligned(df), self.keys, self.version).alias(
            "offered"
        )
        key_conditions = [
            col(f"offered.{key}") == col(f"stored.{key}") for key in self.keys
        ]
        incoming_version, stored_version = (
            struct(*(f"{side}.{name}" for name in self.version))
            for side in ("offered", "stored")
        )
        is_superseded = [*key_conditions, incoming_version <= stored_version]
        self._insert(
            incoming_df.join(
                self.stored_rows().alias("stored"), is_superseded, "left_anti"
            )
        )
