"""Storage for published reports: chart tables and Markdown documents by period, such as `2024`.

    runs/<run>/<table>/period=<period>/     Parquet
    runs/<run>/markdown/<period>/<part>/    one .md file per athlete
    periods/<period>/<run>                  an empty marker file per published run

A run writes all its tables before creating its period markers, so readers never see partial
output. A full run overwrites exactly the requested periods, even if it has no rows for them. An
amending run replaces or removes only the reports listed in its `amended` table.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from seasonbook import filesystem
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.rows import union_by_name
from seasonbook.stores.text_files import list_committed_files, write_text_files
from seasonbook.workspace import run_concurrently

REPORT_KEYS = ["athlete_id", "period"]
AMENDED = "amended"

_AMENDS = ".amends"


class ReportFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def current_runs(self) -> dict[str, list[str]]:
        """Map each published period to its latest full run and any later amending runs."""
        runs = {}
        for period, run in filesystem.find_paths(
            self.spark, f"{self.path}/periods", "*/*"
        ):
            runs[period] = (
                [*runs.get(period, []), run] if run.endswith(_AMENDS) else [run]
            )
        return runs

    def read(self, table: str, periods: Iterable[object] | None = None) -> DataFrame:
        """Read a table's current rows for the given periods (all periods by default)."""
        return self._current_rows(table, periods).drop("run")

    def markdown_files(self, periods: Iterable[object] | None = None) -> DataFrame:
        """Return the file `path` of each current report, from the run that last rendered it."""
        documents = self._current_rows("documents", periods)
        runs = {
            run for period_runs in self.current_runs().values() for run in period_runs
        }
        files = union_by_name(
            *(self._files_of(run).withColumn("run", lit(run)) for run in runs)
        )
        return files.join(documents, [*REPORT_KEYS, "run"], "left_semi").drop("run")

    def markdown_folder(self, period: object) -> str:
        """Return the latest run's Markdown directory. After a full run, it holds every report."""
        return (
            f"{self.path}/runs/{self.current_runs()[str(period)][-1]}/markdown/{period}"
        )

    def amendments(self) -> list[DataFrame]:
        """Return the `amended` table of each current amending run, with a `run` column added."""
        amending_runs = {
            period: [run for run in runs if run.endswith(_AMENDS)]
            for period, runs in self.current_runs().items()
        }
        return self._parts(AMENDED, amending_runs)

    def new_run(self, period: Column, amends: bool = False) -> "ReportRun":
        """Create a run whose output is partitioned by the `period` expression."""
        latest_runs = (runs[-1] for runs in self.current_runs().values())
        last_run_no = max((int(run.split(".")[0]) for run in latest_runs), default=0)
        name = (
            f"{last_run_no + 1:06d}.{uuid.uuid4().hex[:8]}{_AMENDS if amends else ''}"
        )
        return ReportRun(self, name, period)

    def _files_of(self, run: str) -> DataFrame:
        markdown_dir = f"{self.path}/runs/{run}/markdown"
        return list_committed_files(
            self.spark, markdown_dir, "athlete_id BIGINT, period STRING"
        )

    def _current_rows(self, table: str, periods: Iterable[object] | None) -> DataFrame:
        runs = self.current_runs()
        requested = list(runs if periods is None else map(str, periods))
        if missing := [period for period in requested if period not in runs]:
            raise FileNotFoundError(
                f"{self.path} has no report for {', '.join(missing)}"
            )
        if not requested:
            raise FileNotFoundError(f"{self.path} has no reports")
        df = union_by_name(
            *self._parts(table, {period: runs[period] for period in requested})
        )
        if not (amendments := self.amendments()):
            return df
        latest = (
            union_by_name(*amendments)
            .groupBy(*REPORT_KEYS)
            .agg(F.max("run").alias("latest"))
        )
        is_current = col("run") == coalesce("latest", "run")
        return (
            df.join(prepare_for_skew_join(latest), REPORT_KEYS, "left")
            .filter(is_current)
            .select(df.columns)
        )

    def _parts(
        self, table: str, runs_by_period: Mapping[str, list[str]]
    ) -> list[DataFrame]:
        periods_by_run = defaultdict(list)
        for period, runs in runs_by_period.items():
            for run in runs:
                periods_by_run[run].append(period)
        return [
            _read_table(self.spark, f"{self.path}/runs/{run}/{table}")
            .filter(col("period").isin(periods))
            .withColumn("run", lit(run))
            for run, periods in periods_by_run.items()
        ]


class ReportRun:
    """The output of one job, hidden from readers until it is published."""

    def __init__(self, folder: ReportFolder, name: str, period: Column) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._name = name
        self._path = f"{folder.path}/runs/{name}"
        self._period = period.cast("string")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back so downstream steps can reuse the result."""
        path = f"{self._path}/{table}"
        if "period" not in df.columns:
            df = df.withColumn("period", self._period)
        df.write.partitionBy("period").parquet(path)
        filesystem.create_file(self.spark, f"{path}/_SCHEMA", df.schema.json())
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return _read_table(self.spark, f"{self._path}/{table}").drop("period")

    def write_all(
        self, builders: Mapping[str, Callable[..., DataFrame]], *inputs: object
    ) -> dict[str, DataFrame]:
        """Build and write all tables concurrently from the same inputs."""

        def build_and_write(table: str) -> DataFrame:
            return self.write(table, builders[table](*inputs))

        steps = (partial(build_and_write, table) for table in builders)
        return dict(zip(builders, run_concurrently(self.spark, *steps)))

    def write_documents(self, documents: DataFrame, as_files: bool = True) -> DataFrame:
        """Write rows of `file_name` and `markdown` as a table and, optionally, as text files."""
        written_df = self.write("documents", documents)
        if as_files:
            files = written_df.withColumns(
                {"period": self._period, "text": col("markdown")}
            )
            write_text_files(
                files.select(*REPORT_KEYS, "file_name", "text"),
                f"{self._path}/markdown",
            )
        return written_df

    def publish(self, periods: Iterable[object] | None = None) -> None:
        """Mark this run as current for the given periods.

        Defaults to the periods it wrote plus, for a full run, all previously published periods.
        """
        if periods is None:
            partitions = filesystem.find_paths(self.spark, self._path, "*/period=*")
            periods = {name.removeprefix("period=") for _, name in partitions}
            if not self._name.endswith(_AMENDS):
                periods |= set(self.folder.current_runs())
        for period in set(periods):
            filesystem.create_file(
                self.spark, f"{self.folder.path}/periods/{period}/{self._name}"
            )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(filesystem.read_file(spark, f"{path}/_SCHEMA"))
    )
    return spark.read.schema(schema).parquet(path)
