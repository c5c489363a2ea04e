"""The activity store: raw activities, stored and replaced one whole athlete-year at a time.

Each change is one batch, partitioned by `record` and `log_year`, so writes are atomic and a year
can be read on its own. There are three record types:

* `year`: marks an athlete-year as stored and identifies its export. It may have no activities.
* `activity`: a raw activity. `seq` is its position in the log or in its export.
* `session`: marks a calendar event as added as an activity, so that it is not added again.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from seasonbook.functions.measures import nan_to_null, sum_or_zero
from seasonbook.keys import ATHLETE_YEAR_KEY, EVENT_KEY
from seasonbook.operators.activities import flatten_type, filter_activities
from seasonbook.operators.lookups import broadcast_if_small, prepare_for_skew_join
from seasonbook.operators.rows import first_per_key, last_per_key, union_by_name
from seasonbook.operators.uploads import sessions_as_activities
from seasonbook.session import CONCURRENT_WRITER_CONF
from seasonbook.sources.exports import explode_activities, classify_exports
from seasonbook.sources.tables import SCHEMAS, empty_table
from seasonbook.stores.batches import Batch, BatchTable
from seasonbook.stores.bucketed import AppendOnceTable
from seasonbook.workspace import configured

_SCHEMA = """
    record STRING, athlete_id BIGINT, log_year INT, export_id BIGINT, event_id STRING, seq BIGINT,
    activity_id BIGINT, activity_name STRING, type_key STRING, start_time_local STRING,
    duration DOUBLE, distance DOUBLE, calories DOUBLE, elevation_gain DOUBLE,
    average_speed DOUBLE, received_at TIMESTAMP"""

# Batch labels. A replacing batch supersedes all older activities of its athlete-years.
_NEW_YEARS = "new-years"
_REPLACING = "replacing"
_SESSIONS = "sessions"

_EXPORT_ORDER = ["received_at", "export_id"]


class ActivityStore:
    """An activity store rooted at one folder.

    Each export is validated once and its verdict is persisted. Exports are then selected by key
    alone, and only the bodies of the selected exports are parsed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = BatchTable(
            spark, f"{path}/records", _SCHEMA, ["record", "log_year"]
        )
        self._verdicts = AppendOnceTable(
            spark,
            f"{path}/export_verdicts",
            f"{SCHEMAS['activity_exports']}, verdict STRING",
            ["export_id"],
        )

    def import_log(self, log_df: DataFrame) -> None:
        """Store the athlete-years of an activity log that are not stored yet."""
        if self._table.batches():
            log_df = log_df.join(
                prepare_for_skew_join(self.years()), ATHLETE_YEAR_KEY, "left_anti"
            )
        years_df = log_df.select(*ATHLETE_YEAR_KEY).distinct()
        with configured(self.spark, CONCURRENT_WRITER_CONF):
            self._table.append(
                _union_records(year=years_df, activity=flatten_type(log_df)), _NEW_YEARS
            )

    def land(self, exports_df: DataFrame, skip: DataFrame | None = None) -> None:
        """Store the earliest valid export of each athlete-year that is not stored yet.

        Existing years are never updated, even if incomplete. `skip` lists athlete-years to exclude
        because they are stored elsewhere.
        """
        missing_df = self._valid_exports(exports_df).join(
            self.years(), ATHLETE_YEAR_KEY, "left_anti"
        )
        if skip is not None:
            missing_df = missing_df.join(skip, ATHLETE_YEAR_KEY, "left_anti")
        # An export also contains the uploaded sessions, so it supersedes those added to this store.
        has_only_new_years = all(
            batch.label == _NEW_YEARS for batch in self._table.batches()
        )
        earliest_df = first_per_key(missing_df, ATHLETE_YEAR_KEY, _EXPORT_ORDER)
        self._store_exports(
            exports_df, earliest_df, _NEW_YEARS if has_only_new_years else _REPLACING
        )

    def refresh(self, exports_df: DataFrame) -> None:
        """Upsert each athlete-year from its latest valid export, if newer than the stored one."""
        version = struct(*_EXPORT_ORDER)
        stored_df = self.years().select(*ATHLETE_YEAR_KEY, version.alias("in_force"))
        updates_df = (
            last_per_key(
                self._valid_exports(exports_df), ATHLETE_YEAR_KEY, _EXPORT_ORDER
            )
            .join(stored_df, ATHLETE_YEAR_KEY, "left")
            .filter(~(version <= col("in_force")).eqNullSafe(True))
            .drop("in_force")
        )
        self._store_exports(exports_df, updates_df, _REPLACING)

    def validate(self, exports_df: DataFrame) -> None:
        """Validate exports that are new to the store, without parsing the bodies of known ones."""
        if self._verdicts.exists():
            new_ids_df = self._verdicts.unknown(
                exports_df.select("export_id")
            ).distinct()
            if (new_ids_df := broadcast_if_small(new_ids_df)).isEmpty():
                return
            exports_df = exports_df.join(new_ids_df, "export_id", "left_semi")
        self._verdicts.add(classify_exports(exports_df))

    def quarantine(self) -> DataFrame:
        """Return every invalid export seen so far, with its body and `verdict`."""
        return self._verdicts.read().filter(col("verdict").isNotNull())

    def add_sessions(self, estimates_df: DataFrame) -> None:
        """Add estimated sessions as activities, each at most once."""
        existing_df = self._stored("session").select(*EVENT_KEY)
        new_df = sessions_as_activities(estimates_df).join(
            existing_df, EVENT_KEY, "left_anti"
        )
        records_df = new_df.withColumn("record", explode(lit(["activity", "session"])))
        self._table.append(_align_to_schema(records_df), _SESSIONS)

    def years(self) -> DataFrame:
        """Return the stored athlete-years with their current `export_id` and `received_at`."""
        years_df = self._stored("year").select(
            *ATHLETE_YEAR_KEY, "export_id", "received_at", "batch"
        )
        if self._replacing_batches():
            years_df = last_per_key(years_df, ATHLETE_YEAR_KEY, ["batch"])
        return years_df.drop("batch")

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the current raw activities for the given years, or for all years by default."""
        years = None if years is None else list(years)
        df = filter_activities(self._stored("activity"), years)
        if replacing_batches := self._replacing_batches():
            replaced_df = (
                filter_activities(self._stored("year", replacing_batches), years)
                .groupBy(*ATHLETE_YEAR_KEY)
                .agg(F.max("batch").alias("since"))
            )
            is_current = col("since").isNull() | (col("batch") >= col("since"))
            df = df.join(
                broadcast_if_small(replaced_df), ATHLETE_YEAR_KEY, "left"
            ).filter(is_current)
        return df.drop("batch", "since")

    def inventory(self) -> DataFrame:
        """Return the export id, activity count and raw totals per athlete-year, even if empty."""
        activities_df = self.read().withColumn("is_activity", lit(True))
        return (
            union_by_name(self.years(), activities_df)
            .groupBy(*ATHLETE_YEAR_KEY)
            .agg(
                F.max("export_id").alias("export_id"),
                count("is_activity").alias("activities"),
                sum_or_zero(nan_to_null("duration")).alias("duration_s"),
                sum_or_zero(nan_to_null("distance")).alias("distance_m"),
                sum_or_zero(nan_to_null("calories")).alias("calories"),
            )
        )

    def copy_to(self, path: str) -> "ActivityStore":
        """Compact current records into a new store, so reads need not filter out replaced years."""
        target = ActivityStore(self.spark, path)
        if target._table.batches():
            raise ValueError(f"{path} already holds a store")
        target._verdicts.add(self._verdicts.read())
        sessions_df = self._stored("session").drop("batch")
        target._table.append(
            _union_records(year=self.years(), activity=self.read(), session=sessions_df)
        )
        return target

    def _valid_exports(self, exports_df: DataFrame) -> DataFrame:
        """Validate the given exports and return the valid ones, without their bodies."""
        has_prior_verdicts = self._verdicts.exists()
        self.validate(exports_df)
        verdicts_df = self._verdicts.read()
        if has_prior_verdicts:
            incoming_ids_df = self._verdicts.aligned(exports_df.select("export_id"))
            verdicts_df = verdicts_df.join(incoming_ids_df, "export_id", "left_semi")
        valid_df = verdicts_df.filter(col("verdict").isNull())
        return valid_df.select(
            *ATHLETE_YEAR_KEY, "export_id", col("fetched_at").alias("received_at")
        )

    def _store_exports(
        self, exports_df: DataFrame, selected_df: DataFrame, label: str
    ) -> None:
        if (selected_df := broadcast_if_small(selected_df)).isEmpty():
            return
        bodies_df = exports_df.select("export_id", "body").join(
            selected_df, "export_id"
        )
        activities_df = explode_activities(bodies_df.dropDuplicates(["export_id"]))
        activities_df = activities_df.withColumnRenamed("element_no", "seq")
        self._table.append(
            _union_records(year=selected_df.hint("rebalance"), activity=activities_df),
            label,
        )

    def _stored(
        self, record_type: str, batches: list[Batch] | None = None
    ) -> DataFrame:
        records_df = self._table.read_batches(batches or self._table.batches())
        return records_df.filter(col("record") == record_type).drop("record")

    def _replacing_batches(self) -> list[Batch]:
        return [
            batch for batch in self._table.batches()[1:] if batch.label == _REPLACING
        ]


def _union_records(**dfs_by_type: DataFrame) -> DataFrame:
    """Tag each DataFrame with its record type and union them into the store's schema."""
    tagged_dfs = (
        df.withColumn("record", lit(record_type))
        for record_type, df in dfs_by_type.items()
    )
    return _align_to_schema(union_by_name(*tagged_dfs))


def _align_to_schema(records_df: DataFrame) -> DataFrame:
    empty_df = empty_table(records_df.sparkSession, _SCHEMA)
    return union_by_name(empty_df, records_df).select(empty_df.columns)
