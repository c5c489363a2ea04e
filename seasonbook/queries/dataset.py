"""Access to a directory of input tables and the derived views shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seasonbook.operators.activities import classify_sport, clean_activities
from seasonbook.operators.sessions import find_sessions, unsynced_events
from seasonbook.plans.session_sync import Estimator
from seasonbook.sources.calendar import parse_listed_events
from seasonbook.sources.ledger import read_ledger
from seasonbook.sources.tables import read_table, stream_table
from seasonbook.sources.weights import get_daily_weights
from seasonbook.stores.download_store import DownloadStore
from seasonbook.stores.sync_inputs import (
    StagingTable,
    create_entry_staging_table,
    stress_landing,
)
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(self.spark, self.folder, name, files_per_batch)

    def activities(self) -> DataFrame:
        return clean_activities(self.table("activity_log"))

    def labelled_activities(self) -> DataFrame:
        return classify_sport(self.activities(), self.table("sport_labels"))

    def entries(self) -> DataFrame:
        return parse_listed_events(self.table("calendar_pages"))

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.folder)

    def sessions(self) -> DataFrame:
        return find_sessions(self.entries())

    def unsynced_sessions(self) -> DataFrame:
        return unsynced_events(self.sessions(), self.ledger())

    def stored_sessions(self, only_unsynced: bool = False) -> DataFrame:
        """Materialize the sessions to avoid recomputing them in operators that reuse them."""
        sessions = self.unsynced_sessions() if only_unsynced else self.sessions()
        return materialize(sessions, "sessions")

    def weights(self) -> DataFrame:
        return get_daily_weights(self.table("weight_days"))

    def estimator(self) -> Estimator:
        return Estimator(self.table("weight_days"), self.table("stress_days"))

    def stress_landing(self, state: SyncState) -> StagingTable:
        """Return the time-partitioned stress staging table stored alongside `state`."""
        return stress_landing(self.spark, self.folder, state.inputs)

    def landed_estimator(self, state: SyncState) -> Estimator:
        """Return an estimator over the stress data staged so far, without listing source files."""
        return Estimator(
            self.table("weight_days"), self.stress_landing(state).table.read()
        )

    def filed_entries(self, state: SyncState, dry_run: bool = False) -> DataFrame:
        """Return interval-indexed entries from the imported table or the `state` staging table."""
        if (
            imported_table := DownloadStore(self.spark, self.folder).entries.table
        ).exists():
            return imported_table.read()
        staging = create_entry_staging_table(self.spark, self.folder, state.inputs)
        return (
            self.entries()
            if dry_run and not staging.table.exists()
            else staging.catch_up()
        )

    def sync_inputs(
        self, state: SyncState, dry_run: bool = False
    ) -> list[DataFrame | Estimator]:
        """Refresh the staging tables and return the entries and an estimator backed by them.

        If a staging table does not exist, a dry run reads the source table to avoid a full backfill.
        """

        def build_estimator() -> Estimator:
            staging = self.stress_landing(state)
            if dry_run and not staging.table.exists():
                return self.estimator()
            return Estimator(self.table("weight_days"), staging.catch_up())

        return run_concurrently(
            self.spark, lambda: self.filed_entries(state, dry_run), build_estimator
        )
