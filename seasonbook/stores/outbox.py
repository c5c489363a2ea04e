"""Upload payloads, stored as JSON Lines in `batch=<batch>/part=<n>/`.

A part is the output of one task, so its size is bounded regardless of the batch size. The ledger
records each event's batch and part, so refetching a payload reads only that partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id

from seasonbook import filesystem
from seasonbook.keys import EVENT_KEY
from seasonbook.operators.uploads import PAYLOAD_SCHEMA
from seasonbook.sources.tables import SCHEMAS
from seasonbook.stores.batches import Batch, BatchTable

RECORD_SCHEMA = (
    f"{SCHEMAS['sync_ledger']}, start_local TIMESTAMP_NTZ, payload {PAYLOAD_SCHEMA}"
)
LOCATION_COLUMNS = ["batch", "part"]
LOCATION_SCHEMA = "batch STRING, part INT"

_RECORDED = "_RECORDED"


class Outbox:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._table = BatchTable(
            spark, path, f"{RECORD_SCHEMA}, part INT", ["part"], "json"
        )

    def batches(self) -> list[Batch]:
        return self._table.batches()

    def append(self, payloads_df: DataFrame) -> None:
        self._table.append(
            payloads_df.withColumn("part", spark_partition_id()), "payloads"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("part")

    def locations(self, batches: Sequence[Batch]) -> DataFrame:
        """Return the event key and `LOCATION_COLUMNS` of each payload in the given batches."""
        return self._table.read_batches(batches).select(*EVENT_KEY, *LOCATION_COLUMNS)

    def fetch(self, events_df: DataFrame) -> DataFrame:
        """Replace `LOCATION_COLUMNS` in a stored table of events with the records they point to.

        This uses dynamic partition pruning. The broadcast has at most one row per partition, so it
        is smaller than Spark's own file listing of the outbox.
        """
        # Dynamic partition pruning only applies if the pruning side has a filter of its own.
        partitions_df = (
            events_df.select(LOCATION_COLUMNS).filter(col("part") >= 0).distinct()
        )
        records_df = self._table.read_batches(self.batches())
        pruned_df = records_df.join(
            broadcast(partitions_df), LOCATION_COLUMNS, "left_semi"
        ).drop(*LOCATION_COLUMNS)
        return pruned_df.join(events_df.drop(*LOCATION_COLUMNS), EVENT_KEY)

    def unrecorded(self) -> list[Batch]:
        """List batches whose ids may be missing from the ledger. Only the latest can qualify."""
        latest = self._table.last_batch()
        return (
            [latest]
            if latest and not filesystem.exists(self.spark, self._receipt(latest))
            else []
        )

    def mark_recorded(self, batch: Batch) -> None:
        filesystem.create_file(self.spark, self._receipt(batch))

    def _receipt(self, batch: Batch) -> str:
        return f"{self._table.folder(batch)}/{_RECORDED}"
