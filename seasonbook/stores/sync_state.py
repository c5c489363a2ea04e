"""Persistent state of the calendar sync: its outbox, ledger and quarantine.

Payloads are written before their ids, and the two writes are not atomic. An outbox batch is marked
as recorded once all its ids are in the ledger. If a run stops before that, the next run records
them before looking for new sessions, so no session is lost or sent twice.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.estimates import EXPLANATION_SCHEMA
from seasonbook.operators.lookups import broadcast_if_small
from seasonbook.sources.calendar import RAW_ENTRY_SCHEMA
from seasonbook.sources.tables import SCHEMAS
from seasonbook.stores.batches import BatchTable
from seasonbook.stores.bucketed import AppendOnceTable
from seasonbook.stores.outbox import LOCATION_SCHEMA, RECORD_SCHEMA, Outbox

_LEDGER_SCHEMA = SCHEMAS["sync_ledger"]
_REDELIVERY_SCHEMA = f"{RECORD_SCHEMA}, failures BIGINT, last_attempt_id BIGINT"
_REJECTED_SCHEMA = f"{RAW_ENTRY_SCHEMA}, reason STRING"
_ENTRY_KEYS = ["page_id", "entry_no"]
_HOLD_SCHEMA = "athlete_id BIGINT, file STRING, reason STRING"


class Ledger:
    """Tracks the events the sync has processed, in tables bucketed by event key.

    `sent` holds events written to the outbox. Only events in `confirmed` are known to have reached
    the service; the rest are redelivered if their upload fails. The latest batch of `holds` lists
    athletes whose upload history is unknown because their ledger file was rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        sent_schema = f"{_LEDGER_SCHEMA}, {LOCATION_SCHEMA}"
        self.sent = AppendOnceTable(
            spark, f"{path}/ledger", sent_schema, EVENT_KEY, buckets=buckets
        )
        self.confirmed = AppendOnceTable(
            spark, f"{path}/confirmed", _LEDGER_SCHEMA, EVENT_KEY, buckets=buckets
        )
        self.holds = BatchTable(spark, f"{path}/holds", _HOLD_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per sent or confirmed event."""
        return (
            self.sent.read()
            .select(EVENT_KEY)
            .join(self.confirmed.read(), EVENT_KEY, "full")
        )

    def open_events(self, events: DataFrame) -> DataFrame:
        """Return events that are neither sent nor confirmed, excluding athletes on hold."""
        if self.holds.last_batch():
            athletes_on_hold = broadcast_if_small(
                self.holds.read_latest().select(ATHLETE_KEY)
            )
            events = events.join(athletes_on_hold, ATHLETE_KEY, "left_anti")
        return self.sent.unknown(self.confirmed.unknown(events))


class SyncState:
    """The sync's state tables under one directory. Each reads as empty until its first write.

    `buckets` is the bucket count for a new ledger; about one per five million events is enough.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.inputs = f"{path}/inputs"
        self.ledger = Ledger(spark, path, buckets)
        self.quarantine = AppendOnceTable(
            spark, f"{path}/quarantine", _REJECTED_SCHEMA, _ENTRY_KEYS
        )
        self.outbox = Outbox(spark, f"{path}/outbox")
        self.redeliveries = BatchTable(
            spark, f"{path}/redeliveries", _REDELIVERY_SCHEMA, (), "json"
        )
        self.listing = BatchTable(
            spark, f"{path}/listing", EXPLANATION_SCHEMA, (), "json"
        )

    def adopt(self, external_ledger: DataFrame) -> None:
        """Record externally uploaded events as confirmed, skipping those already confirmed."""
        self.ledger.confirmed.add(external_ledger.select(EVENT_KEY))

    def still_to_send(self, sessions: DataFrame) -> DataFrame:
        """Return sessions eligible to send, excluding any a failed run sent but did not record."""
        if unrecorded := self.outbox.unrecorded():
            sessions = sessions.join(
                self.outbox.locations(unrecorded), EVENT_KEY, "left_anti"
            )
        return self.ledger.open_events(sessions)

    def send(self, payloads: DataFrame) -> None:
        """Write payloads to the outbox, then record their ids in the ledger."""
        self.record_sent()
        self.outbox.append(payloads)
        self.record_sent()

    def record_sent(self) -> None:
        """Add the ids from all unrecorded outbox batches to the ledger."""
        for batch in self.outbox.unrecorded():
            self.ledger.sent.add(self.outbox.locations([batch]))
            self.outbox.mark_recorded(batch)

    def locate(self, events: DataFrame) -> DataFrame:
        """Return the given events that were sent, with each payload's outbox location."""
        self.record_sent()
        return self.ledger.sent.look_up(events)
