"""Upload result handling: record successful uploads and queue failed ones for redelivery."""

from pyspark.sql import DataFrame

from seasonbook.keys import EVENT_KEY
from seasonbook.operators.rows import last_per_key
from seasonbook.operators.uploads import failed_uploads, successful_uploads
from seasonbook.stores.sync_state import SyncState
from seasonbook.workspace import materialize

# Idempotency key: a payload is queued once per failure count and last attempt.
_REDELIVERY_COLUMNS = [*EVENT_KEY, "failures", "last_attempt_id"]


def record_uploads(state: SyncState, results: DataFrame) -> None:
    """Mark successfully uploaded events as confirmed. Failures do not affect confirmations."""
    state.ledger.confirmed.add(successful_uploads(results).select(*EVENT_KEY))


def redeliver(state: SyncState, results: DataFrame) -> DataFrame:
    """Record upload results and append each payload with a new failure to `state.redeliveries`.

    Retries continue until the event is confirmed, regardless of error type or failure count.
    Payloads are located through the ledger, so the rest of the outbox is not read. A single commit
    both queues and records a redelivery, so an interrupted run cannot lose or duplicate it. Returns
    the latest redelivery for each unconfirmed event.
    """
    record_uploads(state, results)
    confirmed = state.ledger.confirmed
    redeliveries = state.redeliveries
    failures = confirmed.unknown(failed_uploads(results).select(_REDELIVERY_COLUMNS))
    new_failures = materialize(
        state.locate(
            failures.join(redeliveries.read(), _REDELIVERY_COLUMNS, "left_anti")
        ),
        "due",
    )
    if not new_failures.isEmpty():
        redeliveries.append(state.outbox.fetch(new_failures), "payloads")
    latest = last_per_key(
        redeliveries.read_batches(redeliveries.batches()), EVENT_KEY, ["batch"]
    )
    return confirmed.unknown(latest.drop("batch"))
