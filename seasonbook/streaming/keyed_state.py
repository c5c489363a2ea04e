"""Stateful streams with per-key state in Spark's state store and event-time timeouts.

Output rows go to Spark's file sink and are never read back by the stream.

Passing a key to Python costs milliseconds regardless of its state size. Keys are therefore built
from a `shard_key` shared by many athletes or events, so their number does not grow with the input.

Timeouts need a watermark, but Spark drops rows that are older than it. To avoid that, each row is
copied into a *heartbeat* that advances the watermark and is then filtered out. The data row
continues with a null event time, so it is never treated as late. The watermark thus only tracks
the latest download time seen.

The watermark cannot signal the end of the input. To flush pending output, keys with an active
timeout are read from the state store and streamed back in as flush requests. This does not advance
the watermark, so a stream that is resumed afterwards buffers its rows as before.
"""

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import repeat
from typing import ClassVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seasonbook import filesystem
from seasonbook.operators.rows import union_by_name, with_columns_once
from seasonbook.session import ROCKSDB_STATE_STORE_CONF
from seasonbook.sources.tables import to_nullable_ddl, create_stream_reader
from seasonbook.stores.file_sink import SinkTable
from seasonbook.streaming.runner import LiveTable
from seasonbook.workspace import configured


class KeyState(ABC):
    """State for one key, constructed from its `STORED` values or with no arguments if new."""

    STORED: ClassVar[str]
    EMITTED: ClassVar[str]

    @abstractmethod
    def absorb(self, message: dict) -> None:
        """Apply one input row. Null fields are omitted, and `block` holds any binary payload."""

    @abstractmethod
    def emit(self, now_ms: float) -> list[dict]:
        """Return the output rows due by `now_ms`, matching the `EMITTED` schema."""

    @abstractmethod
    def due_ms(self) -> int | None:
        """Return the earliest time at which more output is due without further input."""

    @abstractmethod
    def stored(self) -> tuple:
        """Serialize the state to a tuple matching the `STORED` schema."""


def with_event_time(df: DataFrame, event_time: str | Column) -> DataFrame:
    """Advance the watermark from `event_time`. The added `clock` is null but must be kept."""
    return filter_heartbeats(
        df.withColumn("clock", explode(array(event_time, lit(None))))
    )


def filter_heartbeats(df: DataFrame) -> DataFrame:
    """Advance the watermark from heartbeat rows (non-null `clock`), then drop them."""
    return df.withWatermark("clock", "0 seconds").where(col("clock").isNull())


def shard_key(columns: Sequence[str], num_shards: int) -> Column:
    """Hash `columns` to a shard number. `num_shards` must not change for a given checkpoint."""
    return pmod(xxhash64(*columns), lit(num_shards)).alias("shard")


def pack_message(*columns: str, **fields: Column) -> Column:
    """Serialize fields to a JSON message for `KeyState.absorb`.

    Separate columns would each be converted once per key, and pandas would lose precision in any
    id column that contains a null.
    """
    aliased_fields = (value.alias(name) for name, value in fields.items())
    return to_json(struct(*columns, *aliased_fields)).alias("message")


def start_keyed_stream(
    messages: DataFrame,
    keys: Sequence[str],
    kind: type[KeyState],
    transform_output: Callable[[DataFrame], DataFrame],
    stream_dir: str,
    trigger_interval: str | None,
) -> LiveTable:
    """Start a stateful stream that keeps one instance of the state class `kind` per key.

    Input rows contain the `keys`, `clock` and either a `message` or a binary `block`.
    `transform_output` converts the emitted fields to table rows, and may itself be stateful.
    """
    spark = messages.sparkSession
    checkpoint = f"{stream_dir}/checkpoint"
    flush_dir = f"{stream_dir}/releases"
    flush_requests = (
        create_stream_reader(spark)
        .schema(to_nullable_ddl(messages.select(*keys)))
        .parquet(f"{flush_dir}/*")
    )
    payload_cols = (name for name in ("message", "block") if name in messages.columns)
    emitted_df = (
        union_by_name(messages.select(*keys, "clock", *payload_cols), flush_requests)
        .groupBy(*keys)
        .applyInPandasWithState(
            partial(_update_state, kind),
            "emitted STRING",
            kind.STORED,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    fields = from_json("emitted", kind.EMITTED, {"mode": "FAILFAST"})
    output_df = transform_output(
        with_columns_once(emitted_df, fields=fields).select("fields.*")
    )
    table = SinkTable(
        spark, f"{stream_dir}/table", checkpoint, to_nullable_ddl(output_df)
    )

    def flush_pending() -> None:
        if not filesystem.find_paths(spark, f"{checkpoint}/commits", "[0-9]*"):
            return
        with configured(spark, ROCKSDB_STATE_STORE_CONF):
            operators = spark.read.load(checkpoint, "state-metadata")
            state_op = operators.where(
                col("operatorName") == "applyInPandasWithState"
            ).first()
            states = spark.read.load(
                checkpoint, "statestore", operatorId=state_op.operatorId
            )
            pending_keys = states.where(col("value.timeoutTimestamp") > 0).select(
                "key.*"
            )
            pending_keys.write.parquet(
                request_path := f"{flush_dir}/{uuid.uuid4().hex}"
            )
        if not spark.read.schema(flush_requests.schema).parquet(request_path).isEmpty():
            table.catch_up(output_df)

    return LiveTable(table.start(output_df, trigger_interval), table, flush_pending)


def _update_state(
    kind: type[KeyState], _: tuple, arrived: Iterator[pd.DataFrame], slot: GroupState
) -> Iterator[pd.DataFrame]:
    state = kind(*slot.get) if slot.exists else kind()
    old_values = state.stored()
    now_ms = slot.getCurrentWatermarkMs()
    for pdf in arrived:
        for message_json, block in zip(
            pdf["message"].tolist(), pdf.get("block", repeat(None))
        ):
            if isinstance(message_json, str):
                state.absorb(json.loads(message_json))
            elif block is not None:
                state.absorb({"block": block})
            else:
                now_ms = math.inf
    rows = state.emit(now_ms)
    if (new_values := state.stored()) != old_values:
        slot.update(new_values)
    if (due_ms := state.due_ms()) is not None:
        # A timeout fires only once the watermark is strictly past it.
        slot.setTimeoutTimestamp(max(due_ms - 1, 1))
    if rows:
        yield pd.DataFrame({"emitted": list(map(json.dumps, rows))})
