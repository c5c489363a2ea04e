"""Streaming per-session stress, emitted when the window closes and revised as late data arrives.

A watermarked stream-stream join would drop late rows from either side, and would pair every session
of a shared account with every sample. Instead, athletes are hashed into shards and each shard is
split into *time buckets* of under a day (the `stretch` column). This also reduces skew by spreading
a shared account over hundreds of keys a year. A bucket stores the windows that open in it and the
distinct samples that could fall in them, in either arrival order. A micro-batch processes only the
buckets that receive input or time out.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    shiftright,
    timestamp_micros,
    unix_micros,
    unix_millis,
)

from seasonbook.functions.calories import intensity_multiplier
from seasonbook.functions.times import MILLIS_PER_HOUR, RECOVERY_HOURS
from seasonbook.keys import ATHLETE_KEY, EVENT_KEY
from seasonbook.operators.rows import last_per_key, union_by_name
from seasonbook.operators.sessions import (
    DEFAULT_RULES,
    SessionRules,
    qualifying_entries,
)
from seasonbook.sources.calendar import parse_listed_events
from seasonbook.streaming.keyed_state import (
    KeyState,
    pack_message,
    shard_key,
    start_keyed_stream,
    filter_heartbeats,
)
from seasonbook.streaming.runner import LiveTable

GRACE_PERIOD = timedelta(days=1)

_WINDOW_MS = RECOVERY_HOURS * MILLIS_PER_HOUR
# A time bucket spans 2^26 ms. It must be longer than a window, and fixed for a given checkpoint.
_TIME_BUCKET_BITS = 26
_NUM_SHARDS = 16
_BLOCK_SCHEMA = "shard BIGINT, stretch BIGINT, block BINARY, clock_us BIGINT"


def start_session_stress_stream(
    pages: DataFrame,
    stress_responses: DataFrame,
    stream_dir: str,
    trigger_interval: str | None = None,
    grace: timedelta = GRACE_PERIOD,
    rules: SessionRules = DEFAULT_RULES,
) -> LiveTable:
    """Emit each session's multiplier when its recovery window closes, and revise it on late data.

    A window closes once stress data has been fetched `grace` after its end, or when the stream is
    flushed. Its first row has `revision` 0, and each change from late samples emits the next
    revision; see `get_latest_revisions`. A rescheduled session has one window per end time.
    """
    samples = _samples_by_time_bucket(stress_responses)
    windows = _windows_by_time_bucket(
        qualifying_entries(parse_listed_events(pages), rules), grace
    )
    messages = union_by_name(samples, windows)
    keys = ["shard", "stretch"]
    return start_keyed_stream(
        messages, keys, TimeBucketState, _to_stress_rows, stream_dir, trigger_interval
    )


def get_latest_revisions(emitted: DataFrame) -> DataFrame:
    """Return the latest revision of each window."""
    return last_per_key(emitted, [*EVENT_KEY, "end_ts"], ["revision"]).drop("revision")


class TimeBucketState(KeyState):
    """State for one time bucket: its samples, open windows and closed windows.

    Closed windows track their last emitted revision and sample count. Samples are a 3 x N array
    whose rows are athlete id, timestamp and score.
    """

    _WINDOW = "athlete_id BIGINT, event_id STRING, end_us BIGINT"
    STORED = f"""
        samples BINARY, open ARRAY<STRUCT<{_WINDOW}, closes_ms BIGINT>>,
        closed ARRAY<STRUCT<{_WINDOW}, revision INT, samples BIGINT>>"""
    EMITTED = f"{_WINDOW}, samples BIGINT, mean_stress DOUBLE, revision INT"

    def __init__(
        self,
        samples: bytes = b"",
        open_windows: Sequence[tuple] = (),
        closed_windows: Sequence[tuple] = (),
    ) -> None:
        self.packed, self.arrived = bytes(samples), []
        self.open = {window[:3]: window[3] for window in map(tuple, open_windows)}
        self.closed = {window[:3]: window[3:] for window in map(tuple, closed_windows)}

    def absorb(self, message: dict) -> None:
        if "block" in message:
            self.arrived.append(message["block"])
            return
        window = (message["athlete_id"], message["event_id"], message["end_us"])
        if window not in self.closed:
            self.open.setdefault(window, message["closes_ms"])

    def emit(self, now_ms: float) -> list[dict]:
        for window in [
            key for key, closes_ms in self.open.items() if closes_ms <= now_ms
        ]:
            del self.open[window]
            self.closed[window] = (-1, None)
        samples = _decompress_samples(self.packed)
        if self.arrived:
            samples = _deduplicate_samples(
                np.hstack([samples, *map(_decompress_samples, self.arrived)])
            )
            self.packed, self.arrived = _compress_samples(samples), []
        if not self.closed:
            return []
        window_starts = np.array(
            [(athlete_id, end_us // 1000) for athlete_id, _, end_us in self.closed]
        )
        rows = []
        for window, count, total in zip(
            self.closed, *_window_totals(samples, *window_starts.T)
        ):
            revision, emitted_count = self.closed[window]
            # Samples are append-only, so an unchanged count means an unchanged row.
            if count != emitted_count:
                self.closed[window] = (revision + 1, count)
                row = dict(
                    zip((*EVENT_KEY, "end_us"), window),
                    revision=revision + 1,
                    samples=count,
                )
                rows.append(row | {"mean_stress": total / count if count else None})
        return rows

    def due_ms(self) -> int | None:
        return min(self.open.values(), default=None)

    def stored(self) -> tuple:
        return (
            self.packed,
            [(*window, closes_ms) for window, closes_ms in self.open.items()],
            [(*window, *emitted) for window, emitted in self.closed.items()],
        )


def _compress_samples(samples: np.ndarray) -> bytes:
    """Delta-encode and compress samples, prefixed with the uncompressed size.

    Watches sample at regular intervals, so the deltas repeat and compress well.
    """
    deltas = np.diff(samples, prepend=0).astype("<i8").tobytes()
    return len(deltas).to_bytes(8) + pa.compress(deltas, "zstd", asbytes=True)


def _decompress_samples(packed: bytes) -> np.ndarray:
    deltas = packed and pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    return np.frombuffer(deltas, "<i8").reshape(3, -1).cumsum(axis=1)


def _deduplicate_samples(samples: np.ndarray) -> np.ndarray:
    """Return the distinct samples, sorted by athlete id, timestamp and score."""
    sorted_samples = samples[:, np.lexsort(samples[::-1])]
    return sorted_samples[:, _run_starts(sorted_samples)]


def _run_starts(sorted_array: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical columns."""
    is_start = np.ones(sorted_array.shape[1], bool)
    is_start[1:] = (sorted_array[:, 1:] != sorted_array[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def _window_totals(
    sorted_samples: np.ndarray, athlete_ids: np.ndarray, opens_ms: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the sample count and score sum for each window."""
    sample_keys = np.rec.fromarrays(sorted_samples[:2])
    start = sample_keys.searchsorted(np.rec.fromarrays([athlete_ids, opens_ms]))
    end = sample_keys.searchsorted(
        np.rec.fromarrays([athlete_ids, opens_ms + _WINDOW_MS]), "right"
    )
    # Sum the high and low 32 bits of the scores separately to avoid int64 overflow.
    prefix_sums = np.zeros((2, len(sample_keys) + 1), np.int64)
    np.cumsum(
        [sorted_samples[2] >> 32, sorted_samples[2] & 0xFFFFFFFF],
        axis=1,
        out=prefix_sums[:, 1:],
    )
    high_low_sums = (prefix_sums[:, end] - prefix_sums[:, start]).tolist()
    return (end - start).tolist(), [
        (high << 32) + low for high, low in zip(*high_low_sums)
    ]


def _to_stress_rows(emitted: DataFrame) -> DataFrame:
    return emitted.select(
        *EVENT_KEY,
        timestamp_micros("end_us").alias("end_ts"),
        "samples",
        "mean_stress",
        intensity_multiplier(col("samples"), col("mean_stress")).alias("multiplier"),
        "revision",
    )


def _windows_by_time_bucket(entries: DataFrame, grace: timedelta) -> DataFrame:
    opens_ms = unix_millis("end_ts")
    closes_ms = opens_ms + (_WINDOW_MS + grace // timedelta(milliseconds=1))
    window = pack_message(*EVENT_KEY, end_us=unix_micros("end_ts"), closes_ms=closes_ms)
    time_bucket = shiftright(opens_ms, _TIME_BUCKET_BITS).alias("stretch")
    return entries.select(shard_key(ATHLETE_KEY, _NUM_SHARDS), time_bucket, window)


def _samples_by_time_bucket(responses: DataFrame) -> DataFrame:
    """Pack valid samples into a `block` for each time bucket whose windows could include them."""
    fetched_us = unix_micros("fetched_at").alias("fetched_us")
    sharded_df = responses.select(
        shard_key(ATHLETE_KEY, _NUM_SHARDS), *ATHLETE_KEY, fetched_us, "stress_values"
    )
    blocks = sharded_df.mapInArrow(_build_sample_blocks, _BLOCK_SCHEMA)
    return filter_heartbeats(blocks.withColumn("clock", timestamp_micros("clock_us")))


def _build_sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine each batch into one block per key and one heartbeat before the shuffle."""
    schema = pa.schema(
        {
            "shard": pa.int64(),
            "stretch": pa.int64(),
            "block": pa.binary(),
            "clock_us": pa.int64(),
        }
    )
    for batch in batches:
        shards, samples = _extract_valid_samples(
            batch.filter(batch["athlete_id"].is_valid())
        )
        buckets, lookback_buckets = (
            (samples[1] - lookback_ms) >> _TIME_BUCKET_BITS
            for lookback_ms in (0, _WINDOW_MS)
        )
        overlap_indices = np.flatnonzero(buckets != lookback_buckets)
        indices = np.concatenate([np.arange(len(buckets)), overlap_indices])
        keys = np.array(
            [
                shards[indices],
                np.concatenate([buckets, lookback_buckets[overlap_indices]]),
            ]
        )
        order = np.lexsort(keys)
        starts = _run_starts(keys := keys[:, order])
        blocks = map(
            _compress_samples, np.split(samples[:, indices[order]], starts[1:], axis=1)
        )
        rows = [
            dict(zip(schema.names, values))
            for values in zip(*keys[:, starts].tolist(), blocks)
        ]
        if (max_fetched_us := pc.max(batch["fetched_us"]).as_py()) is not None:
            rows.append({"clock_us": max_fetched_us})
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_valid_samples(responses: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard and sample for each point with a timestamp and a positive score."""
    series = responses["stress_values"]
    row_indices = np.repeat(
        np.arange(len(series)), series.value_lengths().fill_null(0).to_numpy()
    )
    is_pair = pc.greater_equal(pc.list_value_length(points := series.flatten()), 2)
    points, row_indices = points.filter(is_pair), pa.array(row_indices).filter(is_pair)
    times, scores = (pc.list_element(points, position) for position in (0, 1))
    is_valid = pc.and_(times.is_valid(), pc.greater(scores, 0))
    row_indices, times, scores = (
        array.filter(is_valid).to_numpy() for array in (row_indices, times, scores)
    )
    shards, athlete_ids = (
        responses[name].to_numpy()[row_indices] for name in ("shard", *ATHLETE_KEY)
    )
    return shards, np.array([athlete_ids, times, scores])
