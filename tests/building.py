"""Builders for small input tables. All test rows are synthetic."""

import itertools
import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonbook.operators.activities import (
    SPORT_LABELS,
    classify_sport,
    clean_activities,
)
from seasonbook.sources.tables import SCHEMAS, table_path

LABELS = [{"type_key": key, "sport": sport} for key, sport in SPORT_LABELS.items()]

_id_counter = itertools.count(1000)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_millis(timestamp: str) -> int:
    return round(datetime.fromisoformat(timestamp).timestamp() * 1000)


def activity(start: str | None, duration=3600.0, kind="running", **fields) -> dict:
    row_id = next(_id_counter)
    return {
        "seq": row_id,
        "athlete_id": 1,
        "log_year": fields.get("log_year") or int(start[:4]),
        "activity_id": row_id,
        "activity_type": {"type_key": kind},
        "start_time_local": start,
        "duration": duration,
        "received_at": utc("2026-01-01"),
    } | fields


def make_export(body: list | str | None, fetched="2026-01-01", **fields) -> dict:
    return {
        "export_id": next(_id_counter),
        "athlete_id": 1,
        "log_year": 2024,
        "fetched_at": utc(fetched),
        "body": json.dumps(body) if isinstance(body, list) else body,
    } | fields


def make_export_activity(start="2024-05-01 10:00:00", **fields) -> dict:
    return {
        "activityId": next(_id_counter),
        "startTimeLocal": start,
        "duration": 3600,
    } | fields


def entry(
    event_id, title="Training", start="2025-03-01T18:00:00Z", minutes=60, **times
) -> dict:
    if "end" not in times:
        times["end"] = (
            datetime.fromisoformat(start) + timedelta(minutes=minutes)
        ).isoformat()
    return {
        "id": event_id,
        "summary": title,
        "start_at": {"date_time": start},
        "end_at": {"date_time": times["end"]},
    }


def make_page(*entries: dict | None, fetched="2025-03-02", **fields) -> dict:
    row = {
        "page_id": next(_id_counter),
        "athlete_id": 1,
        "fetched_at": utc(fetched),
        "entries": entries,
    }
    return row | fields


def weight(day: str, reading: str | None, fetched="2026-01-01", **fields) -> dict:
    return {
        "response_id": next(_id_counter),
        "athlete_id": 1,
        "weigh_date": date.fromisoformat(day),
        "fetched_at": utc(fetched),
        "total_average": {"weight": reading},
    } | fields


def make_stress_response(
    day: str, points: list | None, fetched="2026-01-01", **fields
) -> dict:
    return {
        "response_id": next(_id_counter),
        "athlete_id": 1,
        "sample_date": date.fromisoformat(day),
        "fetched_at": utc(fetched),
        "stress_values": points,
    } | fields


def make_stress_series(start: str, count: int, score: int) -> list[list[int]]:
    """Return [epoch millis, score] points with a constant score at three-minute intervals."""
    return [[epoch_millis(start) + 180_000 * step, score] for step in range(count)]


def make_upload_attempt(
    event_id: str, status: int | None, at="2025-06-01", **fields
) -> dict:
    return {
        "attempt_id": next(_id_counter),
        "athlete_id": 1,
        "event_id": event_id,
        "attempted_at": utc(at),
        "status_code": status,
    } | fields


def make_ledger_rows(*event_ids: str, athlete_id: int = 1) -> list[dict]:
    return [{"athlete_id": athlete_id, "event_id": event_id} for event_id in event_ids]


def _to_arrow(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow(table, rows), StructType.fromDDL(SCHEMAS[table])
    )


def make_classified_activities(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return classify_sport(clean_activities(make_df(spark, "activity_log", rows)))


def add_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table; a stream reads the files in the order they were added."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_incoming"
    pq.write_table(_to_arrow(table, rows), staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def save(base_dir: Path, path: str, content: object) -> Path:
    """Write the content to a file, serializing non-string values as JSON."""
    if not isinstance(content, str):
        content = json.dumps(content, indent=1, ensure_ascii=False)
    (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / path).write_text(content, encoding="utf-8")
    return base_dir / path


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every source table. Omitted tables are empty; `sport_labels` defaults to `LABELS`."""
    for table in SCHEMAS:
        add_file(
            data_dir,
            table,
            tables.get(table, LABELS if table == "sport_labels" else []),
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping a unique key column to one value column, or to a tuple of several."""
    rows = collect_sorted(df, key_col, *value_cols)
    assert len({row[0] for row in rows}) == len(rows), f"{key_col} repeats"
    return {row[0]: row[1] if len(value_cols) == 1 else row[1:] for row in rows}
