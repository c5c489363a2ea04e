"""The input tables: `<folder>/<name>.parquet`, each a Parquet file or a folder of them."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from seasonbook import filesystem

_EVENT_TIME = "STRUCT<date_time: STRING, all_day: STRING>"
CALENDAR_ENTRIES_TYPE = f"ARRAY<STRUCT<id: STRING, summary: STRING, start_at: {_EVENT_TIME}, end_at: {_EVENT_TIME}>>"

SCHEMAS = {
    "activity_log": """
        seq BIGINT, athlete_id BIGINT, log_year INT, activity_id BIGINT, activity_name STRING,
        activity_type STRUCT<type_key: STRING>, start_time_local STRING, duration DOUBLE,
        distance DOUBLE, calories DOUBLE, elevation_gain DOUBLE, average_speed DOUBLE,
        received_at TIMESTAMP""",
    "activity_exports": """
        export_id BIGINT, athlete_id BIGINT, log_year INT, fetched_at TIMESTAMP, body STRING""",
    "sport_labels": "type_key STRING, sport STRING",
    "athlete_settings": "athlete_id BIGINT, time_zone STRING, resting_kcal INT, fallback_kg DOUBLE",
    "calendar_pages": f"""
        page_id BIGINT, athlete_id BIGINT, fetched_at TIMESTAMP, page_token STRING,
        next_page_token STRING, entries {CALENDAR_ENTRIES_TYPE}""",
    "weight_days": """
        response_id BIGINT, athlete_id BIGINT, weigh_date DATE, fetched_at TIMESTAMP,
        total_average STRUCT<weight: STRING>""",
    "stress_days": """
        response_id BIGINT, athlete_id BIGINT, sample_date DATE, fetched_at TIMESTAMP,
        stress_values ARRAY<ARRAY<BIGINT>>""",
    "sync_ledger": "athlete_id BIGINT, event_id STRING",
    "upload_results": """
        attempt_id BIGINT, athlete_id BIGINT, event_id STRING, attempted_at TIMESTAMP,
        status_code INT, error_text STRING""",
}

# A table imported from downloads keeps its checkpoint in this subfolder. The table is partitioned
# by each download's `verdict`, and reads return only the valid rows.
IMPORT_CHECKPOINT = "_import"
VALID_VERDICT = "ok"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def is_imported(spark: SparkSession, folder: str, name: str) -> bool:
    return filesystem.exists(spark, f"{table_path(folder, name)}/{IMPORT_CHECKPOINT}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _load_table(
        spark.read, table_path(folder, name), name, is_imported(spark, folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first."""
    path = table_path(folder, name)
    if filesystem.is_file(spark, path):
        # A file stream requires a folder or a glob, so wrap a single file name in a glob.
        path = f"{folder}/{{{name}.parquet}}"
    return _load_table(
        create_stream_reader(spark, files_per_batch),
        path,
        name,
        is_imported(spark, folder, name),
    )


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of age.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _load_table(
    reader: DataFrameReader | DataStreamReader, path: str, name: str, imported: bool
) -> DataFrame:
    if not imported:
        return reader.schema(SCHEMAS[name]).parquet(path)
    validated_df = reader.schema(
        f"{SCHEMAS[name]}, import_no INT, verdict STRING"
    ).parquet(path)
    return validated_df.filter(col("verdict") == VALID_VERDICT).drop(
        "import_no", "verdict"
    )


def to_nullable_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string with every field nullable."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
