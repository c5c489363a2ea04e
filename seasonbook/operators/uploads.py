"""Build session upload payloads for the fitness service and process its responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, struct, year

from seasonbook.functions.formatting import PAYLOAD_TIME, format_time
from seasonbook.keys import EVENT_KEY
from seasonbook.operators.sessions import mark_synced, unsynced_events

# The activity type and access rule used for every upload, and the service's payload schema.
BASKETBALL = "basketball"
PRIVATE_ACCESS = {"typeId": 2, "typeKey": "private"}
PAYLOAD_SCHEMA = """STRUCT<
    activityTypeDTO: STRUCT<typeKey: STRING>,
    accessControlRuleDTO: STRUCT<typeId: INT, typeKey: STRING>,
    timeZoneUnitDTO: STRUCT<unitKey: STRING>,
    activityName: STRING,
    metadataDTO: STRUCT<autoCalcCalories: BOOLEAN>,
    summaryDTO: STRUCT<
        startTimeLocal: STRING, distance: DOUBLE, duration: DOUBLE, calories: DOUBLE>>"""

_PAYLOAD_COLUMNS = {
    "type_key": "activityTypeDTO.typeKey",
    "access_type_id": "accessControlRuleDTO.typeId",
    "access_type_key": "accessControlRuleDTO.typeKey",
    "time_zone": "timeZoneUnitDTO.unitKey",
    "activity_name": "activityName",
    "auto_calc_calories": "metadataDTO.autoCalcCalories",
    "start_time_local": "summaryDTO.startTimeLocal",
    "distance": "summaryDTO.distance",
    "duration": "summaryDTO.duration",
    "calories": "summaryDTO.calories",
}


def activity_payloads(estimates: DataFrame) -> DataFrame:
    """Build each session's `payload` as a private activity with automatic calories disabled.

    The payload's start time has second precision; `start_local` keeps the exact timestamp.
    """
    start = format_time(col("start_local"), PAYLOAD_TIME)
    payload = _build_struct(
        activityTypeDTO=_build_struct(typeKey=BASKETBALL),
        accessControlRuleDTO=_build_struct(**PRIVATE_ACCESS),
        timeZoneUnitDTO=_build_struct(unitKey=col("time_zone")),
        activityName=col("summary"),
        metadataDTO=_build_struct(autoCalcCalories=False),
        summaryDTO=_build_struct(
            startTimeLocal=start,
            distance=0.0,
            duration=col("duration_s").cast("double"),
            calories=col("calories").cast("double"),
        ),
    )
    return estimates.select(*EVENT_KEY, "start_local", payload.alias("payload"))


def _build_struct(**fields: object) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def payload_fields(*names: str) -> list[Column]:
    """Return the named payload fields as top-level columns, or all fields by default."""
    return [
        col(f"payload.{_PAYLOAD_COLUMNS[name]}").alias(name)
        for name in names or _PAYLOAD_COLUMNS
    ]


def sessions_as_activities(estimates: DataFrame) -> DataFrame:
    """Convert sessions to the raw activity records that uploading them would create."""
    return estimates.select(
        *EVENT_KEY,
        year("start_local").alias("log_year"),
        col("summary").alias("activity_name"),
        lit(BASKETBALL).alias("type_key"),
        col("start_local").cast("string").alias("start_time_local"),
        col("duration_s").cast("double").alias("duration"),
        lit(0.0).alias("distance"),
        col("calories").cast("double").alias("calories"),
    )


def _is_successful() -> Column:
    return col("status_code").between(200, 299).eqNullSafe(True)


def successful_uploads(results: DataFrame) -> DataFrame:
    """Return the results with a 2xx status. A missing response counts as a failure."""
    return results.filter(_is_successful())


def ledger_report(
    ledger: DataFrame, previous_ledger: DataFrame, results: DataFrame
) -> DataFrame:
    """Flag new ledger events and count each event's successes; more than one means a duplicate."""
    successes = (
        successful_uploads(results)
        .groupBy(*EVENT_KEY)
        .agg(
            count_distinct("attempt_id").alias("successes"),
            F.min("attempted_at").alias("first_success_at"),
        )
    )
    return (
        mark_synced(ledger, previous_ledger)
        .select(*EVENT_KEY, (~col("is_synced")).alias("newly_recorded"))
        .join(successes, EVENT_KEY, "left")
        .fillna({"successes": 0})
    )


def retry_backlog(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return unsynced events whose upload attempts all failed, with the latest error."""
    return unsynced_events(failed_uploads(results), ledger)


def failed_uploads(results: DataFrame) -> DataFrame:
    """Return events whose attempts all failed, with the failure count and latest attempt."""
    latest = F.max(struct("attempted_at", "attempt_id", "status_code", "error_text"))
    attempt_stats = results.groupBy(*EVENT_KEY).agg(
        bool_or(_is_successful()).alias("succeeded"),
        count_distinct("attempt_id").alias("failures"),
        F.min("attempted_at").alias("first_attempt_at"),
        latest["attempted_at"].alias("last_attempt_at"),
        latest["attempt_id"].alias("last_attempt_id"),
        latest["status_code"].alias("last_status_code"),
        latest["error_text"].alias("last_error_text"),
    )
    return attempt_stats.filter(~col("succeeded")).drop("succeeded")
