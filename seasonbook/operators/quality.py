"""Data quality checks for activities that would distort a report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    year,
)

from seasonbook.functions.measures import (
    MEASURES,
    SECONDS_PER_HOUR,
    nan_to_null,
    sum_or_zero,
)
from seasonbook.functions.times import parse_local_time
from seasonbook.keys import ACTIVITY_KEY, ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import SportLabels, classify_sport, flatten_type
from seasonbook.operators.lookups import broadcast_if_small, prepare_for_skew_join
from seasonbook.operators.quantiles import exact_quantiles
from seasonbook.operators.rows import explode_cases, with_columns_once
from seasonbook.operators.running import with_row_number
from seasonbook.sources.exports import explode_activities, get_latest_exports

OUTLIER_METRICS = ("duration", "distance", "elevation_gain", "calories")
OUTLIER_IQR_MULTIPLIER = 3


def quality_findings(raw: DataFrame) -> DataFrame:
    """Return one row per raw activity and failed check. Only unparseable starts are rejected."""
    start = col("start_time")
    duration = nan_to_null("duration")
    checks = {
        "unreadable_start": start.isNull(),
        "outside_year": year(start) != col("log_year"),
        "missing_duration": duration.isNull(),
        "negative_duration": duration < 0,
        "missing_calories": nan_to_null("calories").isNull(),
        "missing_type": coalesce("type_key", lit("")) == "",
    }
    failed_check = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    row_findings = (
        with_columns_once(
            flatten_type(raw), start_time=parse_local_time(col("start_time_local"))
        )
        .select("seq", failed_check.alias("finding"), *ATHLETE_YEAR_KEY)
        .filter(col("finding").isNotNull())
    )
    duplicate_ids = (
        raw.groupBy(*ACTIVITY_KEY)
        .agg(F.min("seq").alias("first_seq"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    duplicate_findings = (
        raw.join(prepare_for_skew_join(duplicate_ids), ACTIVITY_KEY)
        .filter(col("seq") > col("first_seq"))
        .select("seq", lit("repeated_id").alias("finding"), *ATHLETE_YEAR_KEY)
    )
    is_rejected = col("finding") == "unreadable_start"
    return row_findings.unionByName(duplicate_findings).withColumn(
        "rejected", is_rejected
    )


def unmapped_sport_keys(activities: DataFrame, labels: SportLabels) -> DataFrame:
    """Return the unmapped type keys that fall back to `Other`, ranked by total duration.

    A missing key is reported as the empty string.
    """
    key_stats = (
        classify_sport(activities, labels, unknown=None)
        .filter(col("sport").isNull())
        .fillna({"type_key": ""})
        .groupBy("type_key")
        .agg(
            count("*").alias("activities"),
            count_distinct(*ATHLETE_KEY).alias("athletes"),
            sum_or_zero("duration").alias("seconds"),
            (sum_or_zero("duration") / SECONDS_PER_HOUR).alias("hours"),
            F.min("log_year").alias("first_year"),
            F.max("log_year").alias("last_year"),
        )
    )
    return with_row_number(
        key_stats, [], [desc("seconds"), "type_key"], "key_rank"
    ).drop("seconds")


def double_recorded_activities(activities: DataFrame) -> DataFrame:
    """Find duplicate workouts with the same start, type and duration but different ids."""
    workout_keys = [*ATHLETE_KEY, "start_time", "type_key", "duration"]
    return (
        activities.groupBy(*workout_keys)
        .agg(
            F.min("seq").alias("first_seq"),
            count("*").alias("copies"),
            sort_array(collect_set("activity_id")).alias("activity_ids"),
        )
        .filter(size("activity_ids") > 1)
        .select("first_seq", *workout_keys, "copies", "activity_ids")
    )


def outlier_activities(
    activities: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Find metric values above Q3 + `iqr_multiplier` * IQR for their sport."""
    keys = ["sport", "metric"]
    value = col("metric_value")
    cases = {name: {"metric_value": col(name)} for name in OUTLIER_METRICS}
    unpivoted = activities.select(
        "seq", *ATHLETE_KEY, "sport", explode_cases("metric", cases)
    )
    positive = unpivoted.filter(value > 0)
    q1, q3 = col("q1"), col("q3")
    fences = exact_quantiles(
        positive, keys, "metric_value", {"q1": 0.25, "q3": 0.75}
    ).select(*keys, (q3 + (q3 - q1) * iqr_multiplier).alias("upper_fence"))
    return (
        positive.join(broadcast_if_small(fences), keys)
        .filter(value > col("upper_fence"))
        .select("seq", "metric", *ATHLETE_KEY, "sport", value, "upper_fence")
    )


def export_changes(activity_log: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the activities added, removed or changed by each stored athlete-year's latest export.

    Each side is deduplicated by id, keeping the last record. Names are not compared.
    """
    state = struct(
        "type_key", "start_time_local", *(nan_to_null(m).alias(m) for m in MEASURES)
    )
    latest_exports = get_latest_exports(exports).join(
        activity_log.select(*ATHLETE_YEAR_KEY).distinct(), ATHLETE_YEAR_KEY, "left_semi"
    )
    exported = (
        explode_activities(latest_exports)
        .filter(col("activity_id").isNotNull())
        .groupBy(*ATHLETE_YEAR_KEY, "activity_id")
        .agg(max_by(state, "element_no").alias("after"))
    )
    stored = (
        flatten_type(activity_log)
        .join(
            prepare_for_skew_join(latest_exports.select(*ATHLETE_YEAR_KEY)),
            ATHLETE_YEAR_KEY,
            "left_semi",
        )
        .groupBy(*ATHLETE_YEAR_KEY, "activity_id")
        .agg(max_by(state, "seq").alias("before"))
    )
    before, after = col("before"), col("after")
    kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        stored.join(exported, [*ATHLETE_YEAR_KEY, "activity_id"], "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *ATHLETE_YEAR_KEY,
            "activity_id",
            kind.alias("change_kind"),
            before["calories"].alias("calories_before"),
            after["calories"].alias("calories_after"),
        )
    )
