"""Physical plan checks for operators that do not scale on a large cluster."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from seasonbook.queries import ingestion, learned, sessions
from seasonbook.queries.catalog import all_queries

# Plan as if every table were too large to broadcast.
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Broadcast only tiny inputs, to simulate joining a few rows to a large table.
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "300"}

_CHECKED_QUERY_KEY = "seasonbook.tests.checkedQuery"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_above(df: DataFrame, scan_text: str) -> list[int]:
    """Count the Exchange nodes above each plan line that contains `scan_text`."""
    ancestors, counts = [], []
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            (node_depth, node) for node_depth, node in ancestors if node_depth < depth
        ]
        if scan_text in line:
            counts.append(sum("Exchange" in node for _, node in ancestors))
        ancestors.append((depth, line))
    return counts


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session with `settings` applied and auto-broadcast disabled by default."""
    session = spark.newSession()
    for name, value in (NO_AUTO_BROADCAST_CONF | settings).items():
        session.conf.set(name, value)
    return session


def with_plan_checks(write: Callable) -> Callable:
    """Wrap a writer method to check the plans written from a `plan_checking_session`."""

    def check_and_write(writer, *args, **kwargs):
        if query_name := writer._spark.conf.get(_CHECKED_QUERY_KEY, None):
            assert_plan_scales(writer._df.select("*"), all_queries()[query_name])
        return write(writer, *args, **kwargs)

    return check_and_write


def plan_checking_session(spark: SparkSession, query: Callable) -> SparkSession:
    """Return a session that disables auto-broadcast and checks every plan the query writes."""
    return with_settings(spark, {_CHECKED_QUERY_KEY: query.__name__})


def assert_plan_scales(df: DataFrame, query: Callable) -> None:
    """Assert the plan has no cross or nested loop joins, Python UDFs or single-partition stages."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert "MapInArrow" not in plan or query is learned.robust_climb_trend
    # These two are exempt: they shuffle only a total, or one row per slice, to a single partition.
    if query not in (sessions.approx_frequent_titles, ingestion.unmapped_sport_keys):
        assert "SinglePartition" not in plan
