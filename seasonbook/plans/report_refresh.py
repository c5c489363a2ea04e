"""Incrementally refresh published reviews and comparisons from an activity store.

For every candidate report, each run records the current exports for the years it covers. A report
is stale when this metadata differs from the store. The next run therefore recovers from a failure
between refreshing the store and publishing, and a run with no changes renders nothing.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    when,
)

from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators.activities import SPORT_LABELS, SportLabels, filter_activities
from seasonbook.operators.comparison import YearPair
from seasonbook.operators.lookups import broadcast_stored_if_small
from seasonbook.operators.rows import last_per_key, union_by_name
from seasonbook.operators.totals import total_hours
from seasonbook.plans.reporting import render_comparisons, render_reviews
from seasonbook.session import CONCURRENT_WRITER_CONF
from seasonbook.sources.tables import empty_table
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.report_folder import (
    AMENDED,
    REPORT_KEYS,
    ReportFolder,
    ReportRun,
)
from seasonbook.workspace import configured, materialize, run_concurrently

_AMENDED_SCHEMA = """
    athlete_id BIGINT, period STRING, exports ARRAY<BIGINT>, activities BIGINT, hours DOUBLE,
    run STRING"""


def update_reports(
    store: ActivityStore,
    output_dir: str,
    years: YearPair,
    labels: SportLabels = SPORT_LABELS,
) -> None:
    """Render missing or stale reviews and comparisons, and remove those without source data."""
    reviews, comparisons = _folders(store, output_dir)
    review_renderer = partial(render_reviews, labels=labels)
    comparison_renderer = partial(render_comparisons, years=years, labels=labels)
    with configured(store.spark, CONCURRENT_WRITER_CONF):
        run_concurrently(
            store.spark,
            lambda: _update_report_folder(
                store, reviews, col("log_year"), None, review_renderer
            ),
            lambda: _update_report_folder(
                store, comparisons, lit(years.name), years.both, comparison_renderer
            ),
        )


def report_changes(store: ActivityStore, output_dir: str) -> DataFrame:
    """Compare each report's current state with its state before any export, adding an `outcome`."""
    amendments = (
        df for folder in _folders(store, output_dir) for df in folder.amendments()
    )
    history = union_by_name(empty_table(store.spark, _AMENDED_SCHEMA), *amendments)
    before = last_per_key(history.filter(size("exports") == 0), REPORT_KEYS, ["run"])
    after = last_per_key(history, REPORT_KEYS, ["run"])
    existed, exists = (
        col(f"{side}.activities").isNotNull() for side in ("before", "after")
    )
    outcome = (
        when(~existed, "created")
        .when(~exists, "removed")
        .when(size("after.exports") > 0, "rebuilt")
        .otherwise("kept")
    )
    metric_cols = (
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("activities", "hours")
        for side in ("before", "after")
    )
    return (
        after.alias("after")
        .join(before.alias("before"), REPORT_KEYS, "left")
        .filter(existed | exists)
        .select(*REPORT_KEYS, outcome.alias("outcome"), *metric_cols)
    )


def _folders(store: ActivityStore, output_dir: str) -> list[ReportFolder]:
    return [
        ReportFolder(store.spark, f"{output_dir}/{name}")
        for name in ("reviews", "comparisons")
    ]


def _update_report_folder(
    store: ActivityStore,
    folder: ReportFolder,
    period: Column,
    years: list[int] | None,
    render: Callable[[ReportRun, DataFrame], None],
) -> None:
    """Rebuild stale reports. Each report covers `years`, or a single year if `years` is `None`."""
    period = period.cast("string")
    stale = (
        filter_activities(store.years(), years)
        .groupBy(*ATHLETE_KEY, period.alias("period"))
        .agg(
            count("*").alias("stored_years"),
            sort_array(collect_list("export_id")).alias("exports"),
        )
    )
    if amendments := folder.amendments():
        current = last_per_key(union_by_name(*amendments), REPORT_KEYS, ["run"])
        stale = stale.join(current, stale.columns, "left_anti")
    stale = materialize(stale, "stale-reports")
    if stale.isEmpty():
        return

    run = folder.new_run(period, amends=True)
    raw = store.read(years).withColumn("period", period)
    render(
        run,
        raw.join(broadcast_stored_if_small(stale), REPORT_KEYS, "left_semi").drop(
            "period"
        ),
    )
    metrics = (
        run.read("activities")
        .groupBy(*ATHLETE_KEY, period.alias("period"))
        .agg(
            count("*").alias("activities"),
            total_hours().alias("hours"),
            count_distinct("log_year").alias("years"),
        )
        .filter(col("years") == (len(years) if years else 1))
    )
    run.write(AMENDED, stale.join(metrics.drop("years"), REPORT_KEYS, "left"))
    run.publish()
