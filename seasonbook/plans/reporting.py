"""Review and comparison jobs that build tables and documents from stored or exported activities.

Both use an output directory containing `store/`, which holds the years ingested from exports, and
one `ReportFolder` each under `reviews/` and `comparisons/`.

Most report tables are additive aggregations. They share one `day_totals` table bucketed by
athlete, so each can be computed without another shuffle.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seasonbook.functions.measures import MEASURES
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import (
    SPORT_LABELS,
    SportLabels,
    classify_sport,
    clean_activities,
    flatten_type,
    rejected_activities,
    filter_activities,
)
from seasonbook.operators.comparison import YearPair
from seasonbook.operators.rows import union_by_name
from seasonbook.operators.totals import day_totals
from seasonbook.reports.comparison import (
    ADDITIVE_COMPARISON_TABLES,
    COMPARISON_TABLES,
    render_comparison_documents,
)
from seasonbook.reports.review import (
    ADDITIVE_REVIEW_TABLES,
    REVIEW_TABLES,
    render_review_documents,
)
from seasonbook.session import CONCURRENT_WRITER_CONF
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.stores.bucketed import BucketedTable
from seasonbook.stores.report_folder import ReportFolder, ReportRun
from seasonbook.workspace import configured, materialize, run_concurrently

_REPORT_COLUMNS = [
    "seq",
    *ATHLETE_YEAR_KEY,
    "sport",
    "start_time",
    "activity_date",
    *MEASURES,
]


def year_review(
    activity_log: DataFrame,
    exports: DataFrame,
    years: Iterable[int] | None,
    output_dir: str,
    labels: SportLabels = SPORT_LABELS,
    markdown_files: bool = True,
) -> ReportRun:
    """Generate every athlete's review for the given years, or for all years if `years` is `None`.

    Publishes the tables `summary`, `calorie_trend`, `time_of_week`, `monthly_hours`,
    `sport_distribution`, `documents`, `activities` and `rejected_activities` with one period per
    year, and a Markdown file per athlete-year. Existing output for other years is preserved.
    """
    years = None if years is None else list(years)
    if years == []:
        raise ValueError("name at least one year, or None for all")
    raw = _load_raw_activities(activity_log, exports, years, output_dir)
    return publish_reviews(raw, years, output_dir, labels, markdown_files)


def year_comparison(
    activity_log: DataFrame,
    exports: DataFrame,
    base_year: int,
    other_year: int,
    output_dir: str,
    labels: SportLabels = SPORT_LABELS,
    markdown_files: bool = True,
) -> ReportRun:
    """Compare two different years for every athlete who has activities in both.

    Publishes the tables `deltas`, `top_sports`, `cumulative_hours`, `monthly_volume`, `mix_shift`,
    `calorie_distribution`, `ride_progression`, `documents`, `activities` and
    `rejected_activities` as the period `<base>_vs_<other>`, and a Markdown file per athlete.
    Existing output for other year pairs is preserved.
    """
    years = YearPair(base_year, other_year)
    raw = _load_raw_activities(activity_log, exports, years.both, output_dir)
    return publish_comparisons(raw, years, output_dir, labels, markdown_files)


def publish_reviews(
    raw: DataFrame,
    years: list[int] | None,
    output_dir: str,
    labels: SportLabels = SPORT_LABELS,
    markdown_files: bool = True,
) -> ReportRun:
    """Render and publish reviews from already loaded raw activities. See `year_review`."""
    run = ReportFolder(raw.sparkSession, f"{output_dir}/reviews").new_run(
        col("log_year")
    )
    with configured(run.spark, CONCURRENT_WRITER_CONF):
        render_reviews(run, filter_activities(raw, years), labels, markdown_files)
    run.publish(years)
    return run


def publish_comparisons(
    raw: DataFrame,
    years: YearPair,
    output_dir: str,
    labels: SportLabels = SPORT_LABELS,
    markdown_files: bool = True,
) -> ReportRun:
    """Render and publish comparisons from already loaded raw activities. See `year_comparison`."""
    run = ReportFolder(raw.sparkSession, f"{output_dir}/comparisons").new_run(
        lit(years.name)
    )
    with configured(run.spark, CONCURRENT_WRITER_CONF):
        render_comparisons(
            run, filter_activities(raw, years.both), years, labels, markdown_files
        )
    run.publish([years.name])
    return run


def render_reviews(
    run: ReportRun, raw: DataFrame, labels: SportLabels, markdown_files: bool = True
) -> None:
    """Write the tables and documents for all athlete-years in `raw`, without publishing them."""
    activities = _validate_and_stage(run, raw, labels)
    with _write_report_tables(
        run, REVIEW_TABLES, ADDITIVE_REVIEW_TABLES, activities
    ) as (tables, daily_totals):
        run.write_documents(
            render_review_documents(daily_totals, tables), markdown_files
        )


def render_comparisons(
    run: ReportRun,
    raw: DataFrame,
    years: YearPair,
    labels: SportLabels,
    markdown_files: bool = True,
) -> None:
    """Write the tables and documents for athletes active in both years, without publishing them."""
    activities = _validate_and_stage(run, raw, labels)
    additive = ADDITIVE_COMPARISON_TABLES
    with _write_report_tables(run, COMPARISON_TABLES, additive, activities, years) as (
        tables,
        _,
    ):
        run.write_documents(render_comparison_documents(tables, years), markdown_files)


@contextmanager
def _write_report_tables(
    run: ReportRun,
    tables: Mapping[str, Callable[..., DataFrame]],
    additive: Collection[str],
    activities: DataFrame,
    *settings: object,
) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """Write and yield the report tables, plus daily totals that are valid until the context exits."""
    additive_builders = {
        name: builder for name, builder in tables.items() if name in additive
    }
    other_builders = {
        name: builder for name, builder in tables.items() if name not in additive
    }
    with ExitStack() as stack:

        def write_additive_tables() -> tuple[dict[str, DataFrame], DataFrame]:
            temp_table = BucketedTable.scratch(
                day_totals(activities), ATHLETE_KEY, "day-totals"
            )
            daily_totals = stack.enter_context(temp_table)
            return (
                run.write_all(additive_builders, daily_totals, *settings),
                daily_totals,
            )

        (additive_tables, daily_totals), other_tables = run_concurrently(
            run.spark,
            write_additive_tables,
            lambda: run.write_all(other_builders, activities, *settings),
        )
        yield additive_tables | other_tables, daily_totals


def _load_raw_activities(
    activity_log: DataFrame,
    exports: DataFrame,
    years: list[int] | None,
    output_dir: str,
) -> DataFrame:
    """Load each athlete-year's raw activities from the log, falling back to its first export.

    The log is read in place; only the athlete-years missing from it are written to the store.
    """
    store = ActivityStore(activity_log.sparkSession, f"{output_dir}/store")
    logged = flatten_type(filter_activities(activity_log, years))
    logged_years = materialize(
        logged.select(*ATHLETE_YEAR_KEY).distinct(), "logged-years"
    )
    store.land(filter_activities(exports, years), skip=logged_years)
    # The log may now contain a year that an earlier run ingested from an export; prefer the log.
    return union_by_name(
        logged, store.read(years).join(logged_years, ATHLETE_YEAR_KEY, "left_anti")
    )


def _validate_and_stage(
    run: ReportRun, raw: DataFrame, labels: SportLabels
) -> DataFrame:
    """Quarantine rows with unparseable start times and stage the rest to avoid reparsing them."""
    cleaned = classify_sport(clean_activities(raw), labels).select(_REPORT_COLUMNS)
    activities, _ = run_concurrently(
        run.spark,
        lambda: run.write("activities", cleaned),
        lambda: run.write("rejected_activities", rejected_activities(raw)),
    )
    return activities
