"""Year-over-year comparison per athlete: end-to-end jobs and queries for individual tables."""

from pyspark.sql import DataFrame, SparkSession

from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators import comparison
from seasonbook.operators.comparison import YearPair
from seasonbook.operators.consistency import CONSISTENCY_METRICS
from seasonbook.operators.totals import CORE_METRICS
from seasonbook.plans.report_refresh import report_changes, update_reports
from seasonbook.plans.reporting import publish_comparisons, year_comparison
from seasonbook.queries.dataset import Dataset
from seasonbook.reports.comparison import format_delta_rows
from seasonbook.stores.activity_store import ActivityStore
from seasonbook.workspace import new_scratch_path

YEARS = YearPair(2024, 2025)


def year_comparison_job(
    spark: SparkSession,
    data_dir: str,
    years: YearPair = YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full comparison and return each athlete's core and consistency deltas."""
    dataset = Dataset(spark, data_dir)
    run = year_comparison(
        dataset.table("activity_log"),
        dataset.table("activity_exports"),
        years.base,
        years.other,
        output_dir or new_scratch_path(spark, "reports"),
        dataset.table("sport_labels"),
    )
    return run.read("deltas")


def year_comparison_documents(
    spark: SparkSession,
    data_dir: str,
    years: YearPair = YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a Markdown comparison for each athlete in the log and return the documents."""
    activity_log, labels = map(
        Dataset(spark, data_dir).table, ("activity_log", "sport_labels")
    )
    run = publish_comparisons(
        activity_log, years, output_dir or new_scratch_path(spark, "reports"), labels
    )
    return run.read("documents")


def report_refresh_job(
    spark: SparkSession,
    data_dir: str,
    years: YearPair = YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish reports from the log, refresh them from exports, and return their change status."""
    dataset = Dataset(spark, data_dir)
    report_dir = output_dir or new_scratch_path(spark, "reports")
    store = ActivityStore(spark, f"{report_dir}/refreshed_store")
    store.import_log(dataset.table("activity_log"))
    update_reports(store, report_dir, years, dataset.table("sport_labels"))
    store.refresh(dataset.table("activity_exports"))
    update_reports(store, report_dir, years, dataset.table("sport_labels"))
    return report_changes(store, report_dir)


def comparable_athletes(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return whether each athlete can be compared and, if not, which year is missing."""
    return comparison.comparable_athletes(Dataset(spark, data_dir).activities(), years)


def yoy_core_metrics(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the change in training time, activity count, distance, elevation and calories."""
    return comparison.year_deltas(
        Dataset(spark, data_dir).activities(), years, CORE_METRICS
    )


def yoy_consistency(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the change in rest days, longest streak and longest break."""
    return comparison.year_deltas(
        Dataset(spark, data_dir).activities(), years, CONSISTENCY_METRICS
    )


def comparison_report_lines(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the report's core metrics table as Markdown lines."""
    lines = format_delta_rows(yoy_core_metrics(spark, data_dir, years), CORE_METRICS)
    return lines.select(*ATHLETE_KEY, "line_no", "line_text")


def yoy_top_sports(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the change in six metrics for each athlete's top five sports."""
    return comparison.yoy_top_sports(
        Dataset(spark, data_dir).labelled_activities(), years
    )


def monthly_volume_comparison(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return training hours per month for both years."""
    return comparison.monthly_volume(Dataset(spark, data_dir).activities(), years)


def cumulative_hours_comparison(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return cumulative training hours by day of year for both years."""
    return comparison.cumulative_hours(Dataset(spark, data_dir).activities(), years)


def sport_mix_shift(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the change in sport mix, with minor sports merged into Other."""
    return comparison.sport_mix_shift(
        Dataset(spark, data_dir).labelled_activities(), years
    )


def sport_mix_shift_overwrite(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return the legacy sport mix shift, where minor sports overwrite a large Other category."""
    activities = Dataset(spark, data_dir).labelled_activities()
    return comparison.sport_mix_shift(activities, years, other="overwrite")


def ride_progression(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Return distance and elevation for every ride in both years."""
    return comparison.ride_progression(
        Dataset(spark, data_dir).labelled_activities(), years
    )


def year_to_date_comparison(
    spark: SparkSession, data_dir: str, years: YearPair = YEARS
) -> DataFrame:
    """Compare a partial year with the same period of the base year."""
    return comparison.year_to_date(Dataset(spark, data_dir).activities(), years)


def yoy_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return core metric deltas for every pair of consecutive years in each athlete's history."""
    return comparison.yoy_all_years(Dataset(spark, data_dir).activities())
