"""Annual review per athlete: end-to-end jobs and queries for individual tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seasonbook.operators import (
    consistency,
    energy,
    heatmap,
    records,
    sports,
    summary,
    totals,
)
from seasonbook.plans.reporting import publish_reviews, year_review
from seasonbook.queries.dataset import Dataset
from seasonbook.reports.review import format_summary_metrics
from seasonbook.workspace import new_scratch_path


def year_review_job(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full review for some or all years and return key metrics per athlete-year."""
    dataset = Dataset(spark, data_dir)
    run = year_review(
        dataset.table("activity_log"),
        dataset.table("activity_exports"),
        years,
        output_dir or new_scratch_path(spark, "reports"),
        dataset.table("sport_labels"),
    )
    return summary.flatten_summary(run.read("summary"))


def year_review_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown review for each athlete-year in the log and return the documents."""
    activity_log, labels = map(
        Dataset(spark, data_dir).table, ("activity_log", "sport_labels")
    )
    run = publish_reviews(
        activity_log, None, output_dir or new_scratch_path(spark, "reports"), labels
    )
    return run.read("documents")


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training totals per athlete-year."""
    return totals.annual_totals(Dataset(spark, data_dir).activities())


def sport_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time by sport per athlete-year, with sports under five percent merged into Other."""
    return sports.sport_distribution(Dataset(spark, data_dir).labelled_activities())


def sport_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, mean duration and share of time per sport and athlete-year."""
    return sports.sport_year_metrics(Dataset(spark, data_dir).labelled_activities())


def calorie_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily energy expenditure and its trailing 14-day mean for each athlete-year."""
    return energy.calorie_trend(Dataset(spark, data_dir).activities())


def workout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive daily calorie totals used as input to the box plots."""
    return energy.workout_days(Dataset(spark, data_dir).activities())


def daily_calorie_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of calories per workout day for each athlete-year."""
    return energy.daily_calorie_distribution(Dataset(spark, data_dir).activities())


def time_of_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact training time by day of week and hour of day for each athlete-year."""
    return heatmap.time_of_week_heatmap(Dataset(spark, data_dir).activities())


def monthly_sport_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense grid of hours by month and sport for each athlete-year."""
    return totals.monthly_sport_hours(Dataset(spark, data_dir).labelled_activities())


def training_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active days, rest days, longest streak and longest break per athlete-year."""
    return consistency.training_consistency(Dataset(spark, data_dir).activities())


def active_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day of each athlete-year, with the current streak or break length."""
    return consistency.active_day_calendar(Dataset(spark, data_dir).activities())


def season_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete-year's top activity by duration, by distance and by calories."""
    return records.season_highlights(Dataset(spark, data_dir).labelled_activities())


def fastest_long_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest ride of at least 50 km in each athlete-year."""
    return records.fastest_ride(Dataset(spark, data_dir).labelled_activities())


def review_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review's totals and highlights, formatted for the report."""
    return format_summary_metrics(
        summary.year_summary(Dataset(spark, data_dir).labelled_activities())
    )
