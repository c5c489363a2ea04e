"""Machine learning queries. Predictive models train only on years before `unseen_year`."""

from pyspark.sql import DataFrame, SparkSession

from seasonbook.models import (
    calories,
    climb_trend,
    forecast,
    session_titles,
    sport,
    sport_mixes,
)
from seasonbook.operators.activities import OTHER
from seasonbook.queries.dataset import Dataset

FIRST_HOLDOUT_YEAR = 2025


def robust_climb_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of elevation on ride distance per athlete-year, robust to altimeter spikes."""
    dataset = Dataset(spark, data_dir)
    return climb_trend.robust_climb_trend(
        dataset.table("activity_log"), dataset.table("sport_labels")
    )


def predict_activity_calories(
    spark: SparkSession, data_dir: str, unseen_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Impute missing calories instead of treating them as zero."""
    return calories.predict_calories(
        Dataset(spark, data_dir).table("activity_log"), unseen_year
    )


def predict_activity_sport(
    spark: SparkSession, data_dir: str, unseen_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Predict the sport of activities labelled Other from their metrics and start time."""
    dataset = Dataset(spark, data_dir)
    return sport.predict_sport(
        dataset.table("activity_log"), dataset.table("sport_labels"), unseen_year
    )


def cluster_sport_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group athlete-years into five clusters by share of training time per sport."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("sport_labels").select("sport").distinct().collect()
    sports = sorted({OTHER, *(label.sport for label in labels)})
    return sport_mixes.cluster_sport_mixes(dataset.labelled_activities(), sports)


def forecast_annual_hours(
    spark: SparkSession, data_dir: str, unseen_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Forecast each athlete's annual hours from the first half of the year."""
    return forecast.forecast_annual_hours(
        Dataset(spark, data_dir).activities(), unseen_year
    )


def suggest_session_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar events likely misclassified by keyword matching, using the ledger as labels."""
    dataset = Dataset(spark, data_dir)
    return session_titles.suggest_session_titles(dataset.entries(), dataset.ledger())
