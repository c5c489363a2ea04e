"""Queries over each athlete's full history and across all athletes."""

from pyspark.sql import DataFrame, SparkSession

from seasonbook.operators import community, consistency, energy, overlaps, records
from seasonbook.queries.dataset import Dataset
from seasonbook.stores.batches import write_result
from seasonbook.workspace import new_scratch_path


def all_time_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of active days and its preceding break, across year boundaries."""
    return consistency.all_time_streaks(Dataset(spark, data_dir).activities())


def personal_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities that set a per-sport personal record for duration, distance or calories."""
    return records.personal_record_history(
        Dataset(spark, data_dir).labelled_activities()
    )


def overlap_free_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training time per athlete-year, counting overlapping intervals once."""
    return overlaps.overlap_free_hours(Dataset(spark, data_dir).activities())


def monthly_energy_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly body weight and energy expenditure, using each athlete's resting rate."""
    dataset = Dataset(spark, data_dir)
    settings = dataset.table("athlete_settings")
    return energy.monthly_energy_and_weight(
        dataset.activities(), dataset.weights(), settings
    )


def calibrate_sport_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sport's observed MET, for validating the fixed rates in the calorie formula."""
    dataset = Dataset(spark, data_dir)
    return energy.calibrate_sport_met(dataset.labelled_activities(), dataset.weights())


def sport_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes by hours for each sport and year."""
    return community.sport_leaderboards(Dataset(spark, data_dir).labelled_activities())


def athlete_year_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentile ranks of each athlete's annual totals among all athletes that year."""
    return community.athlete_year_percentiles(Dataset(spark, data_dir).activities())


def community_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and exact athlete counts by year, sport and month, with subtotals."""
    return community.community_volume_rollup(
        Dataset(spark, data_dir).labelled_activities()
    )


def approx_calorie_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate workout-day calorie quartiles across all athletes, as a box plot baseline."""
    return community.approx_calorie_quartiles(Dataset(spark, data_dir).activities())


def approx_active_athletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per sport and estimate distinct athletes by month and year."""
    sketches = community.monthly_athlete_sketches(
        Dataset(spark, data_dir).labelled_activities()
    )
    stored_sketches = write_result(
        sketches, output_dir or new_scratch_path(spark, "athlete-sketches")
    )
    return community.approx_active_athletes(stored_sketches)


def ride_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of each year's rides, small enough to plot."""
    return community.ride_scatter_sample(Dataset(spark, data_dir).labelled_activities())
