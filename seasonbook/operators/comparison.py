"""Year-over-year comparisons per athlete.

Columns ending in `_1` belong to the base year and those ending in `_2` to the other year,
regardless of which is earlier. Only athletes with activities in both years are compared.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    dayofyear,
    explode,
    greatest,
    lag,
    least,
    lit,
    month,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from seasonbook.functions.formatting import delta_label, month_name
from seasonbook.functions.measures import (
    METRES_PER_KM,
    SECONDS_PER_HOUR,
    percent_delta,
    safe_ratio,
    sum_or_zero,
)
from seasonbook.keys import ATHLETE_KEY, ATHLETE_YEAR_KEY
from seasonbook.operators.activities import CYCLING, OTHER, filter_activities
from seasonbook.operators.consistency import (
    CONSISTENCY_METRICS,
    consistency_columns,
    year_activity_mask,
)
from seasonbook.operators.daily import with_day_no
from seasonbook.operators.energy import daily_calorie_distribution
from seasonbook.operators.lookups import with_group_aggregates
from seasonbook.operators.rows import complete_grid, int_sequence, explode_cases
from seasonbook.operators.sports import MIN_SHARE
from seasonbook.operators.totals import (
    ADDITIVE_MEASURES,
    CORE_METRICS,
    annual_totals,
    activity_count_per_row,
    core_metric_aggregates,
)

TOP_SPORTS = 5
SPORT_METRICS = (
    "hours",
    "activities",
    "mean_hours",
    "distance_km",
    "elevation_m",
    "calories",
)


@dataclass(frozen=True)
class YearPair:
    """The two years of a comparison; deltas are relative to `base`."""

    base: int
    other: int

    def __post_init__(self) -> None:
        if self.base == self.other:
            raise ValueError(f"cannot compare {self.base} with itself")

    @property
    def both(self) -> list[int]:
        return [self.base, self.other]

    @property
    def sides(self) -> dict[int, int]:
        """Mapping from column suffix to year."""
        return {1: self.base, 2: self.other}

    @property
    def name(self) -> str:
        return f"{self.base}_vs_{self.other}"


def _pivot_years(
    activities: DataFrame, years: YearPair, *group_cols: str | Column
) -> DataFrame:
    aggregates = []
    for suffix, year in years.sides.items():
        in_year = col("log_year") == year
        seconds, metres, elevation, calories = (
            sum_or_zero(when(in_year, col(measure))) for measure in ADDITIVE_MEASURES
        )
        aggregates += [
            sum_or_zero(when(in_year, activity_count_per_row(activities))).alias(
                f"activities_{suffix}"
            ),
            seconds.alias(f"seconds_{suffix}"),
            (seconds / SECONDS_PER_HOUR).alias(f"hours_{suffix}"),
            (metres / METRES_PER_KM).alias(f"distance_km_{suffix}"),
            elevation.alias(f"elevation_m_{suffix}"),
            calories.alias(f"calories_{suffix}"),
        ]
    return (
        filter_activities(activities, years.both)
        .groupBy(*ATHLETE_KEY, *group_cols)
        .agg(*aggregates)
    )


def pair_years(
    activities: DataFrame, years: YearPair, *group_cols: str | Column
) -> DataFrame:
    """Return both years' core metrics per comparable athlete and group; missing values are 0."""
    counts = [col(f"activities_{suffix}") for suffix in years.sides]
    if group_cols:
        counts = [
            F.sum(count).over(Window.partitionBy(*ATHLETE_KEY)) for count in counts
        ]
    paired = _pivot_years(activities, years, *group_cols)
    return (
        paired.withColumn("fewest", least(*counts))
        .filter(col("fewest") > 0)
        .drop("fewest")
    )


def _unpivot_metrics(
    paired: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot columns `<metric>_1` and `<metric>_2` into one row per metric, with its delta."""
    cases = {
        metric: {
            f"value_{suffix}": col(f"{metric}_{suffix}").cast("double")
            for suffix in (1, 2)
        }
        for metric in metrics
    }
    delta = percent_delta(col("value_1"), col("value_2"))
    return paired.select(*keys, explode_cases("metric", cases)).withColumn(
        "delta_pct", delta
    )


def comparable_athletes(activities: DataFrame, years: YearPair) -> DataFrame:
    """Return athletes active in either year, with a `comparable` flag and any missing year."""
    base_count = col("activities_1")
    other_count = col("activities_2")
    return _pivot_years(activities, years).select(
        *ATHLETE_KEY,
        base_count,
        other_count,
        ((base_count > 0) & (other_count > 0)).alias("comparable"),
        when(base_count == 0, years.base)
        .when(other_count == 0, years.other)
        .alias("missing_year"),
    )


def year_deltas(
    activities: DataFrame,
    years: YearPair,
    metrics: Sequence[str] = CORE_METRICS + CONSISTENCY_METRICS,
) -> DataFrame:
    """Return both years' values, the percent change and its label per athlete and metric."""
    pivot_cols = [
        F.max(when(col("log_year") == year, col(metric))).alias(f"{metric}_{suffix}")
        for metric in metrics
        for suffix, year in years.sides.items()
    ]
    paired = (
        with_day_no(filter_activities(activities, years.both))
        .groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            *core_metric_aggregates(activity_count_per_row(activities)),
            year_activity_mask(),
        )
        .select("*", *consistency_columns())
        .groupBy(*ATHLETE_KEY)
        .agg(F.count("*").alias("years"), *pivot_cols)
        .filter(col("years") == 2)
    )
    label = delta_label(col("value_1"), col("value_2"))
    return _unpivot_metrics(paired, ATHLETE_KEY, metrics).withColumn(
        "delta_label", label
    )


def top_sports(
    activities: DataFrame, years: YearPair, k: int = TOP_SPORTS
) -> DataFrame:
    """Return each athlete's top `k` sports by duration over both years; `Other` is ranked too."""
    seconds = col("seconds_1") + col("seconds_2")
    rank_window = Window.partitionBy(*ATHLETE_KEY).orderBy(seconds.desc(), "sport")
    return (
        pair_years(activities, years, "sport")
        .withColumn("sport_rank", row_number().over(rank_window))
        .filter(col("sport_rank") <= k)
    )


def yoy_top_sports(
    activities: DataFrame, years: YearPair, k: int = TOP_SPORTS
) -> DataFrame:
    """Compute deltas for the top sports, omitting metrics without a positive two-year total."""
    means = {
        f"mean_hours_{suffix}": zeroifnull(
            try_divide(f"hours_{suffix}", f"activities_{suffix}")
        )
        for suffix in years.sides
    }
    ranked_sports = top_sports(activities, years, k).withColumns(means)
    return (
        _unpivot_metrics(
            ranked_sports, [*ATHLETE_KEY, "sport", "sport_rank"], SPORT_METRICS
        )
        .filter(col("value_1") + col("value_2") > 0)
        .select(
            *ATHLETE_KEY,
            "sport",
            "metric",
            "sport_rank",
            "value_1",
            "value_2",
            "delta_pct",
        )
    )


def _hours_by_axis(
    activities: DataFrame, years: YearPair, axis: str, axis_expr: Column, length: int
) -> DataFrame:
    paired = pair_years(activities, years, axis_expr.alias(axis))
    return complete_grid(
        paired,
        ATHLETE_KEY,
        axis,
        int_sequence(1, length),
        {"hours_1": 0.0, "hours_2": 0.0},
    )


def monthly_volume(activities: DataFrame, years: YearPair) -> DataFrame:
    """Return both years' training hours for each of the twelve months."""
    months = _hours_by_axis(activities, years, "month_no", month("activity_date"), 12)
    month_label = month_name(col("month_no")).alias("month_name")
    return months.select(*ATHLETE_KEY, "month_no", month_label, "hours_1", "hours_2")


def cumulative_hours(
    activities: DataFrame, years: YearPair, horizon: int = 365
) -> DataFrame:
    """Return both years' hours and running totals by day of year.

    Leap years are not realigned, and their last day is only included with a `horizon` of 366.
    """
    days = _hours_by_axis(
        activities, years, "day_of_year", dayofyear("activity_date"), horizon
    )
    running_window = (
        Window.partitionBy(*ATHLETE_KEY)
        .orderBy("day_of_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumns(
        {
            f"cumulative_{suffix}": F.sum(f"hours_{suffix}").over(running_window)
            for suffix in years.sides
        }
    )


def sport_mix_shift(
    activities: DataFrame,
    years: YearPair,
    min_share: float = MIN_SHARE,
    other: Literal["merge", "overwrite"] = "merge",
) -> DataFrame:
    """Return both years' time shares for `Other` and for sports reaching `min_share` in either.

    Minor sports are merged into `Other`. With `overwrite`, they replace it instead if `Other`
    itself reaches `min_share`. This drops its original hours, but matches older reports.
    """
    if other not in ("merge", "overwrite"):
        raise ValueError(f"other must be 'merge' or 'overwrite', not {other!r}")
    athlete_window = Window.partitionBy(*ATHLETE_KEY)
    sport = col("sport")
    is_major = col("is_kept")
    seconds = {suffix: col(f"seconds_{suffix}") for suffix in years.sides}
    shares = {
        suffix: safe_ratio(duration, F.sum(duration).over(athlete_window))
        for suffix, duration in seconds.items()
    }

    # Emit an Other row for every sport, so that the group exists even when it has no hours.
    sport_group = explode(array(when(is_major & (sport != OTHER), sport), lit(OTHER)))
    counts_as_other = ~is_major | (sport == OTHER) if other == "merge" else ~is_major
    is_included = (col("shown_as") != OTHER) | counts_as_other
    per_year = {
        year: {
            "hours": seconds[suffix] / SECONDS_PER_HOUR,
            "share_pct": col(f"share_{suffix}") * 100,
        }
        for suffix, year in years.sides.items()
    }
    return (
        pair_years(activities, years, "sport")
        .withColumn(
            "is_kept", (greatest(*shares.values()) >= min_share).eqNullSafe(True)
        )
        .withColumn("shown_as", sport_group)
        .filter(col("shown_as").isNotNull())
        .groupBy(*ATHLETE_KEY, col("shown_as"))
        .agg(
            *(
                sum_or_zero(when(is_included, duration)).alias(f"seconds_{s}")
                for s, duration in seconds.items()
            )
        )
        .withColumns(
            {f"share_{suffix}": fraction for suffix, fraction in shares.items()}
        )
        .select(
            *ATHLETE_KEY,
            col("shown_as").alias("sport"),
            explode_cases("log_year", per_year),
        )
        .select(*ATHLETE_YEAR_KEY, "sport", "hours", "share_pct")
    )


def calorie_distributions(activities: DataFrame, years: YearPair) -> DataFrame:
    """Return both years' box-plot statistics of workout-day calories for comparable athletes."""
    box_stats = daily_calorie_distribution(filter_activities(activities, years.both))
    return box_stats.join(
        pair_years(activities, years).select(*ATHLETE_KEY), ATHLETE_KEY, "left_semi"
    )


def ride_points(activities: DataFrame) -> DataFrame:
    """Return the distance and elevation gain of every ride, with no minimum distance."""
    return filter_activities(activities, sports=[CYCLING]).select(
        "seq",
        *ATHLETE_YEAR_KEY,
        (col("distance") / METRES_PER_KM).alias("distance_km"),
        col("elevation_gain").alias("elevation_m"),
    )


def ride_progression(activities: DataFrame, years: YearPair) -> DataFrame:
    """Return both years' `ride_points` for comparable athletes."""
    has_both_years = (F.min("log_year") < F.max("log_year")).alias("is_comparable")
    filtered = filter_activities(activities, years.both)
    flagged = with_group_aggregates(filtered, ATHLETE_KEY, [has_both_years], ["seq"])
    return ride_points(flagged.filter("is_comparable"))


def yoy_all_years(activities: DataFrame) -> DataFrame:
    """Compute each athlete's year-over-year core metric deltas, for consecutive years only."""
    athlete_window = Window.partitionBy(*ATHLETE_KEY).orderBy("log_year")
    paired = annual_totals(activities).select(
        *ATHLETE_YEAR_KEY,
        lag("log_year").over(athlete_window).alias("earlier_year"),
        *(
            lag(metric).over(athlete_window).alias(f"{metric}_1")
            for metric in CORE_METRICS
        ),
        *(col(metric).alias(f"{metric}_2") for metric in CORE_METRICS),
    )
    consecutive = paired.filter(col("earlier_year") + 1 == col("log_year"))
    return _unpivot_metrics(consecutive, ATHLETE_YEAR_KEY, CORE_METRICS)


def year_to_date(activities: DataFrame, years: YearPair) -> DataFrame:
    """Compare both years up to the month and day of the athlete's last start in `years.other`."""
    date = col("activity_date")
    cutoff = col("cutoff_date")
    latest_start = F.max(when(col("activities_2") > 0, date)).over(
        Window.partitionBy(*ATHLETE_KEY)
    )
    last_dates = {1: add_months(cutoff, 12 * (years.base - years.other)), 2: cutoff}
    count_aggs, hours_aggs, rest_day_aggs = [], [], []
    for suffix, last_date in last_dates.items():
        count = when(date <= last_date, col(f"activities_{suffix}"))
        seconds = when(date <= last_date, col(f"seconds_{suffix}"))
        rest_days = dayofyear(last_date) - count_if(count > 0)
        count_aggs.append(sum_or_zero(count).alias(f"activities_{suffix}"))
        hours_aggs.append(
            (sum_or_zero(seconds) / SECONDS_PER_HOUR).alias(f"hours_{suffix}")
        )
        rest_day_aggs.append(rest_days.cast("int").alias(f"rest_days_{suffix}"))
    return (
        pair_years(
            activities.filter(F.year(date) == col("log_year")), years, "activity_date"
        )
        .withColumn("cutoff_date", latest_start)
        .groupBy(*ATHLETE_KEY, "cutoff_date")
        .agg(*count_aggs, *hours_aggs, *rest_day_aggs)
        .withColumn("hours_delta_pct", percent_delta(col("hours_1"), col("hours_2")))
    )
