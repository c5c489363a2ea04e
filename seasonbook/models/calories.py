"""Impute missing activity calories.

Calories are duration times a burn rate, and the log rate is modelled additively:

    median log rate for the type + slope * deviation from median log speed + athlete effect

Every term is a grouped aggregate, so the model has no limit on the number of athletes.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    least,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from seasonbook.functions.measures import clamp
from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators.activities import fill_missing_measures, flatten_type
from seasonbook.operators.lookups import broadcast_if_small, salted_join
from seasonbook.workspace import materialize

# Clip log deviations, because a watch left running gives a rate that is off by orders of magnitude.
_MAX_DEVIATION = 0.7
# Shrinkage towards zero effect, in units of activities and squared log speed respectively.
_ATHLETE_PRIOR = 2.0
_SLOPE_PRIOR = 0.5


def _clip_deviation(deviation: Column) -> Column:
    return clamp(zeroifnull(deviation), -_MAX_DEVIATION, _MAX_DEVIATION)


def _speed_deviation() -> Column:
    return _clip_deviation(log("average_speed") - col("log_speed"))


@dataclass(frozen=True)
class CalorieModel:
    """A fitted model. `overall` is the log rate for unknown types, `None` without training data."""

    overall: float | None
    types: DataFrame
    athletes: DataFrame

    @classmethod
    def fit(cls, activities: DataFrame) -> "CalorieModel":
        """Fit the model on activities that have a `type_key` and positive duration and calories."""
        log_rate = log(col("calories") / col("duration"))
        medians = materialize(
            activities.rollup("type_key").agg(
                percentile_approx(log_rate, 0.5, 1000).alias("log_rate"),
                percentile_approx(log("average_speed"), 0.5, 1000).alias("log_speed"),
            ),
            "type-medians",
        )
        rate_dev = _clip_deviation(log_rate - col("log_rate"))
        speed_dev = _speed_deviation()
        sum_terms = {
            "n": lit(1),
            "e": rate_dev,
            "p": speed_dev,
            "ep": rate_dev * speed_dev,
            "pp": speed_dev * speed_dev,
        }
        athlete_type_stats = materialize(
            activities.join(broadcast_if_small(medians), "type_key")
            .groupBy(*ATHLETE_KEY, *medians.columns)
            .agg(*(F.sum(term).alias(name) for name, term in sum_terms.items())),
            "athlete-types",
        )

        n, e, p, ep, pp = map(col, sum_terms)
        slope_within_athletes = F.sum(ep - e * p / n) / (
            F.sum(pp - p * p / n) + _SLOPE_PRIOR
        )
        types = broadcast_if_small(
            athlete_type_stats.groupBy(*medians.columns).agg(
                slope_within_athletes.alias("slope")
            )
        )
        athlete_effect = F.sum(e - col("slope") * p) / (F.sum(n) + _ATHLETE_PRIOR)
        athletes = (
            athlete_type_stats.join(types, "type_key")
            .groupBy(*ATHLETE_KEY)
            .agg(athlete_effect.alias("level"))
        )
        overall = (
            medians.filter(col("type_key").isNull()).agg(F.max("log_rate")).first()[0]
        )
        return cls(overall, types, athletes)

    def predict(self, activities: DataFrame) -> DataFrame:
        """Add `predicted_calories`, which is finite and non-negative for any positive duration."""
        log_rate = (
            coalesce("log_rate", lit(self.overall))
            + zeroifnull("slope") * _speed_deviation()
            + zeroifnull("level")
        )
        calories = zeroifnull(exp(log_rate) * col("duration"))
        capped_calories = least(calories, lit(sys.float_info.max))
        return (
            salted_join(activities, self.athletes, ATHLETE_KEY, ["seq"], "left")
            .join(self.types, "type_key", "left")
            .select(*activities.columns, capped_calories.alias("predicted_calories"))
        )


def predict_calories(raw: DataFrame, cutoff_year: int) -> DataFrame:
    """Train on years before `cutoff_year` and predict all other activities with positive duration.

    Predicted rows with recorded calories are marked `holdout` for model evaluation; the rest are
    marked `imputed`.
    """
    timed_activities = (
        fill_missing_measures(flatten_type(raw))
        .filter(col("duration") > 0)
        .fillna({"type_key": ""})
    )
    is_labelled = col("calories") > 0
    is_training = is_labelled & (col("log_year") < cutoff_year)
    model = CalorieModel.fit(timed_activities.filter(is_training))
    return model.predict(timed_activities.filter(~is_training)).select(
        "seq",
        *ATHLETE_KEY,
        when(is_labelled, "holdout").otherwise("imputed").alias("row_role"),
        when(is_labelled, col("calories")).alias("actual_calories"),
        "predicted_calories",
    )
