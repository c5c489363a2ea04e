"""Regress elevation gain on ride distance per athlete-year, robustly to altimeter spikes.

The fit minimises the Huber loss. Each pass aggregates rides into bins by distance and by residual
from the current fit, so a task sees a bounded number of bins regardless of the ride count. The loss
is convex, so the minimum loss over the bin centroids is a lower bound on the minimum loss over the
rides. A fit has converged when its loss is within tolerance of that bound; otherwise the binned fit
is used for the next pass. Convergence usually takes two or three passes.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from seasonbook.functions.measures import METRES_PER_KM, nan_to_null
from seasonbook.keys import ATHLETE_YEAR_KEY
from seasonbook.operators.activities import (
    CYCLING,
    SportLabels,
    classify_sport,
    filter_valid_activities,
)
from seasonbook.operators.lookups import salted_join
from seasonbook.operators.rows import union_by_name
from seasonbook.workspace import materialize

# Residuals beyond this many metres are penalised linearly instead of quadratically.
HUBER_DELTA_M = 100.0
MIN_DISTINCT_DISTANCES = 5

_RELATIVE_TOLERANCE = 4e-4
_ABSOLUTE_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-13
_MAX_PASSES = 50
_MAX_STEPS = 50_000
_FIT_COLUMNS = [
    *ATHLETE_YEAR_KEY,
    "rides",
    "is_endless",
    "centre",
    "intercept_m",
    "slope_m_per_km",
]
_FIT_EVALUATION_SCHEMA = """
    athlete_id BIGINT, log_year INT, rides BIGINT, is_endless BOOLEAN, centre DOUBLE,
    intercept_m DOUBLE, slope_m_per_km DOUBLE, loss DOUBLE, rise DOUBLE, tilt DOUBLE,
    can_improve BOOLEAN"""

# Pickle this module's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def robust_climb_trend(raw: DataFrame, labels: SportLabels) -> DataFrame:
    """Return the fit and its loss for each athlete-year with five or more distinct ride distances.

    A ride with an infinite measure is counted and makes the loss infinite, but the line is fitted
    to the remaining rides. Raises `ArithmeticError` if a fit does not converge.
    """
    distance = nan_to_null("distance")
    elevation_gain = nan_to_null("elevation_gain")
    x = col("x")
    rides = materialize(
        classify_sport(filter_valid_activities(raw), labels)
        .filter((col("sport") == CYCLING) & (distance > 0) & elevation_gain.isNotNull())
        .select(*ATHLETE_YEAR_KEY, "seq", "distance", elevation_gain.alias("y"))
        .withColumn("x", col("distance") / METRES_PER_KM)
        .withColumn("is_finite", greatest(x, F.abs("y")) < math.inf),
        "rides",
    )
    fits = (
        rides.groupBy(*ATHLETE_YEAR_KEY)
        .agg(
            count("*").alias("rides"),
            count_distinct("distance").alias("distances"),
            bool_or(~col("is_finite")).alias("is_endless"),
            percentile_approx(when(col("is_finite"), x), 0.5, 20).alias("centre"),
        )
        .filter(col("distances") >= MIN_DISTINCT_DISTANCES)
        .withColumns({"intercept_m": lit(0.0), "slope_m_per_km": lit(0.0)})
    )
    updated_coefficients = {
        "intercept_m": col("intercept_m") + col("rise") - col("tilt") * col("centre"),
        "slope_m_per_km": col("slope_m_per_km") + col("tilt"),
    }
    converged = []
    for _ in range(_MAX_PASSES):
        evaluated = materialize(
            _bin_residuals(rides, fits).mapInArrow(
                _evaluate_fits, _FIT_EVALUATION_SCHEMA
            ),
            "lines",
        )
        converged.append(evaluated.filter(~col("can_improve")))
        fits = evaluated.filter("can_improve").withColumns(updated_coefficients)
        if fits.isEmpty():
            loss = (
                when(col("is_endless"), math.inf).otherwise(col("loss")).alias("loss")
            )
            return union_by_name(*converged).select(
                *ATHLETE_YEAR_KEY, "rides", *updated_coefficients, loss
            )
    raise ArithmeticError(f"some climb trends did not settle in {_MAX_PASSES} passes")


def _bin_residuals(rides: DataFrame, fits: DataFrame) -> DataFrame:
    """Return each fit with its `loss`, its `rounding` error allowance and its bins (`cells`)."""
    x, y, intercept, slope = map(col, ("x", "y", "intercept_m", "slope_m_per_km"))
    measures = {
        "offset": x - col("centre"),
        "residual": y - (intercept + slope * x),
        "error": _ROUNDING_TOLERANCE * greatest(F.abs(y), F.abs(intercept)),
        "n": lit(1.0),
    }
    is_finite = col("is_finite")
    return (
        salted_join(rides, fits.select(_FIT_COLUMNS), ATHLETE_YEAR_KEY, ["seq"])
        .withColumns(
            {
                name: when(is_finite, expr).otherwise(0.0)
                for name, expr in measures.items()
            }
        )
        .groupBy(
            *_FIT_COLUMNS,
            _log_bin(col("offset"), 0.25),
            _log_bin(col("residual"), 0.03),
        )
        .agg(
            struct(avg("offset"), avg("residual"), F.sum("n")).alias("cell"),
            F.sum(_huber_loss(col("residual"))).alias("loss"),
            F.sum(_huber_loss(col("error"))).alias("rounding"),
        )
        .groupBy(*_FIT_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in ("loss", "rounding")),
            sort_array(collect_list("cell")).alias("cells"),
        )
    )


def _huber_loss(residual: Column) -> Column:
    magnitude = F.abs(residual)
    return when(magnitude <= HUBER_DELTA_M, magnitude * magnitude / 2).otherwise(
        HUBER_DELTA_M * (magnitude - HUBER_DELTA_M / 2)
    )


def _log_bin(value: Column, relative_width: float) -> Column:
    return 2 * floor(log(F.abs(value) + 1e-6) / relative_width) + (value < 0).cast(
        "int"
    )


def _evaluate_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_sizes = batch["cells"].value_lengths().to_numpy()
        bin_arrays = (field.to_numpy() for field in batch["cells"].flatten().flatten())
        tolerance = batch["rounding"].to_numpy() + _ABSOLUTE_TOLERANCE
        with np.errstate(all="ignore"):
            intercept_step, slope_step, lower_bound = _fit_binned_irls(
                group_sizes, *bin_arrays, tolerance / 2
            )
            can_improve = (
                batch["loss"].to_numpy() - lower_bound
                > _RELATIVE_TOLERANCE * lower_bound + tolerance
            )
        passthrough = {name: batch[name] for name in [*_FIT_COLUMNS, "loss"]}
        yield pa.record_batch(
            passthrough
            | {"rise": intercept_step, "tilt": slope_step, "can_improve": can_improve}
        )


def _fit_binned_irls(
    group_sizes: np.ndarray,
    x: np.ndarray,
    residual: np.ndarray,
    counts: np.ndarray,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intercept, slope and a lower bound on the loss for each contiguous group of bins.

    Runs iteratively reweighted least squares (IRLS), vectorised over the groups. Each step's
    weighted residuals satisfy the normal equations, so they are feasible for the dual problem once
    scaled to at most `HUBER_DELTA_M`.
    """
    intercept, slope, lower_bound = np.zeros((3, len(group_sizes)))
    groups, starts = np.arange(len(group_sizes)), np.cumsum(group_sizes) - group_sizes
    x_scale = np.maximum.reduceat(np.abs(x), starts).clip(min=sys.float_info.min)
    x = x / np.repeat(x_scale, group_sizes)

    def group_sum(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(counts * terms, starts)

    def group_ratio(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.nan_to_num(group_sum(terms) / group_sum(weights), posinf=0, neginf=0)

    for _ in range(_MAX_STEPS):
        weight = HUBER_DELTA_M / np.maximum(np.abs(residual), HUBER_DELTA_M)
        mean_x = group_ratio(weight * x, weight)
        mean_residual = group_ratio(weight * residual, weight)
        centred_x, residual = x - np.repeat(mean_x, group_sizes), residual - np.repeat(
            mean_residual, group_sizes
        )
        slope_step = group_ratio(
            weight * residual * centred_x, weight * centred_x * centred_x
        )
        residual = residual - np.repeat(slope_step, group_sizes) * centred_x
        intercept[groups] += mean_residual - slope_step * mean_x
        slope[groups] += slope_step

        dual = weight * residual
        clipped = residual.clip(-HUBER_DELTA_M, HUBER_DELTA_M)
        dual_scale = HUBER_DELTA_M / np.maximum.reduceat(np.abs(dual), starts).clip(
            min=HUBER_DELTA_M
        )
        lower_bound[groups] = (
            dual_scale * group_sum(dual * residual)
            - dual_scale**2 * group_sum(dual * dual) / 2
        )
        duality_gap = (
            group_sum(clipped * (residual - clipped / 2)) - lower_bound[groups]
        )
        unconverged = (
            duality_gap
            > _RELATIVE_TOLERANCE / 3 * lower_bound[groups] + tolerance[groups]
        )
        if not unconverged.any():
            return intercept, slope / x_scale, lower_bound
        x, residual, counts = (
            values[np.repeat(unconverged, group_sizes)]
            for values in (x, residual, counts)
        )
        groups, group_sizes = groups[unconverged], group_sizes[unconverged]
        starts = np.cumsum(group_sizes) - group_sizes
    raise ArithmeticError(f"a climb trend did not settle in {_MAX_STEPS} steps")
