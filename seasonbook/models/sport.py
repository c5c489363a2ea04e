"""Predict an activity's sport from its measures and start time with a decision tree."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    hour,
    least,
    lit,
    log1p,
    minute,
    month,
    signum,
    try_divide,
    weekday,
    when,
)

from seasonbook.functions.measures import MEASURES, nan_to_null
from seasonbook.operators.activities import (
    SportLabels,
    classify_sport,
    filter_valid_activities,
)
from seasonbook.workspace import materialize

# Features use a signed log transform, which preserves order and maps all finite values into
# [-710, 710]. The sentinels for infinite and missing values therefore cannot collide with real data.
_INFINITY_SENTINEL = 711.0
_MISSING_SENTINEL = -1000.0


def _encode_feature(value: Column) -> Column:
    log_magnitude = least(log1p(F.abs(value)), lit(_INFINITY_SENTINEL))
    return coalesce(nan_to_null(signum(value) * log_magnitude), lit(_MISSING_SENTINEL))


def _feature_vector() -> Column:
    duration, distance, calories, elevation_gain, _ = measures = [
        nan_to_null(name) for name in MEASURES
    ]
    start_time = col("start_time")
    features = [
        *measures,
        try_divide(calories, duration),
        try_divide(distance, duration),
        try_divide(calories, distance),
        try_divide(elevation_gain, distance),
        hour(start_time) + minute(start_time) / 60,
        weekday(start_time),
        month(start_time),
    ]
    return array_to_vector(array(*map(_encode_feature, features)))


def predict_sport(raw: DataFrame, labels: SportLabels, cutoff_year: int) -> DataFrame:
    """Train on labelled activities before `cutoff_year` and predict the sport of all others.

    Predicted rows that have a label are marked `holdout` for model evaluation. Rows whose type is
    not in `labels` are marked `suggested`.
    """
    labelled = classify_sport(filter_valid_activities(raw), labels, unknown=None)
    activities = labelled.select(
        "seq", "log_year", "sport", _feature_vector().alias("features")
    )
    is_labelled = col("sport").isNotNull()
    is_training = is_labelled & (col("log_year") < cutoff_year)
    training = activities.filter(is_training)
    unseen = activities.filter(~is_training)
    predicted_sport = lit(None).cast("string")
    if not training.isEmpty():
        indexer = StringIndexer(inputCol="sport", outputCol="label")
        tree = DecisionTreeClassifier(
            maxDepth=8, maxBins=64, minInstancesPerNode=2, seed=0
        )
        examples = materialize(training.select("sport", "features"), "sport-examples")
        indexer_model, tree_model = (
            Pipeline(stages=[indexer, tree]).fit(examples).stages
        )
        unseen = (
            tree_model.setProbabilityCol("").setRawPredictionCol("").transform(unseen)
        )
        predicted_sport = get(lit(indexer_model.labels), col("prediction").cast("int"))
    return unseen.select(
        "seq",
        when(is_labelled, "holdout").otherwise("suggested").alias("row_role"),
        col("sport").alias("actual_sport"),
        predicted_sport.alias("predicted_sport"),
    )
