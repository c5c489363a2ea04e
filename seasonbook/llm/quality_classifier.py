"""A quality classifier co-trained on few labels and a large corpus (Blum and Mitchell, 1998).

One classifier sees a document's content and another its page metadata. In each exchange both
score every unlabelled document, and what one is surest of becomes training data for the other.
Both are calibrated on labels kept out of training, so a view that knows nothing is never sure and
teaches nothing. The content view's words are chosen anew in each exchange, from its labelled and
pseudo-labelled texts. The corpus is described once, and every exchange reads those descriptions.
The final score combines the two calibrated views.
"""

import dataclasses
import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seasonbook.llm.batching import (
    limit_arrow_batches,
    map_rows,
    release_memory,
    releasing_memory,
)
from seasonbook.llm.documents import DOCUMENT_KEY, document_key, top_n_per_group
from seasonbook.llm.logistic import SparseBlockMatrix, fit_logistic, sigmoid
from seasonbook.llm.quality_views import (
    CONTENT,
    PAGE,
    PAGE_WIDTH,
    VIEWS,
    content_view,
    to_vocabulary_indices,
    page_view,
)
from seasonbook.llm.telling_words import count_words, select_informative_features
from seasonbook.operators.lookups import broadcast_stored_if_small, broadcast_if_small
from seasonbook.operators.rows import first_per_key, last_per_key
from seasonbook.operators.running import with_row_number
from seasonbook.workspace import scratch_tables

# What makes a document acceptable, as conditions on its labels. Each gets a score of its own.
CRITERIA = {"quality": "quality = 1", "safety": "toxic = 0"}

_FEATURE_SCHEMA = "doc_key BIGINT, text_key BIGINT, content BINARY, page ARRAY<INT>"
_PSEUDO_LABEL_KEY = ["criterion", "pupil", "label"]
# In this order, the rows that train and those that calibrate each lie together.
_SAMPLE_ORDER = ["calibrates", "text_key"]
_PSEUDO_LABEL_CANDIDATE_SCHEMA = pa.schema(
    {
        "criterion": pa.string(),
        "pupil": pa.string(),
        "label": pa.bool_(),
        "quota": pa.int32(),
        "margin": pa.float64(),
        "doc_key": pa.int64(),
        "text_key": pa.int64(),
    }
)
# With fewer texts of a class on either side of the split, it says little about the class's share.
_MIN_SAMPLES_TO_SPLIT = 5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings of the training. Their limits bound all that the fit holds in memory.

    The weights are fitted on at most `max_labelled` distinct labelled texts, and calibrated on at
    most as many others. Exchange number `n` gives each view at most `n * pseudo_labels` documents,
    which the other view puts in their class with at least `confidence`.
    """

    metadata: Sequence[str] = ("source", "lang")
    exchanges: int = 3
    pseudo_labels: int = 300
    confidence: float = 0.95
    max_labelled: int = 30_000
    calibration_percent: int = 25
    penalty: float = 0.3


@dataclass(frozen=True)
class TwoViewClassifier:
    """Each view's weights and calibration, and the weights that combine their log odds."""

    weights: Mapping[str, np.ndarray]
    calibrations: Mapping[str, np.ndarray]
    combination: np.ndarray

    def log_odds(self, view: str, features: pa.Array) -> np.ndarray:
        weights, (offset, slope) = self.weights[view], self.calibrations[view]
        return offset + slope * SparseBlockMatrix.of_features(
            features, len(weights)
        ).times(weights)

    def probability(self, features: pa.RecordBatch) -> np.ndarray:
        opinions = (self.log_odds(view, features[view]) for view in VIEWS)
        return sigmoid(SparseBlockMatrix.of_columns(*opinions).times(self.combination))


@dataclass(frozen=True)
class QualityModel:
    """A classifier per criterion. `taught` counts the last pseudo-labels by criterion and pupil."""

    vocabulary: np.ndarray
    metadata: Sequence[str]
    classifiers: Mapping[str, TwoViewClassifier]
    taught: Mapping[tuple[str, str], int] = dataclasses.field(default_factory=dict)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `<criterion>_score`, the chance of meeting it, and `kept`: no score is too low.

        Each row is scored on its own from its whole text. A null text is an empty one, and null
        metadata is a value of its own. A criterion whose labels lack a class scores 0.5 everywhere.
        """
        names = [f"{criterion}_score" for criterion in self.classifiers]

        @arrow_udf(", ".join(f"{name} DOUBLE" for name in names) + ", kept BOOLEAN")
        def assess(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            content = to_vocabulary_indices(
                pa.array(map(content_view, texts)), self.vocabulary
            )
            page = list(map(page_view, texts, metadata.to_pylist()))
            features = pa.record_batch({CONTENT: content, PAGE: page})
            scores = [each.probability(features) for each in self.classifiers.values()]
            kept = np.min(scores, axis=0) >= threshold
            return pa.StructArray.from_arrays([*scores, kept], [*names, "kept"])

        limit_arrow_batches(documents.sparkSession)
        verdict = assess("text", _as_strings(self.metadata))
        return documents.withColumns({name: verdict[name] for name in [*names, "kept"]})


@releasing_memory
def co_train(
    documents: DataFrame,
    labels: DataFrame,
    criteria: Mapping[str, str] = CRITERIA,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Learn from `labels`, which name some of the documents by `doc_id`, and from all the others.

    A null label says nothing about its criterion. Copies of a text count once, and it meets a
    criterion only if none of their labels says otherwise. Where the labels of a class are too few
    to split, all labels serve both to fit and to calibrate. Where a class has none, nothing is
    learned and nothing rejected.
    """
    corpus = documents.select(
        *document_key(documents),
        "text",
        _as_strings(settings.metadata).alias("metadata"),
    )
    names = list(criteria)
    with scratch_tables(documents.sparkSession, "co-training") as store:
        labelled = store(
            _labelled_texts(corpus, labels, criteria, settings), "labelled"
        )
        ranked = with_row_number(labelled, ["calibrates"], ["text_key"], "place")
        ranked = ranked.withColumn("is_fitted", col("place") <= settings.max_labelled)
        described = store(
            _extract_features(corpus, store(ranked.drop("place"), "ranked")),
            "described",
        )
        unlabelled = described.where(col("calibrates").isNull()).select(
            *DOCUMENT_KEY, *VIEWS
        )
        fitted = described.where("is_fitted").select(
            "text_key", "calibrates", *names, *VIEWS
        )
        training = described.where(~col("calibrates")).dropDuplicates(["text_key"])
        word_counts = store(count_words(training, names), "word-counts")

        vocabulary = select_informative_features(word_counts, names)
        sample, taught = (
            _collect_training_rows(fitted, _SAMPLE_ORDER, vocabulary),
            Counter(),
        )
        classifiers = {
            it: _fit_classifier(sample, None, it, vocabulary, settings, {})
            for it in names
        }
        for exchange in range(1, settings.exchanges + 1):
            quotas = _class_quotas(sample, names, exchange * settings.pseudo_labels)
            surest = _select_most_confident(
                unlabelled, classifiers, vocabulary, settings.confidence, quotas
            )
            surest = store(
                unlabelled.join(broadcast_if_small(surest), DOCUMENT_KEY), "lessons"
            )
            guessed = store(
                count_words(_pseudo_labelled(surest, names), names), "guessed"
            )
            earlier, vocabulary = vocabulary, select_informative_features(
                word_counts.union(guessed), names
            )
            if not np.array_equal(vocabulary, earlier):
                del sample
                sample = _collect_training_rows(fitted, _SAMPLE_ORDER, vocabulary)
            lessons = _collect_training_rows(
                surest, ["text_key", *_PSEUDO_LABEL_KEY], vocabulary
            )
            taught = Counter(
                zip(lessons["criterion"].to_pylist(), lessons["pupil"].to_pylist())
            )
            for name in names:
                start = _remap_weights(classifiers[name].weights, earlier, vocabulary)
                classifiers[name] = _fit_classifier(
                    sample, lessons, name, vocabulary, settings, start
                )
    return QualityModel(vocabulary, settings.metadata, classifiers, taught)


def _as_strings(columns: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in columns)).cast("ARRAY<STRING>")


def _labelled_texts(
    corpus: DataFrame,
    labels: DataFrame,
    criteria: Mapping[str, str],
    settings: CoTrainingConfig,
) -> DataFrame:
    """Each labelled text's `first_key` and verdicts, and whether it `calibrates`."""
    verdicts = labels.groupBy(col("doc_id").alias("doc_key")).agg(
        *(bool_and(expr(condition)).alias(name) for name, condition in criteria.items())
    )
    return (
        corpus.select(DOCUMENT_KEY)
        .join(verdicts, "doc_key")
        .groupBy("text_key")
        .agg(
            F.min("doc_key").alias("first_key"),
            *(bool_and(it).alias(it) for it in criteria),
        )
        .withColumn(
            "calibrates", pmod("text_key", lit(100)) < settings.calibration_percent
        )
    )


def _extract_features(corpus: DataFrame, labelled: DataFrame) -> DataFrame:
    """Both views of every unlabelled document, and of the first one with each labelled text."""

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_key, text_key, text, metadata in rows:
            yield doc_key, text_key, content_view(text), page_view(text, metadata)

    return (
        map_rows(corpus, describe, _FEATURE_SCHEMA)
        .join(broadcast_stored_if_small(labelled), "text_key", "left")
        .where(col("doc_key") == coalesce("first_key", "doc_key"))
        .drop("first_key")
    )


@releasing_memory
def _collect_training_rows(
    bounded: DataFrame, keys: list[str], vocabulary: np.ndarray
) -> pa.Table:
    """Rows for the fit, one per key and in a fixed order, with only the features that matter."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = to_vocabulary_indices(batch[CONTENT], vocabulary)
            yield batch.set_column(
                batch.schema.get_field_index(CONTENT), CONTENT, content
            )
        release_memory()

    narrowed = bounded.mapInArrow(narrow, bounded.withColumn(CONTENT, col(PAGE)).schema)
    if len(vocabulary) <= np.iinfo(np.int16).max:
        narrowed = narrowed.withColumn(CONTENT, col(CONTENT).cast("ARRAY<SMALLINT>"))
    # Sorting the collected table instead would hold it several times.
    return first_per_key(narrowed, keys, [PAGE]).sort(*keys).toArrow()


def _pseudo_labelled(lessons: DataFrame, criteria: list[str]) -> DataFrame:
    """The texts that the content view was given, each time with the verdict for one criterion."""
    verdicts = {name: when(col("criterion") == name, col("label")) for name in criteria}
    given = lessons.where(col("pupil") == CONTENT)
    return given.withColumns(verdicts | {"is_fitted": lit(True)})


def _remap_weights(
    weights: Mapping[str, np.ndarray], earlier: np.ndarray, vocabulary: np.ndarray
) -> dict[str, np.ndarray]:
    """Carry weights over from an `earlier` vocabulary. New words start at zero."""
    content = np.zeros(len(vocabulary))
    content[np.isin(vocabulary, earlier)] = weights[CONTENT][
        np.isin(earlier, vocabulary)
    ]
    return {**weights, CONTENT: content}


def _split_train_calibration(
    sample: pa.Table, criterion: str
) -> tuple[np.ndarray, np.ndarray]:
    """Which rows train a criterion's views, and which calibrate them."""
    known = sample[criterion].is_valid().to_numpy()
    calibrates = sample["calibrates"].to_numpy()
    met = sample[criterion].fill_null(False).to_numpy()
    counts = np.bincount((2 * met + calibrates)[known], minlength=4).reshape(2, 2)
    if counts.min() >= _MIN_SAMPLES_TO_SPLIT:
        return known & ~calibrates, known & calibrates
    usable = known & counts.any(axis=1).all()
    return usable, usable


def _filter_table(table: pa.Table, is_chosen: np.ndarray) -> pa.Table:
    """The chosen rows. Unlike `filter`, this does not copy a batch that is chosen whole."""
    batches = table.to_batches()
    masks = np.split(is_chosen, np.cumsum([len(batch) for batch in batches], dtype=int))
    chosen = (
        batch if mask.all() else batch.filter(mask)
        for batch, mask in zip(batches, masks)
    )
    return pa.Table.from_batches(chosen, table.schema)


@releasing_memory
def _fit_classifier(
    sample: pa.Table,
    lessons: pa.Table | None,
    criterion: str,
    vocabulary: np.ndarray,
    settings: CoTrainingConfig,
    earlier_weights: Mapping[str, np.ndarray],
) -> TwoViewClassifier:
    trains, calibrates = _split_train_calibration(sample, criterion)
    # Platt's targets: as if each class had one more example of either kind.
    met = sample[criterion].filter(calibrates).to_numpy()
    truth = np.where(met, (met.sum() + 1) / (met.sum() + 2), 1 / ((~met).sum() + 2))

    def train(view: str, width: int) -> np.ndarray:
        examples = _filter_table(sample.select([view, criterion]), trains)
        if lessons is not None:
            is_own = (pc.field("criterion") == criterion) & (pc.field("pupil") == view)
            taught = lessons.filter(is_own).select([view, "label"])
            examples = pa.concat_tables(
                [examples, taught.rename_columns(examples.column_names)]
            )
        matrix = SparseBlockMatrix.of_features(examples[view], width)
        targets = examples[1].to_numpy()
        return fit_logistic(
            matrix, targets, settings.penalty, earlier_weights.get(view)
        )

    weights, calibrations, opinions = {}, {}, []
    for view, width in {CONTENT: len(vocabulary), PAGE: PAGE_WIDTH}.items():
        weights[view] = train(view, width)
        held_out = SparseBlockMatrix.of_features(
            _filter_table(sample.select([view]), calibrates)[view], width
        )
        raw = SparseBlockMatrix.of_columns(held_out.times(weights[view]))
        calibrations[view] = fit_logistic(raw, truth, settings.penalty)
        opinions.append(raw.times(calibrations[view]))
    combination = fit_logistic(
        SparseBlockMatrix.of_columns(*opinions), truth, settings.penalty
    )
    return TwoViewClassifier(weights, calibrations, combination)


def _class_quotas(
    sample: pa.Table, criteria: list[str], total: int
) -> dict[tuple[str, bool], int]:
    """Share pseudo-labels between the classes as the labels do, so the base rate cannot drift."""
    return {
        (criterion, label): math.ceil(
            total * count / pc.count(sample[criterion]).as_py()
        )
        for criterion in criteria
        for label, count in Counter(sample[criterion].drop_null().to_pylist()).items()
    }


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: Mapping[str, TwoViewClassifier],
    vocabulary: np.ndarray,
    confidence: float,
    quotas: Mapping[tuple[str, bool], int],
) -> DataFrame:
    """Per criterion, view and class, the distinct texts it is surest of, to teach the other."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys, text_keys = (batch[name].to_numpy() for name in DOCUMENT_KEY)
            views = {
                CONTENT: to_vocabulary_indices(batch[CONTENT], vocabulary),
                PAGE: batch[PAGE],
            }
            for (criterion, label), quota in quotas.items():
                for teacher, pupil in itertools.permutations(VIEWS):
                    log_odds = classifiers[criterion].log_odds(teacher, views[teacher])
                    margins = log_odds if label else -log_odds
                    order = np.lexsort([~doc_keys, text_keys, -margins])
                    best = order[
                        np.sort(np.unique(text_keys[order], return_index=True)[1])[
                            :quota
                        ]
                    ]
                    best = best[sigmoid(margins[best]) >= confidence]
                    lesson = (
                        [value] * len(best)
                        for value in (criterion, pupil, label, quota)
                    )
                    own = (values[best] for values in (margins, doc_keys, text_keys))
                    yield pa.record_batch(
                        [*lesson, *own], schema=_PSEUDO_LABEL_CANDIDATE_SCHEMA
                    )
        release_memory()

    proposals = unlabelled.mapInArrow(
        propose, from_arrow_schema(_PSEUDO_LABEL_CANDIDATE_SCHEMA)
    )
    texts = last_per_key(
        proposals, [*_PSEUDO_LABEL_KEY, "text_key"], ["margin", "doc_key"]
    )
    largest_quota = max(quotas.values(), default=0)
    surest = top_n_per_group(
        texts, _PSEUDO_LABEL_KEY, [desc("margin"), "text_key"], largest_quota
    )
    return surest.where("place <= quota").select(*_PSEUDO_LABEL_KEY, *DOCUMENT_KEY)
