import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from seasonbook.llm.logistic import SparseBlockMatrix, fit_logistic, sigmoid
from seasonbook.llm.quality_classifier import CoTrainingConfig, co_train
from seasonbook.llm.quality_views import FIRST_WORD_FEATURE, content_view, page_view
from seasonbook.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import documents, random_text, table, with_edge_case_rows

QUALITY = {"quality": "quality = 1"}


def extract_features(text):
    return np.frombuffer(content_view(text), np.uint32)


def reference_co_training(rows, text_hashes, labels, config):
    """Compute reference scores for distinct texts using dense matrices and full Newton steps."""

    def fit(matrix, targets):
        weights = np.zeros(matrix.shape[1])
        ridge = config.penalty * np.eye(matrix.shape[1])
        for _ in range(30):
            probs = sigmoid(matrix @ weights)
            hessian = matrix.T * (probs * (1 - probs)) @ matrix + ridge
            weights -= np.linalg.solve(
                hessian, matrix.T @ (probs - targets) + ridge @ weights
            )
        return weights

    def to_dense(views):
        features = np.unique(np.concatenate(views))
        return features, np.array([np.isin(features, view) for view in views], float)

    def calibrate(*columns):
        matrix = np.column_stack([np.ones(len(rows)), *columns])
        return matrix @ fit(matrix[held_out], smoothed_targets)

    def predict_logits(features, matrix, pseudo_labels, select_words):
        examples = {
            n: label for n, label in labels.items() if n not in held_out
        } | pseudo_labels
        train_matrix = matrix[list(examples)]
        targets = np.array(list(examples.values()), float)
        doc_freq = train_matrix.sum(axis=0).clip(min=1)
        rate = targets.mean()
        chi2 = (targets @ train_matrix - rate * doc_freq) ** 2 / (
            rate * (1 - rate) * doc_freq
        )
        selected = (features < FIRST_WORD_FEATURE) | (doc_freq >= 3) & (chi2 >= 20)
        selected |= not select_words
        return calibrate(matrix[:, selected] @ fit(train_matrix[:, selected], targets))

    def select_pseudo_labels(logits, total):
        pseudo_labels = {}
        for label, margins in ((True, logits), (False, -logits)):
            confident = (
                set(np.flatnonzero(sigmoid(margins) >= config.confidence))
                - labels.keys()
            )
            ranked = sorted(
                confident, key=lambda n: (-round(margins[n], 9), text_hashes[n])
            )
            quota = math.ceil(total * list(labels.values()).count(label) / len(labels))
            pseudo_labels |= dict.fromkeys(ranked[:quota], label)
        return pseudo_labels

    held_out = [n for n in labels if text_hashes[n] % 100 < config.calibration_percent]
    positive = np.array([labels[n] for n in held_out])
    smoothed_targets = np.where(
        positive,
        (positive.sum() + 1) / (positive.sum() + 2),
        1 / ((~positive).sum() + 2),
    )
    content = to_dense([extract_features(text) for _, text, *_ in rows])
    page = to_dense([page_view(text, [source, lang]) for _, text, lang, source in rows])
    content_labels = page_labels = {}
    for iteration in range(1, config.exchanges + 2):
        view_logits = predict_logits(*content, content_labels, True), predict_logits(
            *page, page_labels, False
        )
        page_labels, content_labels = (
            select_pseudo_labels(x, iteration * config.pseudo_labels)
            for x in view_logits
        )
    return sigmoid(calibrate(*view_logits))


@pytest.mark.side_by_side
def test_scores_match_reference_co_training(spark):
    # Synthetic pages.
    words = ["garden", "casino"] * 150 + ["orchard", "jackpot"] * 50
    rows = [
        (n, f"{random_text(n, 6)} {word}", "en", f"site {n % 2}")
        for n, word in enumerate(words)
    ]
    rows += [
        (n, f"{random_text(n, 6)} {word}", "en", None)
        for n, word in enumerate(words[298:304], 400)
    ]
    labels = {n: n % 2 == 0 for n in range(300)}
    config = CoTrainingConfig(exchanges=2, confidence=0.9)
    corpus = documents(spark, rows)
    text_hashes = [
        text_hash for (text_hash,) in corpus.selectExpr("xxhash64(text)").collect()
    ]

    labels_df = table(
        spark, [(n, int(label)) for n, label in labels.items()], SCHEMAS["labels"]
    )
    model = co_train(corpus, labels_df, QUALITY, config)
    scores = [row.quality_score for row in model.score(corpus).collect()]
    assert len(model.taught) == 2
    assert scores == pytest.approx(
        reference_co_training(rows, text_hashes, labels, config), abs=0.01
    )


@pytest.mark.parametrize("good_labels", [6, 0])
@pytest.mark.side_by_side
def test_calibrating_on_single_negative_label_does_not_reject_corpus(
    spark, good_labels
):
    texts = [
        random_text(n, 40) if n >= 40 else random_text(n, 40).replace(" ", "### ")
        for n in range(200)
    ]
    corpus = documents(spark, enumerate(texts))
    in_calibration = dict(
        corpus.selectExpr("doc_id", "pmod(xxhash64(text), 100) < 25").collect()
    )
    bad_ids = [
        next(n for n in range(40) if in_calibration[n] == split)
        for split in (True, False)
    ]
    good_ids = [n for n in range(40, 200) if not in_calibration[n]][:good_labels]
    labels = table(
        spark, [(n, int(n in good_ids)) for n in good_ids + bad_ids], SCHEMAS["labels"]
    )
    scored = co_train(corpus, labels, QUALITY, CoTrainingConfig(exchanges=1)).score(
        corpus
    )
    assert [row.kept for row in scored.collect()] == [not good_labels] * 40 + [
        True
    ] * 160


def test_sentences_without_spaces_share_word_features():
    shared = np.intersect1d(
        extract_features("今天的天气很好" * 5),
        extract_features("我们明天去看天气预报" * 5),
    )
    assert np.count_nonzero(shared >= FIRST_WORD_FEATURE) == 1


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    matrix = SparseBlockMatrix.of_columns(*rng.normal(size=(2, 20_000)))
    weights = np.array([1, 2, -0.5])
    targets = rng.random(20_000) < sigmoid(matrix.times(weights))
    assert fit_logistic(matrix, targets, 0.1) == pytest.approx(weights, abs=0.08)


def test_fit_peak_memory_is_well_below_feature_size():
    rng = np.random.default_rng(0)
    columns = rng.integers(50, size=(20_000, 200), dtype=np.int32)
    lists = pa.ListArray.from_arrays(
        np.arange(0, columns.size + 1, 200), columns.ravel()
    )
    features = pa.chunked_array([lists[:7], lists[7:7], lists[7:]])
    weights = rng.normal(size=50) / 10
    weights -= weights.mean()
    logits = weights[columns].sum(axis=1)

    tracemalloc.start()
    try:
        matrix = SparseBlockMatrix.of_features(features, 50)
        fitted = fit_logistic(matrix, sigmoid(logits), 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matrix.times(weights) == pytest.approx(logits)
    assert fitted == pytest.approx(weights, abs=0.01)
    assert peak < columns.nbytes / 4


@pytest.mark.side_by_side
def test_page_view_learns_unlabelled_sources_from_content_view_pseudo_labels(spark):
    def make_page(doc_id, source):
        is_junk = source.startswith("junk")
        return (
            doc_id,
            f"{random_text(doc_id, 40)} {'casino' if is_junk else 'garden'}",
            "en",
            source,
        )

    sources = ["fine", "junk"] * 200 + ["fine-unlabelled", "junk-unlabelled"] * 200
    corpus = documents(spark, [make_page(*pair) for pair in enumerate(sources)])
    labels = table(spark, [(n, 1 - n % 2) for n in range(400)], SCHEMAS["labels"])
    # The text carries no signal, so any score difference must come from the source.
    neutral_df = documents(
        spark, [(0, random_text("bland", 41), "en", source) for source in sources[-2:]]
    )

    def compute_score_gap(exchanges):
        model = co_train(corpus, labels, QUALITY, CoTrainingConfig(exchanges=exchanges))
        assert bool(model.taught) == bool(exchanges)
        good_score, junk_score = (
            row.quality_score for row in model.score(neutral_df).collect()
        )
        return good_score - junk_score

    assert compute_score_gap(0) == 0
    assert compute_score_gap(2) > 0.5


@pytest.mark.parametrize("exchanges", [1, 2])
@pytest.mark.side_by_side
def test_content_view_learns_unlabelled_words_from_page_view_pseudo_labels(
    spark, exchanges
):
    # Synthetic pages.
    words = ["garden", "casino"] * 200 + ["orchard", "jackpot"] * 200
    pages = [
        (n, f"{random_text(n, 40)} {word}", "en", "junk" if n % 2 else "fine")
        for n, word in enumerate(words)
    ]
    labels = table(spark, [(n, 1 - n % 2) for n in range(400)], SCHEMAS["labels"])
    model = co_train(
        documents(spark, pages), labels, QUALITY, CoTrainingConfig(exchanges=exchanges)
    )
    assert set(extract_features("orchard jackpot")) <= set(model.vocabulary)

    unseen = [
        (0, f"{random_text('bland', 40)} {word}", "en", "elsewhere")
        for word in words[-2:]
    ]
    good_score, junk_score = (
        row.quality_score for row in model.score(documents(spark, unseen)).collect()
    )
    assert good_score - junk_score > 0.5


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (0, 1, None), (2, None, None), (None, 0, 1)]]
)
@pytest.mark.side_by_side
def test_edge_case_rows_are_scored_and_kept_without_negative_labels(spark, labels):
    rows = with_edge_case_rows([random_text(0, 30), random_text("long", 100_000)])
    corpus = documents(spark, rows)
    labels = table(spark, labels, SCHEMAS["labels"])
    model = co_train(corpus, labels, settings=CoTrainingConfig(exchanges=1))
    scored = model.score(corpus).collect()
    assert [(row.doc_id, row.text) for row in scored] == rows
    assert all(row.kept is True and 0.5 <= row.safety_score <= 1 for row in scored)


@pytest.mark.side_by_side
def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    corpus, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    model = co_train(corpus, labels.where("doc_id % 7 > 0"))
    held_out = model.score(
        corpus.join(labels.where("doc_id % 7 = 0"), "doc_id")
    ).toPandas()
    assert held_out.query("quality == 1 and toxic == 0").kept.mean() > 0.98
    assert held_out.query("quality == 0").kept.mean() < 0.06
    assert held_out.query("toxic == 1").kept.mean() < 0.15
    assert held_out.quality_score.mean() == pytest.approx(
        held_out.quality.mean(), abs=0.02
    )
    assert held_out.safety_score.mean() == pytest.approx(
        1 - held_out.toxic.mean(), abs=0.03
    )
