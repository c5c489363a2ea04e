import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from seasonbook.llm import queries
from seasonbook.llm.documents import sample_by_text_key
from seasonbook.llm.language_id import LanguageModel, fit_language_model
from seasonbook.llm.string_kernel import Landmarks, ngram_set
from tests.llm.corpora import documents, random_text, read_sample_rows, text_key

ALPHABETS = {"one": "aeinrst", "two": "aeioulm", "three": "абвгдео"}


def test_kernel_counts_shared_ngrams_of_every_length():
    def ngrams(text):
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        }

    def kernel(a, b):
        return len(ngrams(a) & ngrams(b)) / math.sqrt(len(ngrams(a)) * len(ngrams(b)))

    texts = ["The cat,  the HAT!", "a", "that 12 hat", "été 你好"]
    ngram_sets = [ngram_set(text, 3) for text in texts]
    landmarks = Landmarks(ngram_sets[:3])
    expected = np.array(
        [[kernel(text, landmark) for landmark in texts[:3]] for text in texts]
    )
    assert landmarks.kernel().multiply(ngram_sets) / landmarks.norms == pytest.approx(
        expected
    )
    weights = np.array([[1.0, -2.0], [0.5, 0.0], [3.0, 1.0]])
    assert landmarks.weighted(weights).multiply(ngram_sets) == pytest.approx(
        expected @ weights, abs=1e-5
    )


@pytest.mark.side_by_side
def test_predict_uses_full_text_and_returns_und_without_letters(spark):
    languages = list(ALPHABETS) * 30
    train_rows = [
        (n, random_text(n, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    train_rows += [
        train_rows[0],
        (None, random_text(0, 40), None),
        (1, None, "none"),
        (2, "123", "none"),
    ]
    model = fit_language_model(
        documents(spark, train_rows), texts_per_language=20, landmarks=12
    )
    assert sorted(model.languages) == sorted(ALPHABETS)

    cases = {
        random_text("new", 15, alphabet): lang for lang, alphabet in ALPHABETS.items()
    }
    cases |= dict.fromkeys([None, "", " \n", "12 + 3 = 🏀"], "und")
    cases["x " * 600_000 + random_text("late", 40, ALPHABETS["three"])] = "three"
    rows = [(None, text, "misleading") for text in [*cases, *cases]]
    predictions = model.predict(documents(spark, rows)).collect()
    assert [row.lang_pred for row in predictions] == [*cases.values()] * 2
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


@pytest.mark.side_by_side
def test_model_fit_on_empty_input_predicts_und(spark):
    model = fit_language_model(documents(spark, []))
    assert model.predict(documents(spark, [(1, "words")])).first().lang_pred == "und"
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    result = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


@pytest.mark.side_by_side
def test_fit_matches_reference_ridge_regression_on_lowest_hash_sample(spark):
    sizes = {"two": 90, "one": 40, "three": 7}
    texts = {
        lang: [random_text(n, 12, ALPHABETS[lang]) for n in range(sizes[lang])]
        for lang in sizes
    }
    sample = {
        lang: sorted(lang_texts, key=text_key)[:10]
        for lang, lang_texts in texts.items()
    }
    landmarks = [text for lang_texts in sample.values() for text in lang_texts[:3]]

    def kernel(rows):
        ngram_sets = {
            text: set(ngram_set(text, 4).tolist()) for text in [*rows, *landmarks]
        }
        overlaps = np.array(
            [[len(ngram_sets[a] & ngram_sets[b]) for b in landmarks] for a in rows]
        )
        row_sizes, landmark_sizes = (
            [len(ngram_sets[text]) for text in side] for side in (rows, landmarks)
        )
        return overlaps / np.sqrt(np.outer(row_sizes, landmark_sizes))

    features = kernel([text for lang_texts in sample.values() for text in lang_texts])
    targets = np.repeat(np.eye(3), list(map(len, sample.values())), axis=0)
    weights = np.linalg.solve(
        features.T @ features + 0.1 * kernel(landmarks), features.T @ targets
    )
    alphabets = [*ALPHABETS.values(), "aeinrstoulm", "aeiабв"] * 4
    unseen_texts = [
        random_text(f"unseen {n}", 6, alphabet) for n, alphabet in enumerate(alphabets)
    ]
    scores = (kernel(unseen_texts) @ weights).clip(min=0)

    train_rows = [
        (n, text, lang) for lang in texts for n, text in enumerate(texts[lang] * 2)
    ]
    model = fit_language_model(
        documents(spark, train_rows), texts_per_language=10, landmarks=9
    )
    result = sorted(model.predict(documents(spark, enumerate(unseen_texts))).collect())
    assert model.languages == list(sizes)
    assert [row.lang_pred for row in result] == [
        model.languages[index] for index in scores.argmax(1)
    ]
    assert [row.score for row in result] == pytest.approx(
        scores.max(1) / scores.sum(1), abs=1e-4
    )


@pytest.mark.side_by_side
def test_breaks_ties_by_language_frequency(spark):
    equal_weights = Landmarks([ngram_set("word", 4)]).weighted(np.ones((1, 2)))
    model = LanguageModel(["usual", "rare"], equal_weights, 4)
    prediction = model.predict(documents(spark, [(1, "word")])).first()
    assert (prediction.lang_pred, prediction.score) == ("usual", 0.5)


@pytest.mark.side_by_side
def test_sample_is_complete_when_group_has_only_high_hashes(spark):
    row_id = col("id")
    df = spark.range(200).select(
        when(row_id < 100, "high")
        .when(row_id < 198, "even")
        .otherwise("few")
        .alias("lang"),
        when(row_id < 100, 2**63 - 1 - row_id)
        .otherwise(xxhash64(row_id))
        .alias("text_key"),
    )
    sizes = {"even": 98, "few": 2, "high": 100}
    sorted_rows = sorted(df.collect())
    assert sorted(sample_by_text_key(df, "lang", sizes, 5).collect()) == [
        (*row, rank)
        for lang in sizes
        for rank, row in zip(
            range(1, 6), (row for row in sorted_rows if row.lang == lang)
        )
    ]
