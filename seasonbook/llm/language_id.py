"""Language identification using kernel ridge regression with a string kernel.

The Nystroem approximation represents each text by its kernel values `K` against a small set of
landmark texts. A one-vs-rest regression per language solves `(K'K + ridge * L) A = K'Y`, where `L`
is the kernel matrix of the landmarks. Executors accumulate `K'K` and `K'Y`, whose size depends on
the number of landmarks rather than the number of texts.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from seasonbook.llm.batching import (
    BATCH_BYTES,
    batches_by_size,
    limit_arrow_batches,
    map_rows,
)
from seasonbook.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    sample_by_text_key,
    lookup_texts,
)
from seasonbook.llm.string_kernel import Landmarks, NgramMatrix, ngram_set
from seasonbook.workspace import scratch_tables

UNDETERMINED = "und"

_MAX_TEXTS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, and their weights. Empty if there was no labelled data."""

    languages: list[str]
    weights: NgramMatrix | None
    longest_ngram: int

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` to every row, based only on its full text.

        The score is the predicted language's share of all positive outputs, and ties go to the more
        frequent language. Texts that are null or contain no letters get `und` with score 0, as do
        all texts if the model has no languages.
        """

        @arrow_udf("lang_pred STRING, score DOUBLE")
        def classify(texts: pa.Array) -> pa.Array:
            batches = batches_by_size(texts.to_pylist(), _batch_weight, BATCH_BYTES)
            predictions = itertools.chain.from_iterable(map(self._classify, batches))
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        limit_arrow_batches(documents.sparkSession)
        prediction = classify("text")
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def _classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if self.weights is None:
            return [(UNDETERMINED, 0.0)] * len(texts)
        ngram_sets = [ngram_set(text, self.longest_ngram) for text in texts]
        outputs = self.weights.multiply(ngram_sets)
        positive_outputs = outputs.clip(min=0)
        scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            min=1e-12
        )
        return [
            (self.languages[lang_index], score) if len(ngrams) else (UNDETERMINED, 0.0)
            for ngrams, lang_index, score in zip(
                ngram_sets, outputs.argmax(axis=1), scores
            )
        ]


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 5_000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the documents with a non-null `lang` and at least one letter in `text`.

    Texts are deduplicated and sampled by hash, with at most `texts_per_language` per language.
    The landmarks are split evenly across languages.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_texts = (
        valid_df.select("lang", *document_key(valid_df))
        .groupBy("lang", "text_key")
        .agg(F.min("doc_key").alias("doc_key"))
    )
    with scratch_tables(labelled_df.sparkSession, "language-id") as store:
        candidates = store(distinct_texts, "candidates")
        lang_counts = dict(candidates.groupBy("lang").count().collect())
        languages = sorted(lang_counts, key=lambda lang: (-lang_counts[lang], lang))
        if not languages:
            return LanguageModel([], None, longest_ngram)
        sample_keys = store(
            sample_by_text_key(candidates, "lang", lang_counts, texts_per_language),
            "chosen",
        )
        sample = store(
            sample_keys.join(lookup_texts(valid_df, sample_keys), DOCUMENT_KEY),
            "sample",
        )

        landmark_texts = sample.filter(
            col("place") <= max(landmarks // len(languages), 1)
        )
        landmark_sets = _collect_ngram_sets(landmark_texts, longest_ngram)
        gram, moments = _compute_normal_equations(
            sample, landmark_sets, languages, longest_ngram
        )

    basis = Landmarks(landmark_sets)
    landmark_kernel = basis.kernel().multiply(landmark_sets) / basis.norms
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, moments, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.weighted(coefficients), longest_ngram)


def _collect_ngram_sets(texts: DataFrame, longest_ngram: int) -> list[np.ndarray]:
    def extract_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((ngram_set(text, longest_ngram).tobytes(),) for (text,) in rows)

    ngram_rows = map_rows(
        texts.select("text"), extract_ngrams, "ngrams BINARY"
    ).collect()
    return [np.frombuffer(ngrams, np.uint32) for (ngrams,) in sorted(ngram_rows)]


def _compute_normal_equations(
    sample: DataFrame,
    landmark_sets: list[np.ndarray],
    languages: list[str],
    longest_ngram: int,
) -> list[np.ndarray]:
    """Compute `K'K` and `K'Y` by summing within each task and then across tasks."""
    shape = (len(landmark_sets), len(landmark_sets) + len(languages))

    def compute_partial_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        basis = Landmarks(landmark_sets)
        kernel, sums = basis.kernel(), np.zeros(shape)
        for batch in batches_by_size(
            rows, lambda row: _batch_weight(row[0]), BATCH_BYTES
        ):
            features = kernel.multiply(
                [ngram_set(text, longest_ngram) for text, _ in batch]
            )
            features /= basis.norms
            targets = np.array(
                [[label == lang for lang in languages] for _, label in batch]
            )
            sums += features.T @ np.hstack([features, targets])
        return enumerate(sums.tolist())

    cells = (
        map_rows(
            sample.select("text", "lang"),
            compute_partial_sums,
            "row INT, sums ARRAY<DOUBLE>",
        )
        .select("row", posexplode("sums").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[cells["row"].to_numpy(), cells["column"].to_numpy()] = cells[
        "value"
    ].to_numpy()
    return np.hsplit(totals, [len(landmark_sets)])


def _batch_weight(text: str | None) -> int:
    return max(len(text or ""), BATCH_BYTES // _MAX_TEXTS_PER_BATCH)
