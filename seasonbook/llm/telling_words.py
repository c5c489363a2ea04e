"""Chi-squared selection of a classifier's word features, computed over all labelled texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seasonbook.llm.batching import release_memory
from seasonbook.llm.quality_views import CONTENT, FIRST_WORD_FEATURE, unpack_contents

# Chi-squared threshold, corresponding to p < 1e-5.
_MIN_SIGNIFICANCE_SCORE = 20
_MIN_TEXTS = 3


def count_words(texts: DataFrame, criteria: list[str]) -> DataFrame:
    """Compute the document frequency of each `word` in the featurized texts.

    `fitted` counts texts in the training sample. For each criterion, `<criterion>_texts` counts
    labelled texts and `<criterion>_met` counts those with a positive label.
    """
    conditions = {"fitted": col("is_fitted")}
    for name in criteria:
        conditions[f"{name}_texts"] = col(name).isNotNull()
        conditions[f"{name}_met"] = col(name).eqNullSafe(True)
    columns = list(conditions)

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, sizes = unpack_contents(batch[CONTENT])
            encoded = pa.array(features).dictionary_encode()
            words, word_indices = (
                encoded.dictionary.cast(pa.int64()),
                encoded.indices.to_numpy(),
            )
            masks = (
                np.repeat(batch[column].to_numpy(zero_copy_only=False), sizes)
                for column in columns
            )
            counts = (
                np.bincount(word_indices[mask], minlength=len(words)) for mask in masks
            )
            yield pa.record_batch([words, *counts], ["word", *columns])
        release_memory()

    flagged = texts.select(
        CONTENT, *(flag.alias(name) for name, flag in conditions.items())
    )
    batch_counts = flagged.mapInArrow(
        count_per_batch, ", ".join(f"{column} BIGINT" for column in ["word", *columns])
    )
    return _sum_counts_by_word(batch_counts)


def select_informative_features(counts: DataFrame, criteria: list[str]) -> np.ndarray:
    """Return sorted feature ids selected from materialized counts with one or more rows per word.

    Keeps all non-word features and every word significantly associated with a criterion, either
    positively or negatively. Words absent from the training sample cannot be assigned a weight and
    are excluded, so the sample's vocabulary bounds the selection.
    """
    # Feature 0 occurs in every text, so its counts are the totals.
    totals = counts.filter(col("word") == 0).collect()
    is_significant = lit(False)
    for name in criteria:
        labelled_col, positive_col = f"{name}_texts", f"{name}_met"
        base_rate = sum(row[positive_col] for row in totals) / (
            sum(row[labelled_col] for row in totals) or 1
        )
        if 0 < base_rate < 1:
            residual = col(positive_col) - base_rate * col(labelled_col)
            variance = base_rate * (1 - base_rate) * col(labelled_col)
            is_significant |= (col(labelled_col) >= _MIN_TEXTS) & (
                residual**2 >= _MIN_SIGNIFICANCE_SCORE * variance
            )
    words = (
        _sum_counts_by_word(counts)
        .filter(is_significant & (col("fitted") > 0))
        .select("word")
        .toArrow()
    )
    return np.union1d(range(FIRST_WORD_FEATURE), words["word"].to_numpy()).astype(
        np.uint32
    )


def _sum_counts_by_word(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
