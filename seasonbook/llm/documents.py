"""Document keys that tolerate null or duplicate ids, with join and sampling helpers."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, pmod, xxhash64

from seasonbook.operators.lookups import broadcast_stored_if_small

DOCUMENT_KEY = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1
_TOP_N_BUCKETS = 256


def document_key(documents: DataFrame) -> list[Column]:
    """Return the two numeric key columns that identify a document and sort it by id."""
    return [column.alias(name) for name, column in _key_columns(documents).items()]


def document_join_condition(documents: DataFrame, keys_df: DataFrame) -> list[Column]:
    """Build the condition for joining to a materialized `DOCUMENT_KEY` without adding columns."""
    return [column == keys_df[name] for name, column in _key_columns(documents).items()]


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `DOCUMENT_KEY` is in the materialized `keys_df`."""
    keys = broadcast_stored_if_small(keys_df.select(DOCUMENT_KEY))
    return documents.join(keys, document_join_condition(documents, keys), "left_semi")


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose `DOCUMENT_KEY` is not in the materialized `keys_df`."""
    keys = broadcast_stored_if_small(keys_df.select(DOCUMENT_KEY))
    return documents.join(keys, document_join_condition(documents, keys), "left_anti")


def lookup_texts(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `DOCUMENT_KEY` and `text` per document in the materialized `keys_df`."""
    texts = semi_join_documents(documents, keys_df).select(
        *document_key(documents), "text"
    )
    return texts.dropDuplicates(DOCUMENT_KEY)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return each group's top `n` rows, ranked in `place`. Prefilter per bucket to limit skew."""
    bucket = pmod(col("text_key"), lit(_TOP_N_BUCKETS))
    for keys in ([*group_cols, bucket], group_cols):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        df = df.withColumn("place", row_number).filter(col("place") <= n)
    return df


def sample_by_text_key(
    materialized_df: DataFrame,
    group_col: str,
    group_sizes: Mapping[object, int],
    n: int,
) -> DataFrame:
    """Return the `n` rows with the lowest `text_key` in each group, ranked in `place`.

    Hashes are uniformly distributed, so `group_sizes` gives a per-group hash threshold that keeps
    about `2 * n` rows. Only those rows are ranked, regardless of group size. The thresholds are
    raised until every group has enough rows. Group keys must not be null.
    """
    for attempt in itertools.count(1):
        thresholds = (
            (group, min((n << attempt << 64) // size - 2**63, _NULL_ID_SENTINEL))
            for group, size in group_sizes.items()
        )
        threshold = create_map(*map(lit, itertools.chain.from_iterable(thresholds)))[
            col(group_col)
        ]
        candidates = materialized_df.filter(col("text_key") <= threshold)
        counts = dict(candidates.groupBy(group_col).count().collect())
        if all(
            counts.get(group, 0) >= min(size, n) for group, size in group_sizes.items()
        ):
            break
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy("text_key"))
    return candidates.withColumn("place", row_number).filter(col("place") <= n)


def _key_columns(documents: DataFrame) -> dict[str, Column]:
    return {
        "doc_key": coalesce(documents["doc_id"], lit(_NULL_ID_SENTINEL)),
        "text_key": xxhash64(coalesce(documents["text"], lit(""))),
    }
