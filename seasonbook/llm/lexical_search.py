"""Exact top-k search for many queries over an impact-sorted index.

Query terms are weighted by corpus-wide document frequency and joined to the posting lists. Each
task then runs NRA for a block of queries on one segment, so a posting list is shuffled once per
block and (query, posting) pairs are never materialized. Segments are searched in batches, each
growing the searched total sixteenfold. A query's current `k`th result is its score threshold
(`floor`) for the next batch: it lets NRA terminate early and limits each batch to about `15 * k`
new hits per query, regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seasonbook.llm.batching import map_rows
from seasonbook.llm.impact_index import SEGMENT_ID_SPACE, ImpactIndex, extract_terms
from seasonbook.llm.nra import ImpactLists, top_documents
from seasonbook.operators.lookups import (
    MAX_BROADCAST_BYTES,
    salted_join,
    shuffle_partitions,
)
from seasonbook.operators.rows import union_by_name
from seasonbook.workspace import materialize, scratch_tables

_SEGMENT_BATCH_GROWTH = 16
_HIT_SCHEMA = pa.schema(
    {"query": pa.string(), "doc_id": pa.int64(), "score": pa.int64()}
)


def search(
    index: ImpactIndex,
    items: DataFrame,
    k: int = 50,
    terms_per_block: int = 50_000,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the top `k` documents per item as `item_id`, 1-based `rank`, `doc_id` and `score`.

    The score is the sum of weight times impact over the distinct terms in the item's full `text`.
    Only positive scores are returned, so an item may have fewer than `k` results, and null or empty
    text has none. Ties are broken by ascending `doc_id`, nulls last. Rows sharing an `item_id`
    (including null) form one query with the union of their terms. Other columns are ignored.
    `terms_per_block` and `broadcast_bytes` bound memory use and do not affect the results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with scratch_tables(items.sparkSession, "search") as store:
        terms = store(_extract_query_terms(items), "terms")
        term_count, estimated_bytes = terms.agg(
            count("*"), F.sum(octet_length("term") + 64)
        ).first()

        def join_posting_lists(
            terms_df: DataFrame, segment_filter: Column = lit(True)
        ) -> DataFrame:
            if (estimated_bytes or 0) <= broadcast_bytes:
                return (
                    index.lists()
                    .where(segment_filter)
                    .join(broadcast(terms_df), "term")
                )
            return salted_join(
                index.lists().where(segment_filter), terms_df, ["term"], ["segment"]
            )

        weights = (
            join_posting_lists(terms.select("term").distinct())
            .groupBy("term")
            .agg(index.weight(F.sum("size")).alias("weight"))
            .where(col("weight") > 0)
        )
        num_blocks = max(math.ceil(term_count / terms_per_block), 1)
        weighted_terms = salted_join(terms, weights, ["term"], ["query"])
        weighted_terms = store(
            weighted_terms.withColumn("block", pmod(F.hash("query"), num_blocks)),
            "weights",
        )
        segments = store(index.segments(), "segments")
        headers = segments.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )

        top_hits = _top_k_hits(
            items.sparkSession.createDataFrame(_HIT_SCHEMA.empty_table()), k
        )
        for segment_filter in _segment_batch_filters(segments.count()):
            term_queries = store(
                _group_queries_by_term(
                    weighted_terms, top_hits.where(col("rank") == k)
                ),
                "uses",
            )
            hits = _search_segments(
                union_by_name(
                    join_posting_lists(term_queries, segment_filter),
                    headers.where(segment_filter),
                ),
                k,
            )
            top_hits = store(
                _top_k_hits(hits.unionByName(top_hits.drop("rank")), k), "best"
            )
        item_id = (
            col("query").try_cast(items.schema["item_id"].dataType).alias("item_id")
        )
        return materialize(
            top_hits.select(item_id, "rank", "doc_id", "score"), "search-results"
        )


def _extract_query_terms(items: DataFrame) -> DataFrame:
    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (query, term)
            for query, text in rows
            for term in set(extract_terms(text or b""))
        )

    query = coalesce(col("item_id").cast("string"), lit(""))
    texts = items.select(query.alias("query"), col("text").cast("binary"))
    return map_rows(texts, tokenize, "query STRING, term BINARY").distinct()


def _segment_batch_filters(num_segments: int) -> Iterator[Column]:
    """Yield range filters on `segment` that together cover every segment exactly once."""
    start = 0
    cumulative_segments = _SEGMENT_BATCH_GROWTH
    while start < SEGMENT_ID_SPACE:
        end = (
            SEGMENT_ID_SPACE
            * cumulative_segments
            // max(num_segments, cumulative_segments)
        )
        yield col("segment").between(start, end - 1)
        start = end
        cumulative_segments = cumulative_segments * _SEGMENT_BATCH_GROWTH


def _group_queries_by_term(weighted_terms: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Collect the queries for each block and term, with their weights and score thresholds."""
    thresholds = kth_hits.selectExpr("query", "score AS floor", "doc_id AS floor_id")
    return (
        weighted_terms.join(thresholds, "query", "left")
        .groupBy("block", "term")
        .agg(collect_list(struct("query", "floor", "floor_id", "weight")).alias("uses"))
    )


def _search_segments(df: DataFrame, k: int) -> DataFrame:
    # Compressed posting list size is a poor proxy for compute cost, so prevent partition coalescing.
    partitioned = df.drop("term").repartition(
        shuffle_partitions(df.sparkSession), "segment", "block"
    )
    return partitioned.groupBy("segment", "block").applyInArrow(
        lambda group: _search_segment(group, k), from_arrow_schema(_HIT_SCHEMA)
    )


def _search_segment(table: pa.Table, k: int) -> pa.Table:
    is_header = pc.field("doc_ids").is_valid()
    (header,), posting_lists = table.filter(is_header).to_pylist(), table.filter(
        ~is_header
    )
    min_impacts = np.frombuffer(header["impacts"], np.int32)
    documents = np.frombuffer(
        b"".join(posting_lists["documents"].to_pylist()), np.uint16
    )
    impacts = np.frombuffer(b"".join(posting_lists["impacts"].to_pylist()), np.int32)
    sizes = posting_lists["size"].to_numpy()
    offsets = sizes.cumsum() - sizes

    terms_by_query = defaultdict(list)
    for list_index, term_queries in enumerate(posting_lists["uses"].to_pylist()):
        for entry in term_queries:
            terms_by_query[entry["query"], entry["floor"], entry["floor_id"]].append(
                (list_index, entry["weight"])
            )

    hits = []
    for (query, kth_score, kth_doc_id), terms in terms_by_query.items():
        list_indices, weights = np.array(terms).T
        query_lists = ImpactLists(
            documents, impacts, offsets[list_indices], sizes[list_indices], weights
        )
        ranking = top_documents(query_lists, min_impacts, k, kth_score or 1)
        for doc_index, score in zip(
            ranking.documents.tolist(), ranking.scores.tolist()
        ):
            doc_id = header["doc_ids"][doc_index]
            # Many duplicates can tie with the kth hit, but only a lower doc_id can displace it.
            if (
                score != kth_score
                or kth_doc_id is None
                or (doc_id is not None and doc_id < kth_doc_id)
            ):
                hits.append({"query": query, "doc_id": doc_id, "score": score})
    return pa.Table.from_pylist(hits, _HIT_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
