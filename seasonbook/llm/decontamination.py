"""Finding documents that contain benchmark items, even with their passages reordered.

A *seed* is the hash of `min_match` consecutive tokens. Every tile is made of shared seeds, so a
join on seeds tells how much of an item a document could cover at most. Only the pairs that could
reach the threshold are tiled, and none that does reach it is lost.
"""

import functools
import logging
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    expr,
    flatten,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from seasonbook.llm.batching import map_rows
from seasonbook.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    lookup_texts,
    anti_join_documents,
)
from seasonbook.llm.tiling import greedy_string_tiling, tokenize, window_hashes
from seasonbook.operators.lookups import salted_join, with_group_aggregates
from seasonbook.workspace import materialize, scratch_tables

_log = logging.getLogger(__name__)

_FILTER_BITS = 26
_COMMON_SEED_THRESHOLD = 8
_LEAK_SCHEMA = """
    doc_key BIGINT, text_key BIGINT, item_id BIGINT, coverage DOUBLE,
    tiles ARRAY<STRUCT<item_start: INT, document_start: INT, length: INT>>"""


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    items_per_lot: int = 128,
) -> DataFrame:
    """Materialize one row per `DOCUMENT_KEY` and `item_id` whose `tiles` reach `min_coverage`.

    Items with fewer than `min_match` tokens, including null and empty ones, never match; their
    count is logged as a warning, and `find_short_items` lists them. Items are deduplicated by text,
    keeping the lowest id. Texts are never truncated, and the result is empty if either input is.
    `items_per_lot` limits the tiling batch size and does not affect the result.
    """
    if min(min_match, items_per_lot) < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match and items_per_lot must be positive, min_coverage within (0, 1]"
        )
    if n_skipped := find_short_items(benchmark, min_match).count():
        _log.warning(
            "%d benchmark items have under %d tokens and are skipped",
            n_skipped,
            min_match,
        )
    distinct_items = benchmark.groupBy(col("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    with scratch_tables(documents.sparkSession, "decontamination") as store:
        items = store(
            distinct_items.withColumn("item", monotonically_increasing_id()), "items"
        )
        all_seeds = store(_extract_item_seeds(items, min_match), "item-seeds")
        seeds = store(_drop_common_seeds(all_seeds, min_coverage), "telling-seeds")
        hits = store(
            _extract_document_seeds(documents, _build_seed_filter(seeds), min_match),
            "hits",
        )
        candidates = store(
            salted_join(hits, seeds, ["seed"], DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY, "item", "item_tokens", "presumed")
            .agg(flatten(collect_set("covers")).alias("covers"))
            .filter(_item_coverage(concat("covers", "presumed")) >= min_coverage)
            .select(*DOCUMENT_KEY, "item"),
            "candidates",
        )
        batches = batch_tiling_candidates(
            candidates, items, lookup_texts(documents, candidates), items_per_lot
        )
        tile_batches = functools.partial(
            _tile_candidates, min_coverage=min_coverage, min_match=min_match
        )
        return materialize(map_rows(batches, tile_batches, _LEAK_SCHEMA), "leaks")


def find_short_items(benchmark: DataFrame, min_match: int = 4) -> DataFrame:
    """Return `item_id`, `text` and `n_tokens` for items with fewer than `min_match` tokens.

    Items this short can occur in clean documents by chance. To search for them anyway, pass these
    rows as a separate benchmark with a lower `min_match`.
    """

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((item_id, text, len(tokenize(text))) for item_id, text in rows)

    schema = "item_id BIGINT, text STRING, n_tokens BIGINT"
    token_counts = map_rows(benchmark.select("item_id", "text"), count_tokens, schema)
    return token_counts.filter(col("n_tokens") < min_match)


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the number of matching items.

    `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with ties broken
    by lowest id. Clean rows, including null and empty texts, have coverage 0 and a null item.
    """
    ranking_key = struct(-col("coverage"), "item_id", "coverage", "tiles")
    leak_summary = (
        find_leaks(documents, benchmark, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n_items"), F.min(ranking_key).alias("best"))
    )
    return (
        documents.select("doc_id", *document_key(documents))
        .join(leak_summary, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            zeroifnull("best.coverage").alias("coverage"),
            zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            "best.tiles",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    return anti_join_documents(documents, find_leaks(documents, benchmark, **options))


def batch_tiling_candidates(
    candidates: DataFrame, items: DataFrame, texts: DataFrame, items_per_lot: int
) -> DataFrame:
    """Batch materialized document-item pairs into rows of `DOCUMENT_KEY`, `items` and `text`.

    A shared prompt that makes up half of many items pairs a document with all of them. Capping each
    batch at `items_per_lot` spreads that skew across tasks, each with its own copy of the text.
    """
    batch_key = [*DOCUMENT_KEY, "lot"]
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("item"))
    batched = candidates.withColumn("lot", ceil(row_number / items_per_lot))
    batch_texts = batched.select(batch_key).distinct().join(texts, DOCUMENT_KEY)
    return (
        salted_join(batched, items, ["item"], DOCUMENT_KEY)
        .groupBy(batch_key)
        .agg(collect_list(struct("item_id", "item_text")).alias("items"))
        .join(batch_texts, batch_key)
        .select(*DOCUMENT_KEY, "items", "text")
    )


def _extract_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return each item's distinct seeds, with their token positions in `covers`."""

    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item, text in rows:
            tokens, positions = tokenize(text), defaultdict(set)
            for start, seed in enumerate(
                window_hashes(tokens, min_match).view(np.int64).tolist()
            ):
                positions[seed].update(range(start, start + min_match))
            yield from (
                (seed, item, len(tokens), sorted(pos))
                for seed, pos in positions.items()
            )

    schema = "seed BIGINT, item BIGINT, item_tokens INT, covers ARRAY<INT>"
    return map_rows(items.select("item", "item_text"), extract_seeds, schema)


def _drop_common_seeds(seeds: DataFrame, min_coverage: float) -> DataFrame:
    """Drop seeds shared by many items, such as those from a common prompt, to limit join fan-out.

    Their token positions are recorded in `presumed` and assumed to match every document. That
    coverage stays below `min_coverage`, so a leak must still match at least one remaining seed.
    """
    item_window = Window.partitionBy("item")
    common_positions = when(col("items") > _COMMON_SEED_THRESHOLD, col("covers"))
    cumulative = flatten(
        collect_list(common_positions).over(item_window.orderBy(desc("items"), "seed"))
    )
    dropped_positions = when(
        _item_coverage(cumulative) < min_coverage, common_positions
    )
    return (
        with_group_aggregates(seeds, ["seed"], [count("*").alias("items")], ["item"])
        .withColumn("spared", dropped_positions)
        .withColumn(
            "presumed",
            array_distinct(flatten(collect_list("spared").over(item_window))),
        )
        .filter(col("spared").isNull())
        .drop("items", "spared")
    )


def _item_coverage(positions: Column) -> Column:
    return size(array_distinct(positions)) / col("item_tokens")


def _build_seed_filter(item_seeds: DataFrame) -> bytes:
    """Build a compressed bitset of seed prefixes (8 MB max; false positives grow with input)."""
    nonzero_bytes = (
        item_seeds.select(
            shiftrightunsigned("seed", 64 - _FILTER_BITS).cast("int").alias("bit")
        )
        .groupBy(shiftright("bit", 3).alias("position"))
        .agg(bit_or(expr("shiftleft(1, bit & 7)")).alias("value"))
        .toArrow()
    )
    bitset = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    bitset[nonzero_bytes["position"].to_numpy()] = nonzero_bytes["value"].to_numpy()
    return zlib.compress(bitset)


def _extract_document_seeds(
    documents: DataFrame, seed_filter: bytes, min_match: int
) -> DataFrame:
    """Return each document's distinct seeds, excluding those that `seed_filter` rules out."""

    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        bitset = np.frombuffer(zlib.decompress(seed_filter), np.uint8)
        for *key, text in rows:
            hashes = window_hashes(tokenize(text), min_match)
            prefixes = hashes >> 64 - _FILTER_BITS
            hits = hashes[bitset[prefixes >> 3] >> (prefixes & 7) & 1 == 1]
            yield from ((*key, seed) for seed in set(hits.view(np.int64).tolist()))

    texts = documents.select(*document_key(documents), "text")
    return map_rows(
        texts, extract_seeds, "doc_key BIGINT, text_key BIGINT, seed BIGINT"
    )


def _tile_candidates(
    suspects: Iterator[tuple], min_coverage: float, min_match: int
) -> Iterator[tuple]:
    for *key, items, text in suspects:
        document_tokens = tokenize(text)
        for item in items:
            item_tokens = tokenize(item["item_text"])
            tiles = greedy_string_tiling(item_tokens, document_tokens, min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= min_coverage:
                yield *key, item["item_id"], coverage, sorted(map(tuple, tiles))
