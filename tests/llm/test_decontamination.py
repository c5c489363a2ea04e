import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonbook.llm import queries
from seasonbook.llm.decontamination import (
    find_leaks,
    flag_contamination,
    find_short_items,
    batch_tiling_candidates,
)
from seasonbook.llm.tables import SCHEMAS
from seasonbook.llm.tiling import greedy_string_tiling, tokenize, window_hashes
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.llm.tasks import count_rows_per_partition, with_fixed_partitions

FRAGMENTS = ["a", "b", "c", "a b a b", "a b c " * 8]
TOKENS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(" ".join)


def naive_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        matches = [
            (
                p,
                t,
                sum(itertools.takewhile(bool, map(str.__eq__, pattern[p:], text[t:]))),
            )
            for p, t in itertools.product(range(len(pattern)), range(len(text)))
        ]
        p, t, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = ["marked"] * length, [
            "taken"
        ] * length


@given(TOKENS, TOKENS, st.integers(1, 5))
@settings(max_examples=150, deadline=None, derandomize=True)
def test_tiling_matches_naive_algorithm(pattern, text, min_match):
    tiles = greedy_string_tiling(tokenize(pattern), tokenize(text), min_match)
    assert tiles == naive_tiles(pattern.split(), text.split(), min_match)


def test_window_hash_is_position_independent():
    hashes = window_hashes(tokenize("A, b; c! x a b c 你好吗"), 3)
    assert len(hashes) == 8 and len(np.unique(hashes)) == 7 and hashes[0] == hashes[4]


@pytest.mark.side_by_side
def test_flags_reordered_and_reformatted_items_but_not_fragments(spark):
    words = random_text("item", 40).split()
    a, b, c, d = (" ".join(words[start : start + 10]) for start in range(0, 40, 10))
    item = " ".join(words)
    coverage_by_text = {
        f"{random_text(0, 50)} {item} {random_text(1, 50)}": 1.0,
        random_text("clean", 200): 0.0,
        f"{d} xx {b} xx {a}\n{c}": 1.0,
        ",\n".join(words).upper(): 1.0,
        f"{c} {random_text('long', 100_000)} {a}": 0.5,
        " ".join(words[:19]): 0.0,
        f"{a} xx " * 50: 0.0,
        " ".join(reversed(words)): 0.0,
        "go on " * 4: 0.0,
    }
    rows = [*with_edge_case_rows(coverage_by_text), (None, item)]
    items = [(8, item), (3, item), (4, None), (5, ""), (6, "x"), (None, "go on " * 10)]
    flags_df = flag_contamination(
        documents(spark, rows), table(spark, items, SCHEMAS["benchmark"])
    )

    result = flags_df.collect()
    expected = [
        (doc_id, (coverage_by_text | {item: 1.0}).get(text, 0.0))
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.coverage) for row in result) == Counter(expected)
    assert {(row.contaminated, row.n_items, row.item_id) for row in result} == {
        (True, 1, 3),
        (False, 0, None),
    }
    (reordered,) = (row for row in result if row.doc_id == 2)
    assert reordered.tiles == [(0, 22, 10), (10, 11, 10), (20, 32, 10), (30, 0, 10)]


@pytest.mark.side_by_side
def test_text_shared_by_many_items_counts_towards_coverage(spark):
    short_prompt = random_text("short prompt", 12)
    long_prompt = random_text("long prompt", 24)
    items = [
        (n, f"{short_prompt if n < 20 else long_prompt} {random_text(n, 20)}")
        for n in range(40)
    ]
    texts = [short_prompt, f"{random_text(3, 4)} xx {short_prompt}", long_prompt]
    benchmark_df = table(spark, items, SCHEMAS["benchmark"])
    flags_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    assert sorted(flags_df.select("doc_id", "n_items", "item_id").collect()) == [
        (0, 0, None),
        (1, 1, 3),
        (2, 20, 20),
    ]


@pytest.mark.side_by_side
def test_empty_benchmark_flags_nothing(spark):
    benchmark_df = table(spark, [], SCHEMAS["benchmark"])
    flags_df = flag_contamination(
        documents(spark, [(1, random_text(1, 30))]), benchmark_df
    )
    assert [row.contaminated for row in flags_df.collect()] == [False]


def test_rejects_zero_min_coverage(spark):
    with pytest.raises(ValueError):
        flag_contamination(documents(spark, []), documents(spark, []), min_coverage=0)


@pytest.mark.side_by_side
def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"\w+", row["text"].lower()), ""])

    items = list(map(normalize_text, read_sample_rows(data_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_sample_rows(data_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_leaks(spark, data_dir).filter("contaminated")
    assert {row.doc_id for row in flagged_df.collect()} == expected_ids != set()


@pytest.mark.side_by_side
def test_reports_items_too_short_to_match(spark):
    items = [(1, "one two three"), (2, "one two three four"), (3, None)]
    short_items = find_short_items(table(spark, items, SCHEMAS["benchmark"])).collect()
    assert [(row.item_id, row.n_tokens) for row in short_items] == [(1, 3), (3, 0)]


@pytest.mark.parametrize(("min_coverage", "min_match"), [(0.5, 4), (0.7, 2)])
@pytest.mark.side_by_side
def test_seed_join_matches_all_pairs_tiling(spark, min_coverage, min_match):
    rng = random.Random(min_match)
    phrases = [random_text(n, 2 + n % 5) for n in range(9)]
    items = dict(
        enumerate(sorted({" ".join(rng.choices(phrases, k=3)) for _ in range(30)}))
    )
    texts = dict(enumerate(" ".join(rng.choices(phrases, k=n % 6)) for n in range(40)))
    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(
        texts.items(), items.items()
    ):
        tiles = naive_tiles(item.split(), text.split(), min_match)
        if sum(length for *_, length in tiles) / len(item.split()) >= min_coverage:
            expected[doc_id, item_id] = sorted(tiles)

    benchmark_df = table(spark, items.items(), SCHEMAS["benchmark"])
    leaks_df = find_leaks(
        documents(spark, texts.items()), benchmark_df, min_coverage, min_match, 3
    )
    actual = sorted(
        ((row.doc_key, row.item_id), row.tiles) for row in leaks_df.collect()
    )
    assert actual == sorted(expected.items())
    assert 50 < len(expected) < len(texts) * len(items) / 2


@pytest.mark.side_by_side
def test_skewed_document_candidates_are_batched_across_partitions(spark):
    session = with_fixed_partitions(spark, 8)
    items_df = session.range(1_000).selectExpr(
        "id AS item", "id AS item_id", "'prompt' AS item_text"
    )
    candidates_df = session.range(1_000).selectExpr(
        "id % 1 doc_key", "id % 1 text_key", "id AS item"
    )
    texts_df = session.range(1).selectExpr(
        "id AS doc_key", "id AS text_key", "'prompt' AS text"
    )
    batches_df = batch_tiling_candidates(
        candidates_df, items_df, texts_df, items_per_lot=16
    )
    batch_item_ids = [
        [item.item_id for item in batch["items"]] for batch in batches_df.collect()
    ]
    assert sorted(itertools.chain(*batch_item_ids)) == list(range(1_000))
    assert max(map(len, batch_item_ids)) == 16
    assert max(count_rows_per_partition(batches_df)) < len(batch_item_ids) / 3


@pytest.mark.side_by_side
def test_empty_corpus_returns_no_flags(spark):
    benchmark_df = table(spark, [(1, random_text(1, 30))], SCHEMAS["benchmark"])
    assert flag_contamination(documents(spark, []), benchmark_df).collect() == []
