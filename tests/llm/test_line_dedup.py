import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from seasonbook.llm import queries
from seasonbook.llm.line_dedup import remove_repeated_lines
from seasonbook.llm.suffix_array import (
    build_suffix_array,
    resolve_pointers,
    find_repeated_suffixes,
)
from seasonbook.workspace import scratch_tables
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_rows,
    text_key,
    with_edge_case_rows,
)
from tests.llm.tasks import count_rows_per_partition, with_fixed_partitions


def get_line_spans(text):
    lines = [] if text is None else text.split("\n")
    return [
        tuple(lines[start:end])
        for start, end in itertools.combinations(range(len(lines) + 1), 2)
    ]


def brute_force_dedup(
    rows, min_chars, min_lines, min_documents=20, min_occurrences=100
):
    doc_freq = Counter(
        span for row in set(rows) for span in set(get_line_spans(row[1]))
    )
    span_freq = Counter(
        span
        for row in set(rows)
        for span in get_line_spans(row[1])
        if "".join(span).strip()
    )
    frequent = {
        span
        for span in span_freq
        if doc_freq[span] >= min_documents or span_freq[span] >= min_occurrences
    }
    seen, results = set(), {}
    for row in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed = [] if row[1] is None else row[1].split("\n"), set()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            span = tuple(lines[start:end])
            meets_threshold = sum(map(len, span)) >= min_chars or span in frequent
            if span in seen and len(span) >= min_lines and meets_threshold:
                removed.update(range(start, end))
            seen.add(span)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[row] = (row[0], row[1] and deduped_text, len(removed))
    return Counter(results[row] for row in rows)


def collect_results(deduped_df):
    return Counter(
        map(tuple, deduped_df.select("doc_id", "text", "removed_lines").collect())
    )


@pytest.mark.parametrize(
    "limits",
    [(9, 1), (2, 10), (9, 1, 1_000, 10_000), (30, 2, 5), (30, 2, 1_000, 45)],
    ids=str,
)
@pytest.mark.side_by_side
def test_overlapping_duplicates_match_brute_force(spark, limits):
    rng = random.Random(limits[0])

    def random_line():
        return rng.choice(
            [*["", "a", "bb", "ccc"] * 3, "a long line", f"{rng.random()}"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(14))) for _ in range(150)
    ]
    periodic_texts = [
        "a\nbb\n" * 9,
        "\n" * 14 + "a long line",
        "\n" * 11 + "a long line",
    ]
    rows = [
        *with_edge_case_rows([*texts, *texts[5:40], *periodic_texts]),
        (None, texts[50]),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows), *limits)
    assert collect_results(deduped_df) == brute_force_dedup(rows, *limits)
    assert deduped_df.first()["runs"] == "clash"


@pytest.mark.side_by_side
def test_deduplicates_short_line_shared_by_many_documents(spark):
    # These page lines are synthetic test data.
    footer = "Subscribe to our weekly digest"
    shared_lines = (
        [footer] * 300 + ["Share"] * 20 + ["Thanks."] * 19 + ["", " \t\xa0"] * 30
    )
    texts = [f"top {n}\n{line}\nend {n}" for n, line in enumerate(shared_lines)]
    # Repeats within a document and duplicate rows don't count towards the 20-document threshold.
    texts[320] += "".join(f"\nThanks.\nown line {n}" for n in range(30)) + "\nThanks.\n"
    rows = [*enumerate(texts), (321, texts[321])]
    deduped_ids = {*range(1, 300), *range(301, 320)}
    assert collect_results(remove_repeated_lines(documents(spark, rows))) == Counter(
        (n, f"top {n}\nend {n}", 1) if n in deduped_ids else (n, text, 0)
        for n, text in rows
    )


@pytest.mark.side_by_side
def test_keeps_only_first_occurrence_of_passage_in_long_document(spark):
    passage = [
        "Title",
        "",
        "a line that is long enough to count as a repeat by itself",
        "end",
    ]
    lines = [line for n in range(5_000) for line in (f"own line {n}", *passage)]
    (row,) = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.text.split("\n") == lines[:5] + lines[5::5]
    assert row.removed_runs == [(5 * n + 1, 5 * n + 5) for n in range(1, 5_000)]


@pytest.mark.parametrize("max_pointers", [1_000, 0], ids=["plain", "salted"])
@pytest.mark.side_by_side
def test_suffix_array_is_sorted_with_correct_lcp(spark, max_pointers):
    texts = ["bananabandana", "bandana", "aaaaaaaaaaa", "banana", "an", "band"]
    rows = [
        (doc_key, 0, *indexed_char)
        for doc_key, text in enumerate(texts)
        for indexed_char in enumerate(text)
    ]
    lines_df = spark.createDataFrame(
        rows, "doc_key LONG, text_key LONG, line INT, line_id STRING"
    )
    with scratch_tables(spark, "test") as materialize:
        suffixes_df = materialize(
            find_repeated_suffixes(lines_df.coalesce(1), head_lines=2), "suffixes"
        )
        entries = build_suffix_array(
            suffixes_df, materialize, head_lines=2, max_pointers=max_pointers
        )
        entries = entries.orderBy("position").collect()

    distinct_suffixes = {text[start:] for text in texts for start in range(len(text))}
    assert [(texts[entry.doc_key][entry.line :], entry.lcp) for entry in entries] == [
        (suffix, len(os.path.commonprefix([previous, suffix])))
        for previous, suffix in itertools.pairwise(["", *sorted(distinct_suffixes)])
    ]


@pytest.mark.side_by_side
def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    deduped_df = queries.texts_without_repeated_lines(spark, data_dir)
    assert collect_results(deduped_df) == brute_force_dedup(rows, 50, 1)


@pytest.mark.side_by_side
def test_deduplicates_short_line_frequent_within_one_document(spark):
    repeats = ["Click here to read the next story"] * 100 + ["Back to the top"] * 99
    lines = [
        line for n, repeat in enumerate(repeats) for line in (f"own line {n}", repeat)
    ]
    (row,) = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.text.split("\n") == lines[:2] + lines[2:200:2] + lines[200:]


@pytest.mark.side_by_side
def test_breaks_doc_id_ties_by_lowest_text_hash(spark):
    first, second = sorted(
        (f"{prefix}\n{random_text('line', 20)}" for prefix in "ab"), key=text_key
    )
    deduped_df = remove_repeated_lines(documents(spark, [(1, second), (1, first)]))
    assert collect_results(deduped_df) == Counter([(1, first, 0), (1, second[0], 1)])


@pytest.mark.side_by_side
def test_documents_with_shared_footer_match_brute_force(spark):
    footer = [f"footer {line}" for line in range(11)]
    bodies = [[f"body {n} {line}" for line in range(9)] for n in range(30)]
    texts = [
        "\n".join([*body, *footer, last_line])
        for body in bodies
        for last_line in ("left", "right")
    ]
    rows = list(enumerate(texts))
    deduped_df = remove_repeated_lines(documents(spark, rows), min_lines=19)
    assert collect_results(deduped_df) == brute_force_dedup(rows, 50, 19)


@pytest.mark.side_by_side
def test_resolve_pointers_spreads_hot_key_across_partitions(spark):
    session = with_fixed_partitions(spark, 16)
    pointers_df = session.range(8_000).withColumn(
        "further", when(col("id") % 4 > 0, "footer")
    )
    entries_df = session.createDataFrame(
        [("footer", 7), ("unused", 8)], "suffix STRING, name INT"
    )
    resolved_df = resolve_pointers(pointers_df, ["further"], entries_df, "id")
    assert dict(resolved_df.groupBy("further_name").count().collect()) == {
        7: 6_000,
        None: 2_000,
    }
    assert max(count_rows_per_partition(resolved_df)) < 2_500


@pytest.mark.side_by_side
def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
