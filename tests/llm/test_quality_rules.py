import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from seasonbook.llm import quality_rules, queries
from seasonbook.llm.tables import SCHEMAS
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_rows,
    table,
    with_edge_case_rows,
)
from tests.plan_checks import get_physical_plan


def reference_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


@pytest.mark.side_by_side
def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices("ab  \n\n\v🏀|", k=size)) for size in range(0, 600, 5)
    ]
    rows = with_edge_case_rows(
        [
            random_text(0, 50),
            random_text(0, 49),
            "a a",
            "a a a",
            "a " * 60_000,
            *fuzz_texts,
        ]
    )
    labels = table(spark, [], SCHEMAS["labels"])
    result = quality_rules.apply_quality_rules(documents(spark, rows), labels).collect()
    assert Counter(tuple(row[:7]) for row in result) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in result)


@pytest.mark.side_by_side
def test_cutoffs_are_certified_per_stratum(spark):
    styles = {
        "plain": str,
        "symbols": lambda text: text.replace(" ", "## "),
        "loud": str.upper,
    }
    # Symbols are normal in code. The rare stratum has too few labels to certify any cutoff.
    groups = [
        (None, "plain", 400, True),
        (None, "symbols", 20, False),
        (None, "loud", 20, False),
        ("code", "symbols", 400, True),
        ("code", "loud", 20, False),
        ("rare", "plain", 30, True),
        ("rare", "loud", 20, False),
    ]
    cases = [
        (lang, style, is_good)
        for lang, style, count, is_good in groups
        for _ in range(count)
    ]
    rows = [
        (n, styles[style](random_text(n, 60)), lang)
        for n, (lang, style, _) in enumerate(cases)
    ]
    labels = [
        (n, int(is_good) if n % 10 else None) for n, (*_, is_good) in enumerate(cases)
    ]
    result_df = quality_rules.apply_quality_rules(
        documents(spark, rows),
        table(spark, labels + labels[-50:] * 20, SCHEMAS["labels"]),
    )
    result = result_df.collect()
    assert {
        (*cases[row.doc_id][:2], row.kept, *row.failed_rules[:1]) for row in result
    } == {
        (None, "plain", True),
        (None, "symbols", False, "symbols"),
        (None, "loud", False, "capitals"),
        ("code", "symbols", True),
        ("code", "loud", False, "capitals"),
        ("rare", "plain", True),
        ("rare", "loud", True),
    }


@pytest.mark.side_by_side
def test_false_rejection_bound_takes_priority_over_recall(spark):
    # Good documents are uniform over 1-100% symbols; ten times as many bad ones are above 80%.
    is_good = col("id") < 20_000
    percent = when(is_good, col("id") % 100 + 1).otherwise(col("id") % 20 + 81)
    metrics_df = spark.range(220_000).withColumns(
        dict.fromkeys(["n_dup_lines", "n_repeat_words", "n_capitals"], lit(0))
        | dict.fromkeys(["n_words", "n_lines", "word_chars", "stratum"], lit(100))
        | {"doc_id": col("id"), "n_symbols": percent, "base_failed": lit(False)}
    )
    labels = metrics_df.select("doc_id", is_good.cast("int").alias("quality"))
    cutoffs = quality_rules.certify_cutoffs(
        metrics_df, labels, max_false_rejection=0.25
    )
    (cutoff,) = cutoffs.collect()
    # Each of the five rules has a 5% false rejection budget, which an observed 5% cannot certify.
    assert (cutoff.rule, cutoff.cutoff, cutoff.good_rejected) == ("symbols", 96, 800)


def test_binomial_cdf_is_exact(spark):
    cases = [(0, 1), (0, 300), (3, 300), (19, 1000), (40, 40)]
    cdf_df = spark.createDataFrame(cases, "k BIGINT, n BIGINT").select(
        quality_rules.binomial_cdf(col("k"), col("n"), 0.02)
    )
    assert [prob for (prob,) in cdf_df.collect()] == pytest.approx(
        [
            sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
            for k, n in cases
        ]
    )


def test_measure_documents_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        quality_rules.measure_documents(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("sort_array") == 1


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    labels = table(spark, [(1, 1, 0)], SCHEMAS["labels"])
    assert (
        quality_rules.apply_quality_rules(documents(spark, []), labels).collect() == []
    )


@pytest.mark.side_by_side
def test_query_matches_reference_on_sample_data(spark, data_dir):
    result = queries.rule_verdicts(spark, data_dir).collect()
    expected = [
        reference_metrics(doc["doc_id"], doc["text"])
        for doc in read_sample_rows(data_dir, "documents")
    ]
    assert sorted(tuple(row[:7]) for row in result) == sorted(expected)


def reference_percentages(text):
    _, words, chars, symbols, repeated_lines, repeated_words, _ = reference_metrics(
        None, text
    )
    ratios = {
        "symbols": (symbols, chars),
        "capitals": (sum(map(str.isupper, text)), chars),
        "repeated_words": (repeated_words, words),
        "repeated_lines": (repeated_lines, len(text.split("\n"))),
        "word_length": (chars, 25 * words),
    }
    return {
        rule: math.ceil(100 * count / total) for rule, (count, total) in ratios.items()
    }


def reference_cutoff(good_values, bad_values, risk, level):
    """Test cutoffs from loosest to strictest until one fails; return the median of the best."""
    gains, n = {}, len(good_values)
    for cutoff in reversed(range(100)):
        good_rejected, bad_rejected = (
            sum(value > cutoff for value in values)
            for values in (good_values, bad_values)
        )
        if (
            sum(
                math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
                for k in range(good_rejected + 1)
            )
            > level
        ):
            break
        gains[cutoff] = bad_rejected - good_rejected
    best = sorted(
        cutoff for cutoff, gain in gains.items() if gain == max(gains.values()) > 0
    )
    return best[len(best) // 2] if best else 100


@pytest.mark.side_by_side
def test_failed_rules_match_reference_cutoff_search(spark):
    rng = random.Random(1)

    def make_noisy_text(seed, noise):
        symbol_rate, uppercase_rate = (rng.random() ** 2 * noise for _ in range(2))
        words = (
            word + "##" * (rng.random() < symbol_rate)
            for word in random_text(seed, 60).split()
        )
        return " ".join(
            word.upper() if rng.random() < uppercase_rate else word for word in words
        )

    cases = [
        (rng.choices("abc", [8, 5, 1])[0], rng.random() < 0.7) for _ in range(1_200)
    ]
    rows = [
        (n, make_noisy_text(n, 0.5 if is_good else 1), lang)
        for n, (lang, is_good) in enumerate(cases)
    ]
    labels = {n: int(is_good) for n, (_, is_good) in enumerate(cases) if n % 6}
    percentages = [reference_percentages(text) for _, text, _ in rows]

    def find_cutoff(lang, rule):
        values_by_label = (
            [percentages[n][rule] for n in labels if cases[n] == (lang, is_good)]
            for is_good in (1, 0)
        )
        return reference_cutoff(*values_by_label, risk=0.3 / 5, level=0.05 / (3 * 5))

    cutoffs = {
        (lang, rule): find_cutoff(lang, rule)
        for lang in "abc"
        for rule in percentages[0]
    }
    expected = {
        n: [
            rule
            for rule, percent in percentages[n].items()
            if percent > cutoffs[lang, rule]
        ]
        for n, _, lang in rows
    }
    result = quality_rules.apply_quality_rules(
        documents(spark, rows),
        table(spark, labels.items(), SCHEMAS["labels"]),
        "lang",
        0.3,
    ).collect()
    assert {row.doc_id: row.failed_rules for row in result} == expected
    assert all(row.kept == (not expected[row.doc_id]) for row in result)
    assert {cases[n][0] for n, failed in expected.items() if failed} == {"a", "b"}
