"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule measures a share between 0 and 1 and rejects a document above its cutoff. Cutoffs are
chosen per stratum as in "Learn then Test" (Angelopoulos et al., 2021): every step of a fixed grid
is a hypothesis that it rejects too many good documents, and an exact binomial test on labelled
documents has to refute that. A rule's steps are nested, so they form a fixed sequence and share
one test level; Bonferroni's correction covers the rules and strata. Any choice among the certified
cutoffs then keeps the guarantee. Only built-in expressions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seasonbook.llm.text_statistics import COUNT_COLUMNS, text_statistics
from seasonbook.operators.lookups import broadcast_stored_if_small
from seasonbook.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's part and whole. Mean word length is taken as a share of 25 characters.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "25 * n_words"),
}


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.1,
    failure_probability: float = 0.05,
) -> DataFrame:
    """Each row's `doc_id`, text counts, `base_failed`, `kept` and the `failed_rules`.

    A text under 50 words, so also a null or empty one, or with over half of its words in repeats
    fails outright. The rest are held to the cutoffs of `certify_cutoffs`. A null stratum is one
    like any other, and repeated rows are judged alike. A text of any length is measured whole.
    """
    statistics = materialize(measure_documents(documents, stratum), "text-statistics")
    cutoffs = certify_cutoffs(
        statistics, labels, max_false_rejection, failure_probability
    )
    return apply_cutoffs(statistics, cutoffs)


def measure_documents(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """`doc_id`, `stratum`, the text counts and `base_failed` of every row."""
    counts = text_statistics(documents, struct("doc_id", col(stratum).alias("stratum")))
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def certify_cutoffs(
    statistics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.1,
    failure_probability: float = 0.05,
) -> DataFrame:
    """The `cutoff` in percent per `stratum` and `rule`, with the evidence for it.

    Except with `failure_probability`, the rules together reject at most `max_false_rejection` of
    the good documents that pass the base rules, in every stratum at once. That presumes labels
    that are an independent sample. Null labels are ignored, and a document counts once, as good
    if any label says so.

    Of the certified cutoffs, those that catch the most bad documents net of good ones are best,
    and the middle one of them is taken. A rule gets no row, and rejects nothing, where labels are
    too few to certify a cutoff or none does more good than harm.
    """
    verdicts = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("is_good"))
    )
    holdout = statistics.filter(~col("base_failed")).join(verdicts, "doc_id").distinct()
    histograms = materialize(
        holdout.select("stratum", "is_good", inline(_rule_percentages()))
        .groupBy("stratum", "rule", "percent")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
        .groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"),
            collect_list(struct("percent", "good", "bad")).alias("bins"),
        ),
        "rule-histograms",
    )
    test_level = failure_probability / max(histograms.count(), 1)

    def rejected(kind: str) -> Column:
        above = F.filter("bins", lambda cell: cell["percent"] > col("cutoff"))
        return aggregate(
            above, lit(0).cast("long"), lambda total, cell: total + cell[kind]
        )

    risk = max_false_rejection / len(RULES)
    evidence = struct("cutoff", "n_good", "good_rejected", "bad_rejected", "p_value")
    return (
        histograms.withColumn("cutoff", explode(sequence(lit(0), lit(99))))
        .withColumns(
            {"good_rejected": rejected("good"), "bad_rejected": rejected("bad")}
        )
        .withColumn("gain", col("bad_rejected") - col("good_rejected"))
        .filter((col("gain") > 0) & (col("good_rejected") <= risk * col("n_good")))
        .withColumn("p_value", binomial_cdf(col("good_rejected"), col("n_good"), risk))
        .filter(col("p_value") <= test_level)
        .groupBy("stratum", "rule", "gain")
        .agg(sort_array(collect_list(evidence)).alias("tied"))
        .groupBy("stratum", "rule")
        .agg(max_by(expr("tied[int(size(tied) / 2)]"), "gain").alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Hold measured documents to the cutoffs of their stratum. A value at the cutoff passes."""
    stratum_key = xxhash64("stratum").alias("stratum_key")
    limits = cutoffs.groupBy(stratum_key).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("limits")
    )
    failed = F.filter(
        _rule_percentages(), lambda it: it["percent"] > col("limits")[it["rule"]]
    )
    return (
        statistics.select("*", stratum_key)
        .join(
            broadcast_stored_if_small(materialize(limits, "rule-cutoffs")),
            "stratum_key",
            "left",
        )
        .withColumn("failed_rules", failed["rule"])
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select(
            "doc_id",
            *COUNT_COLUMNS[:5],
            "base_failed",
            "kept",
            "failed_rules",
            *COUNT_COLUMNS[5:]
        )
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """The exact chance of at most `successes`, summed term by term from their logarithms."""
    log_odds = math.log(probability / (1 - probability))

    def state(log_term: Column, total: Column) -> Column:
        return struct(
            log_term.alias("log_term"), (total + exp(log_term)).alias("total")
        )

    def add_term(so_far: Column, k: Column) -> Column:
        step = when(k > 0, log((trials - k + 1) / k) + log_odds).otherwise(0.0)
        return state(so_far["log_term"] + step, so_far["total"])

    start = struct(
        (trials * math.log1p(-probability)).alias("log_term"), lit(0.0).alias("total")
    )
    return aggregate(sequence(lit(0), successes), start, add_term)["total"]


def _rule_percentages() -> Column:
    """Every rule's share of a row, rounded up to a whole percent."""

    def percent(part: str, whole: str) -> Column:
        share = zeroifnull(try_divide(100 * expr(part), expr(whole)))
        return least(ceil(share), lit(100)).alias("percent")

    return array(
        *(struct(lit(rule).alias("rule"), percent(*RULES[rule])) for rule in RULES)
    )
