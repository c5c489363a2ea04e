"""Deduplicate repeated runs of lines, keeping the first occurrence, using only built-in expressions.

In the suffix array, all occurrences of the same `n` lines form an LCP interval: consecutive entries
whose common prefix is at least `n` lines long. The first occurrence is kept and the rest are
duplicates. A long repeat is covered by overlapping runs of minimal qualifying length, so only their
intervals are processed, about one per line. The duplicates are then merged into maximal runs.
Short boilerplate is covered the same way, by minimal runs that contain a non-blank line, and
qualifies if the interval has enough occurrences or spans enough documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lead,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from seasonbook.llm.documents import DOCUMENT_KEY, document_key, document_join_condition
from seasonbook.llm.suffix_array import (
    LINE_KEY,
    build_suffix_array,
    find_repeated_suffixes,
)
from seasonbook.operators.lookups import salted_join, with_group_aggregates
from seasonbook.operators.running import with_running_aggregates
from seasonbook.workspace import Materializer, materialize, scratch_tables

_MAX_BROADCAST_RUNS = 500_000
_INTERVAL_KEY = ["length", "opener"]


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_documents: int = 20,
    min_occurrences: int = 100,
) -> DataFrame:
    """Remove from `text` every line that belongs to a run with an earlier occurrence.

    Lines are split on `\\n` and compared exactly, by 128-bit hash. A run qualifies if it has at
    least `min_lines` lines and either has `min_chars` characters, or is non-blank and occurs in
    `min_documents` documents or `min_occurrences` times (possibly all in one document). Blank lines
    and rare short phrases are therefore removed only as part of a longer run. Occurrences are
    ordered by `doc_id` (nulls last), then by line. Texts sharing an id are ordered by `xxhash64`.

    Every input row is returned with all its columns, plus `removed_lines` and `removed_runs`
    (0-based, end-exclusive line ranges). Null text stays null, and text with all lines removed
    becomes empty. Duplicate rows count as one document and are not deduplicated against each other.
    Text is never truncated, and empty input produces empty output.
    """
    if min(min_chars, min_lines, min_documents, min_occurrences) < 1:
        raise ValueError(
            "min_chars, min_lines, min_documents and min_places must be positive"
        )
    # Computing the key inside a generator hashes each text once instead of once per line.
    keyed = documents.select(inline(array(struct(*document_key(documents), "text"))))
    lines = keyed.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
    ).select(
        *LINE_KEY,
        unhex(md5("content")).alias("line_id"),
        F.length("content").alias("chars"),
        col("content").rlike(r"(?U)\S").cast("int").alias("filled"),
    )
    with scratch_tables(documents.sparkSession, "line-dedup") as store:
        suffixes = store(
            _with_candidate_runs(find_repeated_suffixes(lines), min_chars, min_lines),
            "suffixes",
        )
        suffix_array = build_suffix_array(suffixes, store, carried=["long", "short"])
        members = store(_interval_members(suffix_array), "members")
        long_runs = suffixes.select(*LINE_KEY, explode("long").alias("length"))
        short_runs = _find_frequent_short_runs(
            suffixes, members, min_documents, min_occurrences, store
        )
        duplicates = long_runs.unionByName(short_runs).join(
            _find_first_occurrences(members), [*LINE_KEY, "length"], "left_anti"
        )
        removed_runs = materialize(_merge_overlapping_runs(duplicates), "removed-runs")
    return _remove_runs(documents, removed_runs)


def _with_candidate_runs(
    suffixes: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Add candidate run lengths per starting line: `long` runs meet `min_chars`, `short` do not."""
    suffixes = _with_minimal_run_lengths(
        suffixes, "long", "chars", min_chars, min_lines
    )
    suffixes = _with_minimal_run_lengths(suffixes, "short", "filled", 1, min_lines)
    min_long_length = coalesce(array_min("long"), col("remaining") + 1)
    return suffixes.withColumn(
        "short", F.filter("short", lambda length: length < min_long_length)
    )


def _with_minimal_run_lengths(
    suffixes: DataFrame, output_col: str, size_col: str, min_size: int, min_lines: int
) -> DataFrame:
    """Add the lengths of runs from each line that qualify, but not without their first or last line."""
    line_window = Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("line")
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size_window = line_window.orderBy("start").rangeBetween(
        Window.unboundedPreceding, min_size - 1
    )
    can_reach_min_size = F.sum(size_col).over(full_window) - col("start") >= min_size
    min_length = greatest(count("*").over(size_window) - col("offset"), lit(min_lines))
    next_min_length = coalesce(lead("fewest").over(line_window), "remaining")
    lengths = when(expr("fewest <= most"), sequence("fewest", "most")).otherwise(
        array()
    )
    return (
        suffixes.withColumn("start", F.sum(size_col).over(line_window) - col(size_col))
        .withColumn("fewest", when(can_reach_min_size, min_length).cast("int"))
        .withColumn("most", least(greatest("fewest", next_min_length), "remaining"))
        .withColumn(output_col, lengths)
        .drop(size_col, "start", "fewest", "most")
    )


def _interval_members(suffix_array: DataFrame) -> DataFrame:
    """Return one row per entry and run length, with the start of its LCP interval as `opener`."""
    length = explode(concat("short", "long")).alias("length")
    members = suffix_array.select(*LINE_KEY, "position", "lcp", "short", length)
    members = members.withColumn("is_short", array_contains("short", col("length")))
    members = members.withColumn("opens", when(expr("lcp < length"), col("position")))
    return (
        with_running_aggregates(
            members.drop("short"),
            ["length"],
            ["position"],
            F.max,
            {"last_opened": "opens"},
        )
        .withColumn("opener", coalesce("opens.suffix", "last_opened.suffix"))
        .select(*LINE_KEY, *_INTERVAL_KEY, "position.suffix", "is_short")
    )


def _find_first_occurrences(members: DataFrame) -> DataFrame:
    """Return the first occurrence in each LCP interval."""
    earliest = members.groupBy(*_INTERVAL_KEY).agg(
        F.min(struct(*LINE_KEY)).alias("first")
    )
    return earliest.select("first.*", "length")


def _find_frequent_short_runs(
    suffixes: DataFrame,
    members: DataFrame,
    min_documents: int,
    min_occurrences: int,
    store: Materializer,
) -> DataFrame:
    """Return all occurrences of short runs that meet the document or occurrence threshold."""
    runs = suffixes.select(*LINE_KEY, "suffix", explode("short").alias("length"))
    intervals = members.filter("is_short").select("suffix", *_INTERVAL_KEY)
    runs = store(
        salted_join(runs, intervals, ["suffix", "length"], LINE_KEY).drop("suffix"),
        "short",
    )
    # A document can appear under several entries of an interval, so per-entry counts are not additive.
    count_aggs = [
        count_distinct(*DOCUMENT_KEY).alias("documents"),
        count("*").alias("places"),
    ]
    is_frequent = (col("documents") >= min_documents) | (
        col("places") >= min_occurrences
    )
    frequent_runs = with_group_aggregates(
        runs, _INTERVAL_KEY, count_aggs, LINE_KEY, lambda df: df.filter(is_frequent)
    )
    return frequent_runs.select(*LINE_KEY, "length")


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    line_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line", "end")
    prev_max_end = F.max("end").over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("end", col("line") + col("length"))
        .withColumn("after_gap", col("line") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(line_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("line").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_runs(documents: DataFrame, removed_runs: DataFrame) -> DataFrame:
    edits = removed_runs.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("runs"),
        F.sum(col("end") - col("start")).alias("lines"),
    )
    if removed_runs.count() <= _MAX_BROADCAST_RUNS:
        edits = broadcast(edits)
    text, runs = documents["text"], edits["runs"]
    output_cols = {
        "text": when(runs.isNull(), text).otherwise(_text_outside_runs(text, runs)),
        "removed_lines": zeroifnull(edits["lines"]),
        "removed_runs": coalesce(runs, array()),
    }
    joined = documents.join(edits, document_join_condition(documents, edits), "left")
    return joined.withColumns(output_cols).drop(
        *(edits[name] for name in edits.columns)
    )


def _text_outside_runs(text: Column, runs: Column) -> Column:
    def select_retained_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Passing the split text as a lambda argument evaluates the split once instead of once per gap.
    return array_join(
        transform(array(split(text, "\n")), select_retained_lines)[0], "\n"
    )
