"""Counts that describe a text, as built-in expressions that need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


def text_statistics(documents: DataFrame, carried: Column) -> DataFrame:
    """The fields of the struct `carried` and the `COUNTS` of each text; a null text has none.

    `word_chars` counts the code points in words, `n_lines` the lines that have a word, and
    `n_dup_lines` those of them that equal an earlier line. `n_repeat_words` counts the words that
    lie in a window of three which the text has at least twice.
    """
    text = coalesce("text", lit(""))
    parts = documents.select(
        carried.alias("carried"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    # A generator keeps the optimizer from moving the sort into the lambda that reads it.
    windows = parts.withColumn(
        "windows", explode(array(_sorted_trigrams(col("words"))))
    )
    return windows.withColumns(
        {
            "n_words": F.size("words"),
            "word_chars": length(concat_ws("", "words")),
            "n_lines": F.size("lines"),
            "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
            "n_repeat_words": _count_repeated_words(col("windows")),
        }
    ).select("carried.*", *(col(name).cast("long") for name in COUNT_COLUMNS))


def _sorted_trigrams(words: Column) -> Column:
    """Each word with the next two and its position. The last two hold nulls and equal no other."""
    size = F.size(words)
    return sort_array(
        arrays_zip(
            words.alias("first"),
            F.slice(words, lit(2), size).alias("second"),
            F.slice(words, lit(3), size).alias("third"),
            sequence(lit(1), greatest(size, lit(1))).alias("start"),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        this = windows[index]
        previous = windows[index - 1]
        return (
            (this["third"] == previous["third"])
            & (this["second"] == previous["second"])
            & (this["first"] == previous["first"])
        )

    def positions(index: Column) -> Column:
        starts = (windows[index]["start"], windows[index - 1]["start"])
        return array(*(start + offset for start in starts for offset in range(3)))

    repeats = F.filter(sequence(lit(1), F.size(windows) - 1), equals_previous)
    covered = array_distinct(flatten(transform(repeats, positions)))
    return when(F.size(windows) > 1, F.size(covered)).otherwise(0)
