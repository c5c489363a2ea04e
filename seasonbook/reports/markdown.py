"""Building blocks for Markdown documents."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    when,
)

EMPTY_TABLE_ROW = "| *none* |"


@dataclass(frozen=True)
class Section:
    """A document section that renders one `line` per row, sorted by `position`."""

    rows: DataFrame
    position: Column
    line: Column


def format_table_row(*cells: Column | str) -> Column:
    """Format columns or column names as a Markdown table row. Null cells render as a dash."""
    values = (col(cell) if isinstance(cell, str) else cell for cell in cells)
    cell_texts = (coalesce(value.cast("string"), lit("–")) for value in values)
    return concat(lit("| "), concat_ws(" | ", *cell_texts), lit(" |"))


def format_table_header(*titles: str) -> str:
    return f"| {' | '.join(titles)} |\n|{' :--- |' * len(titles)}"


def aggregate_sections(
    sections: Mapping[str, Section], keys: Sequence[str]
) -> DataFrame:
    """Return one row per document with a text column per section, using a single shuffle.

    Sections must be pre-aggregated: their row counts may depend on the calendar or the sport
    lookup table, but not on the number of activities.
    """
    section_dfs = (
        section.rows.select(
            *keys,
            lit(name).alias("section"),
            section.position.cast("long").alias("position"),
            section.line.alias("line"),
        )
        for name, section in sections.items()
    )

    def collect_section_text(name: str) -> Column:
        lines = collect_list(when(col("section") == name, struct("position", "line")))
        text = array_join(sort_array(lines)["line"], "\n")
        return when(size(lines) > 0, text).otherwise(EMPTY_TABLE_ROW).alias(name)

    return (
        reduce(DataFrame.unionByName, section_dfs)
        .groupBy(*keys)
        .agg(*map(collect_section_text, sections))
    )
