"""A suffix array over the line sequences of all documents, with built-in expressions only.

A line that occurs once can be in no repeat, so it only ends a *stretch* of repeated lines, like the
end of a document does. A suffix runs from one line to the end of its stretch. Equal suffixes are
one entry, so a group of copies costs no more than a single document.

Entries are sorted by prefix doubling (Manber and Myers, 1993). The first level sorts their *heads*,
the ids of their first few lines, and replaces each by a *name*, a number in the same order. Each
further level sorts pairs of an entry's name and that of the suffix where its prefix ends, so its
names stand for twice as many lines. That goes on until no two entries tie. A stretch that the
names already cover leaves the work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    equal_null,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from seasonbook.llm.documents import DOCUMENT_KEY
from seasonbook.operators.lookups import salt, with_group_aggregates
from seasonbook.operators.rows import union_by_name
from seasonbook.operators.running import with_running_aggregates
from seasonbook.workspace import Materializer

LINE_KEY = [*DOCUMENT_KEY, "line"]
HEAD_LINES = 8
MAX_POINTERS = 500_000

_COUNT = "count(*) AS count"
_END_SENTINEL = -1


def find_repeated_suffixes(lines: DataFrame, head_lines: int = HEAD_LINES) -> DataFrame:
    """Of rows with a `PLACE` and a `line_id`, those whose id occurs more than once.

    Each gets its `stretch`, its `offset` in it, the lines `remaining` in it, its `head`, a 128-bit
    fingerprint of its whole `suffix`, and that of the suffix `further` on, after the head.
    """
    in_document = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    forwards = Window.partitionBy(*DOCUMENT_KEY, "stretch").orderBy("line")
    backwards = forwards.orderBy(desc("line"))
    halves = (bit_xor(xxhash64(lit(half), "line_id", "remaining")) for half in (0, 1))
    return (
        with_group_aggregates(lines, ["line_id"], [expr(_COUNT)], LINE_KEY)
        .filter("count > 1")
        .drop("count")
        .withColumn("is_new", ~lag("line").over(in_document).eqNullSafe(col("line")))
        .filter("is_new")
        .withColumn("stretch", col("line") - row_number().over(in_document))
        .withColumn("offset", row_number().over(forwards) - 1)
        .withColumn(
            "head",
            collect_list("line_id").over(forwards.rowsBetween(0, head_lines - 1)),
        )
        .withColumn("remaining", row_number().over(backwards))
        .withColumn(
            "suffix", concat(*(_as_bytes(half.over(backwards)) for half in halves))
        )
        .withColumn("further", lag("suffix", head_lines).over(backwards))
        .drop("line_id", "is_new")
    )


def build_suffix_array(
    suffixes: DataFrame,
    store: Materializer,
    carried: Sequence[str] = (),
    head_lines: int = HEAD_LINES,
    max_pointers: int = MAX_POINTERS,
) -> DataFrame:
    """Sort stored `repeated_suffixes`, in about log2 of the longest common prefix many steps.

    Gives an entry per distinct suffix: its sortable `position`, the first `PLACE` where it starts
    with the columns `carried` from there, and `lcp`, the number of lines that it has in common
    with the entry before it.

    All suffixes that run into one footer point at the same entry. If any entry can have more than
    `max_pointers` of them, the joins that follow pointers are salted, which changes no result.
    """
    first = F.min(struct(struct(*LINE_KEY, *carried).alias("first"), "head", "further"))
    longest_stretch = F.max(col("offset") + col("remaining")).alias("longest_stretch")
    lines_before = F.sum("offset").alias("lines_before")
    entries = suffixes.groupBy("suffix").agg(
        first.alias("entry"), longest_stretch, lines_before
    )
    entries = store(entries.select("*", "entry.*").drop("entry"), "entries")
    salted = not entries.filter(col("lines_before") > max_pointers).isEmpty()
    named, levels = _double_prefixes(
        entries.drop("lines_before"), head_lines, store, salted
    )

    positioned = named.select(
        "first", struct("head", "names", "suffix").alias("position")
    )
    neighbours = with_running_aggregates(
        positioned, [], ["position"], F.max, {"previous": "position"}
    )
    neighbours = store(
        neighbours.select(
            "first.*",
            "position",
            col("previous.suffix").alias("previous"),
            _common_prefix_length(col("position.head"), col("previous.head")).alias(
                "lcp"
            ),
        ),
        "neighbours",
    )
    goes_deeper = col("lcp") == head_lines
    deep = store(
        _exact_lcp(neighbours.filter(goes_deeper), entries, levels, store, salted),
        "deep",
    )
    return neighbours.filter(~goes_deeper).drop("previous").unionByName(deep)


def resolve_pointers(
    rows: DataFrame,
    pointers: Sequence[str],
    entries: DataFrame,
    spread_by: str | None = None,
) -> DataFrame:
    """Add, as `<pointer>_<column>`, the columns of the entries that rows point at, if any.

    The first column of `entries` is their suffix. With `spread_by`, the rows that share a pointer
    are dealt out by that column, and an entry is copied to just the parts that ask for it. The rows
    are then read once more per pointer, and should be stored.
    """
    part = {"part": salt(rows.sparkSession, spread_by)} if spread_by else {}
    followed = dealt = rows.withColumns(part)
    for pointer in pointers:
        found = entries.toDF(
            "target", *(f"{pointer}_{name}" for name in entries.columns[1:])
        )
        if spread_by:
            asked = dealt.select(col(pointer).alias("target"), "part").distinct()
            found = asked.join(found, "target")
        # Rows that point past their stretch get keys that match nothing, instead of one hot null.
        target = coalesce(pointer, _as_bytes(xxhash64(*rows.columns)))
        followed = followed.withColumn("target", target).join(
            found, ["target", *part], "left"
        )
    return followed.drop("target", *part)


def _double_prefixes(
    entries: DataFrame, width: int, store: Materializer, salted: bool
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """The entries with the `names` that order equal heads, and by width the levels with ties."""
    covered = [entries.filter(col("longest_stretch") <= width)]
    longer = entries.filter(col("longest_stretch") > width).withColumn("names", array())
    level = store(_rank_by_keys(longer, ["head"]), "level")
    levels = {}
    while not level.filter("count > 1").isEmpty():
        levels[width] = level
        covered.append(level.filter(col("longest_stretch") <= width))
        longer = level.filter(col("longest_stretch") > width)
        targets = longer.select("suffix", "name", "further")
        pairs = resolve_pointers(
            longer, ["further"], targets, "suffix" if salted else None
        )
        pairs = pairs.withColumn("further", col("further_further")).drop(
            "further_further"
        )
        pairs = pairs.fillna(_END_SENTINEL, "further_name")
        level = store(
            _rank_by_keys(pairs, ["name", "further_name"]).drop("further_name"), "level"
        )
        width *= 2
    return union_by_name(*covered, level), levels


def _rank_by_keys(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Give equal keys one new `name`, and greater keys greater ones, by sorting distinct keys."""

    def numbered(distinct: DataFrame) -> DataFrame:
        return distinct.orderBy(keys).withColumn(
            "number", monotonically_increasing_id()
        )

    return (
        with_group_aggregates(
            entries.drop("count"), keys, [expr(_COUNT)], ["suffix"], numbered
        )
        .withColumns({"name": col("number"), "names": concat("names", array("number"))})
        .drop("number")
    )


def _exact_lcp(
    pairs: DataFrame,
    entries: DataFrame,
    levels: dict[int, DataFrame],
    store: Materializer,
    salted: bool,
) -> DataFrame:
    """Walk two suffixes on in halving steps while their names agree, then compare their heads."""
    walk = pairs.withColumns({"own": col("position.suffix"), "lcp": lit(0)})
    sides = ("own", "previous")
    spread_by = "position.suffix" if salted else None
    for width, level in reversed(levels.items()):
        tied = level.filter("count > 1").select("suffix", "name", "further")
        agree = col("own_name") == col("previous_name")
        moves = {side: col(f"{side}_further") for side in sides} | {
            "lcp": col("lcp") + width
        }
        stepped = {
            name: when(agree, to).otherwise(col(name)) for name, to in moves.items()
        }
        walk = (
            resolve_pointers(walk, sides, tied, spread_by)
            .withColumns(stepped)
            .select(walk.columns)
        )
        if salted:
            walk = store(walk, "walk")
    return (
        resolve_pointers(walk, sides, entries.select("suffix", "head"), spread_by)
        .withColumn(
            "lcp",
            col("lcp") + _common_prefix_length(col("own_head"), col("previous_head")),
        )
        .drop(*sides, "own_head", "previous_head")
    )


def _common_prefix_length(head: Column, other: Column) -> Column:
    agreements = array_append(zip_with(head, other, equal_null), False)
    return zeroifnull(array_position(agreements, False) - 1).cast("int")


def _as_bytes(number: Column) -> Column:
    return unhex(F.hex(number))
