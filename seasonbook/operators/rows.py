"""DataFrame deduplication and reshaping helpers shared across operators."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Unlike a ranking window, this aggregates before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key. Unlike a ranking window, this aggregates before the shuffle."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("picked")
    )
    return aggregated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """All rows of several tables, matched by column name; a column that one lacks is null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, column: str | Column) -> list:
    """Collect the distinct values of a low-cardinality column, such as calendar periods."""
    return [value for (value,) in df.select(column).distinct().collect()]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a projected expression into every filter on it, which would parse each
    string several times. It does not inline generator output, and can still push other filters
    down through the generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def explode_cases(
    label_col: str, cases: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator that emits one row per case: its name in `label_col`, plus its columns."""
    structs = (
        struct(
            lit(case).alias(label_col),
            *(value.alias(name) for name, value in fields.items()),
        )
        for case, fields in cases.items()
    )
    return inline(array(*structs))


def complete_grid(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    positions: Column,
    defaults: Mapping[str, float | None],
) -> DataFrame:
    """Densify to one row per key and axis position, such as every date of a year.

    `df` must have at most one row per key and position. Missing cells are filled with `defaults`;
    rows with a null or off-axis position contribute only their key. Missing cells are generated
    after the shuffle, and the result stays partitioned by `keys`.
    """
    cell = when(col(axis).isNotNull(), struct(axis, struct(*defaults)))
    grouped = df.groupBy(*keys).agg(map_from_entries(collect_list(cell)).alias("cells"))
    filled = (
        coalesce(f"cell.{name}", lit(defaults[name])).alias(name) for name in defaults
    )
    return (
        grouped.withColumn(axis, explode(positions))
        .select(*keys, axis, try_element_at("cells", col(axis)).alias("cell"))
        .select(*keys, axis, *filled)
    )


def int_sequence(first: int, last: int) -> Column:
    """Return an array of the integers from `first` to `last`, inclusive."""
    return sequence(lit(first), lit(last))
