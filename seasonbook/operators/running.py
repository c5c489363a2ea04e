"""Running aggregates and row numbers for groups that are too large for one task.

A regular window sorts all rows of a key in one task. This module first range-partitions the rows
into similarly sized slices over the full sort order, which avoids skew on any athlete, hour or
value. One summary row per slice carries over the aggregates of the preceding slices, so the slices
can be processed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, spark_partition_id, zeroifnull

from seasonbook.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[str], Column],
    running_cols: Mapping[str, str],
    total_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates to each row. `order_by` must be unique within each key.

    `running_cols` and `total_cols` map output columns to source columns. The former aggregate over
    the key's preceding rows (null for its first row), the latter over all of its rows. `agg_func`
    is `F.sum`, `F.min` or `F.max`.
    """
    total_cols = total_cols or {}
    source_cols = sorted({*running_cols.values(), *total_cols.values()})
    # Spark picks range boundaries by sampling. Materialize the result so that both passes, and
    # any retried task, see the same slices.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice", spark_partition_id()
    )
    sliced = materialize(partitioned, "slices").withColumn("is_row", lit(True))

    slice_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        sliced.groupBy(*keys, "slice")
        .agg(*(agg_func(name).alias(name) for name in source_cols))
        .select(
            *keys,
            "slice",
            lit(False).alias("is_row"),
            *(
                agg_func(source).over(all_slices).alias(name)
                for name, source in total_cols.items()
            ),
            *(
                agg_func(name).over(preceding_slices).alias(name)
                for name in source_cols
            ),
        )
    )

    # Prepend the carried-over aggregates to each slice as a seed row to avoid a join.
    preceding_rows = (
        Window.partitionBy(*keys, "slice")
        .orderBy("is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_cols = {
        name: agg_func(source).over(preceding_rows)
        for name, source in running_cols.items()
    }
    new_cols |= {name: first(name).over(preceding_rows) for name in total_cols}
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter("is_row")
        .drop("slice", "is_row")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key, like `row_number`."""
    counted = with_running_aggregates(
        df.withColumn("one", lit(1)), keys, order_by, F.sum, {output_col: "one"}
    )
    return counted.select(
        *df.columns, (zeroifnull(output_col) + 1).cast("int").alias(output_col)
    )
