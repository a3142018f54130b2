"""Running totals and row numbers that avoid moving a whole group into one partition.

A window over a group sorts that group in a single task. Here rows have a ``bucket`` that is non-decreasing in sort
order; one window runs within buckets, and a second window over the bucket totals supplies the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from farelane.sources.scratch import materialize


def with_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``bucket`` column that splits the ordered rows into ranges of similar size.

    Range boundaries are sampled, so the result is materialized: every downstream reader must see the same buckets.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("bucket", spark_partition_id()),
        "buckets",
    )


def with_running_total(
    bucketed: DataFrame,
    amount_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    **sum_exprs: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount_col`` over the group's preceding rows, and ``total``, the group's full sum.

    Each of ``sum_exprs`` is also summed over the group, under its own name and without an extra shuffle.
    """
    sum_exprs = {"total": col(amount_col), **sum_exprs}
    group_window = Window.partitionBy(*by)
    frame = (Window.unboundedPreceding, -1)
    bucket_offset = coalesce(
        F.sum("total").over(group_window.orderBy("bucket").rowsBetween(*frame)), lit(0)
    )
    # Prepend a synthetic row to each bucket that holds the total of all preceding buckets.
    offset_rows = (
        bucketed.groupBy(*by, "bucket")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .withColumns(
            {
                amount_col: bucket_offset,
                **{name: F.sum(name).over(group_window) for name in sum_exprs},
            }
        )
        .withColumn("_is_opening", lit(True))
    )
    window = (
        Window.partitionBy(*by, "bucket")
        .orderBy(asc_nulls_last("_is_opening"), *order_by)
        .rowsBetween(*frame)
    )
    return (
        bucketed.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            {
                "before": F.sum(amount_col).over(window),
                **{c: first(c).over(window) for c in sum_exprs},
            }
        )
        .filter("_is_opening is null")
        .select(*bucketed.drop("bucket").columns, "before", *sum_exprs)
    )


def with_row_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based row number in the given order, and ``total``, the row count."""
    bucketed = with_range_buckets(df, order_by).withColumn("_one", lit(1))
    return (
        with_running_total(bucketed, "_one", order_by)
        .withColumnRenamed("before", "position")
        .drop("_one")
    )


def with_neighbour(
    bucketed: DataFrame, value_col: str, order_by: str, by: str, following: bool = False
) -> DataFrame:
    """Add ``neighbour``, the lag (or lead, if ``following``) of ``value_col`` in the group; null if there is none."""
    shift_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    boundaries = (
        bucketed.groupBy(by, "bucket")
        .agg(boundary_agg(value_col, struct(order_by)).alias("_border"))
        .withColumn(
            "_border",
            shift_fn("_border").over(Window.partitionBy(by).orderBy("bucket")),
        )
    )
    # The struct distinguishes a neighbour with a null value from having no neighbour in the bucket.
    shifted = shift_fn(struct(value_col)).over(
        Window.partitionBy(by, "bucket").orderBy(order_by)
    )
    neighbour = coalesce(shifted, struct(col("_border").alias(value_col)))[value_col]
    return (
        bucketed.join(boundaries, [by, "bucket"])
        .withColumn("neighbour", neighbour)
        .drop("_border")
    )
