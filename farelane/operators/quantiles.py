"""Exact quantiles from a histogram.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. Counting the values first and
ranking them with `farelane.operators.ordered` gives the same results while distributing the work across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from farelane.operators.ordered import with_range_buckets, with_running_total


def exact_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return one row per group that has non-null values, with a quantile column for each named probability."""
    values_df = df.select(*by, col(value_col).alias("value")).filter(
        "value is not null"
    )
    histogram_df = values_df.groupBy(*by, "value").agg(count("*").alias("frequency"))
    ranked_df = with_running_total(
        with_range_buckets(histogram_df, [*by, "value"]), "frequency", ["value"], by
    )
    return ranked_df.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def quantile(p: float) -> Column:
    """Build an aggregate expression for the linearly interpolated value at rank p * (n - 1).

    Expects a histogram with the columns added by `with_running_total`. Each value spans the ranks from ``before`` to
    ``before + frequency`` and is weighted by its overlap with the unit interval starting at the target rank.
    """
    target_rank = f"{p!r}D * (total - 1)"
    overlap = f"(least(before + frequency, {target_rank} + 1) - greatest(before, {target_rank}))"
    return expr(f"sum({overlap} * value) filter (where {overlap} > 0)")
