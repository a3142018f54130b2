"""Data profiling for any table: shape, duplicate rows, nulls and summary statistics, each in a single scan."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from farelane.operators.columns import quoted
from farelane.operators.ordered import with_range_buckets, with_running_total
from farelane.operators.quantiles import quantile


def profile_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and column: group shape and duplicate count, column null count and statistics.

    NaN is treated as null. Statistics are computed for numeric columns only; quartiles are exact.
    """
    return _summarize(_build_numeric_histogram(df, by), by)


def profile_tables(**tables: DataFrame) -> DataFrame:
    """Return the `profile_summary` of several tables, identified by ``table_name``. Their schemas may differ."""
    histograms = [
        _build_numeric_histogram(df, []).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    return _summarize(reduce(DataFrame.unionByName, histograms), ["table_name"])


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return the null, blank and exact distinct counts of each column. Strings are compared byte by byte."""

    def to_binary_expr(field: StructField) -> str:
        name = quoted(field.name)
        return (
            name
            if isinstance(field.dataType, BinaryType)
            else f"binary(string({name}))"
        )

    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    is_blank = col("column_name").isin(string_cols) & expr("trim(string(value)) = ''")
    return (
        _build_histogram(
            df, [], {field.name: to_binary_expr(field) for field in df.schema}
        )
        .groupBy("column_name")
        .agg(
            *_row_count_exprs(),
            F.sum(when(is_blank, col("n_rows")).otherwise(0)).alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )


def preview(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` rows per group in ascending order, nulls last, with a 1-based ``row_no``.

    Spark applies the limit within each task first, so at most ``n_rows`` rows per task and group are shuffled.
    """
    window = Window.partitionBy(*by).orderBy(*map(asc_nulls_last, order))
    return df.select(row_number().over(window).alias("row_no"), "*").filter(
        col("row_no") <= n_rows
    )


def _build_histogram(
    df: DataFrame, by: Sequence[str], value_exprs: dict[str, str]
) -> DataFrame:
    """Count total and distinct rows for each group, column and value."""
    distinct_df = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
    long_df = distinct_df.selectExpr(
        *by,
        "_copies",
        f"posexplode(array({', '.join(value_exprs.values())})) as (_no, value)",
    )
    if not by:
        # Add zero-count placeholder rows so that every column is reported even when the table is empty.
        placeholder_df = df.sparkSession.range(
            len(value_exprs), numPartitions=1
        ).selectExpr("int(id) as _no")
        long_df = long_df.unionByName(placeholder_df, allowMissingColumns=True)
    return (
        long_df.groupBy(*by, "_no", "value")
        .agg(
            expr("coalesce(sum(_copies), 0) as n_rows"),
            count("_copies").alias("n_distinct_rows"),
        )
        .withColumns(
            {
                "column_name": get(lit(list(value_exprs)), "_no"),
                "n_columns": lit(len(value_exprs)),
            }
        )
        .drop("_no")
    )


def _build_numeric_histogram(df: DataFrame, by: Sequence[str]) -> DataFrame:
    def to_double_expr(field: StructField) -> str:
        # Non-numeric columns only need null counts, so their non-null values collapse into a single NaN bin.
        name = quoted(field.name)
        return (
            f"double({name})"
            if isinstance(field.dataType, NumericType)
            else f"nvl2({name}, double('NaN'), null)"
        )

    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    df = df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, null)") for name in float_cols}
    )
    return _build_histogram(
        df,
        by,
        {
            field.name: to_double_expr(field)
            for field in df.schema
            if field.name not in by
        },
    )


def _summarize(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    group_cols = [*by, "column_name", "n_columns"]
    frequency_df = histogram_df.withColumn(
        "frequency", expr("if(value is null or isnan(value), 0, n_rows)")
    )
    bucketed_df = with_range_buckets(frequency_df, [*group_cols, "value"])
    weighted_value = expr("if(frequency > 0, value * frequency, null)")
    # Use two-pass variance: a raw sum of squares would lose precision on large values such as ids.
    sum_squared_deviations = (
        "sum(frequency * pow(value - mean, 2)) filter (where frequency > 0)"
    )
    return (
        with_running_total(
            bucketed_df, "frequency", ["value"], group_cols, value_sum=weighted_value
        )
        .withColumn("mean", try_divide("value_sum", "total"))
        .groupBy(*group_cols)
        .agg(
            *_row_count_exprs(),
            F.max("mean").alias("mean"),
            expr(
                f"sqrt(try_divide({sum_squared_deviations}, max(total) - 1)) as stddev"
            ),
            quantile(0.0).alias("min_value"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
            quantile(1.0).alias("max_value"),
        )
        .withColumn("iqr", expr("q3 - q1"))
    )


def _row_count_exprs() -> list[Column]:
    return [
        expr("sum(n_rows) as n_rows"),
        expr("sum(n_rows - n_distinct_rows) as duplicate_rows"),
        expr("sum(if(value is null, n_rows, 0)) as null_count"),
    ]
