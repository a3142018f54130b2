"""Data quality checks for daily ridership: duplicate keys, outliers, date gaps and paid/total mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, percentile_approx, trunc

from farelane.operators.keyed import join_group_aggregates
from farelane.operators.quantiles import exact_quantiles
from farelane.ridership.pilot import route_days


def repeated_keys(counts: DataFrame) -> DataFrame:
    """Find duplicate route-day keys. ``n_versions`` above 1 indicates a recount, not just exact duplicates."""
    versions_df = counts.groupBy(
        "route_id", "service_date", "riders", "is_fare_free"
    ).count()
    key_stats_df = versions_df.groupBy("route_id", "service_date").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("riders").alias("min_riders"),
        F.max("riders").alias("max_riders"),
    )
    return key_stats_df.filter("n_rows > 1")


def find_outliers(counts: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Find counts more than ``iqr_factor`` interquartile ranges below their route's Q1 or above its Q3."""
    counts = counts.filter("route_id is not null and riders is not null").select(
        "route_id", "service_date", "riders"
    )
    fences_df = exact_quantiles(
        counts, "riders", ["route_id"], q1=0.25, q3=0.75
    ).selectExpr(
        "route_id",
        f"q1 - {iqr_factor} * (q3 - q1) as low_fence",
        f"q3 + {iqr_factor} * (q3 - q1) as high_fence",
    )
    return join_group_aggregates(counts, fences_df, "route_id").filter(
        "riders not between low_fence and high_fence"
    )


def approximate_quartiles(counts: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute each route's ridership range and approximate quartiles, with relative rank error up to ``rank_error``."""
    quartiles = percentile_approx("riders", [0.25, 0.5, 0.75], round(1 / rank_error))
    grouped_by_route = counts.filter(
        "route_id is not null and riders is not null"
    ).groupBy("route_id")
    return grouped_by_route.agg(
        count("*").alias("n_values"),
        F.min("riders").alias("min_riders"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("riders").alias("max_riders"),
    )


def find_missing_days(route_days_df: DataFrame) -> DataFrame:
    """Find the missing date ranges between each route's consecutive service dates."""
    previous_date = lag("service_date").over(
        Window.partitionBy("route_id").orderBy("service_date")
    )
    gaps_df = route_days_df.withColumn("previous", previous_date).selectExpr(
        "route_id",
        "previous + 1 as gap_start",
        "service_date - 1 as gap_end",
        "datediff(service_date, previous) - 1 as n_days",
    )
    return gaps_df.filter("n_days > 0")


def paid_total_mismatches(total_df: DataFrame, paid_df: DataFrame) -> DataFrame:
    """Find route-days that are missing from one table or where paid ridership exceeds total ridership."""
    mismatch_reason = """case when paid_riders is null then 'only_total'
                      when total_riders is null then 'only_paid'
                      when paid_riders > total_riders then 'paid_above_total' end"""
    return (
        _join_total_and_paid(total_df, paid_df, "full")
        .selectExpr(
            "route_id",
            "service_date",
            f"{mismatch_reason} as problem",
            "total_riders",
            "paid_riders",
        )
        .filter("problem is not null")
    )


def unpaid_share(total_df: DataFrame, paid_df: DataFrame) -> DataFrame:
    """Compute the share of unpaid riders per route and month, using only route-days present in both tables."""
    return (
        _join_total_and_paid(total_df, paid_df, "inner")
        .groupBy("route_id", trunc("service_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            *(F.sum(name).alias(name) for name in ("total_riders", "paid_riders")),
        )
        .withColumn(
            "unpaid_share", expr("try_divide(total_riders - paid_riders, total_riders)")
        )
    )


def _join_total_and_paid(
    total_df: DataFrame, paid_df: DataFrame, how: str
) -> DataFrame:
    """Join total and paid ridership on route and service date.

    Aggregation already partitions both sides by the join key, so the sort-merge join adds no shuffle.
    """
    total_days_df = route_days(total_df).withColumnRenamed("riders", "total_riders")
    paid_days_df = route_days(paid_df).withColumnRenamed("riders", "paid_riders")
    return total_days_df.join(
        paid_days_df.hint("merge"), ["route_id", "service_date"], how
    )
