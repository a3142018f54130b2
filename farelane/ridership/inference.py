"""Significance tests and models that separate the ridership effect from noise, trend and seasonality."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    median,
    weekday,
)

from farelane.operators.fixed_effects import two_way_effect
from farelane.operators.resampling import permutation_test
from farelane.operators.welch import MIN_REPORTED_P_VALUE, welch_test
from farelane.ridership.periods import exact_route_changes, route_changes
from farelane.ridership.pilot import AFFECTED, DEFAULT_PILOT, Pilot
from farelane.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


def route_welch_tests(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Run Welch's t-test per route, comparing pre-period and post-period daily ridership."""
    return welch_test(
        pilot.annotate(days),
        "riders",
        expr("not is_post"),
        ("before", "after"),
        ["route_id"],
        MIN_REPORTED_P_VALUE,
    )


def effect_welch_test(periods: DataFrame) -> DataFrame:
    """Run Welch's t-test comparing the ridership changes of affected and non-affected routes."""
    is_affected = col("route_group") == AFFECTED
    labels = ("affected", "non_affected")
    result = welch_test(
        route_changes(periods),
        "avg_change",
        is_affected,
        labels,
        smallest_p=MIN_REPORTED_P_VALUE,
    )
    return result.selectExpr(
        "n_affected",
        "n_non_affected",
        "mean_affected - mean_non_affected as effect",
        "t_statistic",
        "df",
        "p_value",
    )


def effect_permutation_test(periods: DataFrame, seed: int = 0) -> DataFrame:
    """Run a permutation test of the affected routes' effect against random groups of routes of the same size."""
    result = permutation_test(
        exact_route_changes(periods),
        "avg_change",
        col("route_group") == AFFECTED,
        seed=seed,
    )
    return result.withColumnsRenamed({"n_rows": "n_routes", "n_treated": "n_affected"})


def fixed_effects(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Estimate the riders gained per fare-free route-day, controlling for route and date fixed effects."""
    panel = pilot.annotate(days).withColumn("is_treated", expr("is_pilot and is_post"))
    fit = two_way_effect(
        panel,
        unit="route_id",
        date="service_date",
        outcome="riders",
        treated="is_treated",
    )
    return fit.withColumnRenamed("n_units", "n_routes")


def trend_breaks(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Fit a least-squares linear trend per route, with a level shift (``jump``) at the pilot start.

    This is equivalent to two parallel lines with a pooled slope, each passing through its period's mean.
    """
    periods = (
        pilot.annotate(days)
        .groupBy("route_id")
        .agg(
            _regression_stats("not is_post").alias("pre"),
            _regression_stats("is_post").alias("post"),
        )
        .filter("pre.n >= 2 and post.n >= 2")
        .withColumn("slope", expr("(pre.sxy + post.sxy) / (pre.sxx + post.sxx)"))
    )
    return periods.selectExpr(
        "route_id",
        "pre.n + post.n as n_days",
        "pre.y - slope * pre.x as base_level",
        "slope",
        "post.y - pre.y - slope * (post.x - pre.x) as jump",
    )


def _regression_stats(condition: str) -> Column:
    """Return the count, means and centred sums of day (x) and riders (y) for the rows matching ``condition``."""
    regr_args = f"riders, if({condition}, day, null)"
    return expr(
        f"""struct(regr_count({regr_args}) as n, regr_avgx({regr_args}) as x, regr_avgy({regr_args}) as y,
                   regr_sxx({regr_args}) as sxx, regr_sxy({regr_args}) as sxy)"""
    )


def counterfactual(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Return each post-period route-day with its actual ridership and a prediction from pre-period data.

    The prediction is the route's median for that weekday, falling back to its overall median if it never ran on that
    weekday. Weekly seasonality explains most of the variation, and the median is robust to miscounts. The mean
    absolute error on non-pilot routes, which were untreated, is logged as a measure of prediction quality.
    """
    pre_riders = expr("if(is_post, null, riders)")
    by_route = Window.partitionBy("route_id")
    by_weekday = Window.partitionBy("route_id", weekday("service_date"))
    median_riders = coalesce(median(pre_riders).over(by_weekday), "route_median")
    predictions = (
        pilot.annotate(days)
        .withColumns(
            {
                "route_median": median(pre_riders).over(by_route),
                "route_mean": avg(pre_riders).over(by_route),
            }
        )
        .withColumn("predicted", greatest(median_riders, lit(0.0)))
        .filter("is_post and route_mean is not null")
    )
    predictions, metrics = materialize_with_metrics(
        predictions,
        "counterfactual",
        error=expr("avg(if(is_pilot, null, abs(riders - predicted)))"),
        naive_error=expr("avg(if(is_pilot, null, abs(riders - route_mean)))"),
    )
    logger.info(
        "Mean absolute error outside the pilot: %(error)s riders; by route means: %(naive_error)s",
        metrics,
    )
    return predictions.select("route_id", "service_date", "riders", "predicted")
