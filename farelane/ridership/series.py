"""Ridership time series for charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, unix_date, when

from farelane.operators.ordered import with_row_position
from farelane.ridership.pilot import AFFECTED, DEFAULT_PILOT, NON_AFFECTED, Pilot


def daily_means(counts: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Compute the row count and mean riders per route group and date string. Null routes count as non-affected.

    Supports streaming.
    """
    route_group = (
        when(pilot.has_route(), AFFECTED).otherwise(NON_AFFECTED).alias("route_group")
    )
    grouped = counts.filter("service_date is not null").groupBy(
        route_group, "service_date"
    )
    return grouped.agg(count("*").alias("n_rows"), avg("riders").alias("avg_riders"))


def daily_series(counts: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Return each route group's daily means for the line chart, flagging dates on or after the pilot start."""
    return (
        daily_means(counts, pilot)
        .drop("n_rows")
        .withColumn("is_after_start", pilot.has_begun_by_text())
    )


def tick_dates(
    counts: DataFrame, pilot: Pilot = DEFAULT_PILOT, interval: int = 15
) -> DataFrame:
    """Return one axis label per ``interval`` dates of the pilot routes' series, starting with the first date."""
    dates = counts.filter(pilot.has_route()).select("service_date").dropna().distinct()
    ticks = with_row_position(dates, ["service_date"]).filter(
        col("position") % interval == 0
    )
    return ticks.selectExpr("int(position + 1) as day_no", "service_date")


def weekly_rolling_mean(days: DataFrame) -> DataFrame:
    """Add each route's rolling mean over the last seven calendar days. Missing days are excluded from the mean."""
    window = (
        Window.partitionBy("route_id")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    return days.withColumns(
        {
            "mean_7d": avg("riders").over(window),
            "n_days": count("*").over(window).cast("int"),
        }
    )
