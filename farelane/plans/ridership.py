"""Queries on daily bus ridership."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import profile
from farelane.ridership import checks, effects, inference, periods, revisions, series
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot, route_days
from farelane.sources.scratch import create_scratch_folder
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import read_table

_TABLES = ("total_ridership", "paid_ridership")


def _read_total_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "total_ridership")


def _read_paid_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paid_ridership")


def _load_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_days(_read_total_ridership(spark, data_dir))


def _load_route_periods(spark: SparkSession, data_dir: str, pilot: Pilot) -> DataFrame:
    return periods.route_periods(_read_total_ridership(spark, data_dir), pilot)


def _union_table_reports(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    total_df, paid_df = (
        report(read_table(spark, data_dir, t)).selectExpr(f"'{t}' as table_name", "*")
        for t in _TABLES
    )
    return total_df.union(paid_df)


def ridership_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each table in a deterministic order."""
    sort_cols = ["service_date", "route_id", "riders", "is_fare_free"]
    return _union_table_reports(
        spark, data_dir, lambda df: profile.preview(df, sort_cols)
    )


def ridership_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, nulls, duplicate rows and summary statistics of both tables."""
    return profile.profile_tables(
        **{table: read_table(spark, data_dir, table) for table in _TABLES}
    )


def ridership_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route-day keys in each table."""
    return _union_table_reports(spark, data_dir, checks.repeated_keys)


def ridership_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier rider counts using each route's interquartile range."""
    return checks.find_outliers(_read_total_ridership(spark, data_dir))


def approx_route_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ridership quartiles for each route."""
    return checks.approximate_quartiles(_read_total_ridership(spark, data_dir))


def ridership_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a route has no rider counts."""
    return checks.find_missing_days(_load_route_days(spark, data_dir))


def paid_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route-days that are missing from one table or where paid ridership exceeds total ridership."""
    return checks.paid_total_mismatches(
        _read_total_ridership(spark, data_dir), _read_paid_ridership(spark, data_dir)
    )


def unpaid_rider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unpaid riders per route and month."""
    return checks.unpaid_share(
        _read_total_ridership(spark, data_dir), _read_paid_ridership(spark, data_dir)
    )


def ridership_merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the counts table under ``output`` and merge the revisions into it."""
    output = output or create_scratch_folder(spark, "ridership")
    table = StoredTable(spark, f"{output}/counts")
    rejects = StoredTable(spark, f"{output}/rejected_revisions")
    revisions.initialize_counts_table(table, _read_total_ridership(spark, data_dir))
    revisions.merge_revisions(
        table, read_table(spark, data_dir, "ridership_revisions"), rejects
    )
    return table.read()


def route_period_averages(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute pre/post averages per route and register a temp view per category, such as ``affected_pre_free``."""
    averages_df = periods.category_averages(_load_route_periods(spark, data_dir, pilot))
    for view_name, category_df in periods.split_by_category(averages_df).items():
        category_df.createOrReplaceTempView(view_name)
    return averages_df


def route_ridership_change(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute each route's change in average ridership from before to after the pilot start."""
    return periods.route_changes(_load_route_periods(spark, data_dir, pilot))


def ridership_effect_ratio(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute the ratio of the ridership change on fare-free routes to the change on other routes."""
    return periods.effect_ratio(_load_route_periods(spark, data_dir, pilot))


def ridership_category_means(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute mean route ridership for the four combinations of group and period, for a bar chart."""
    return periods.category_means(_load_route_periods(spark, data_dir, pilot))


def ridership_summary_table(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Return each group's mean ridership before and after the pilot start, and the difference."""
    summary_df = periods.group_summary(_load_route_periods(spark, data_dir, pilot))
    return summary_df.select("route_group", "pre_free", "post_free", "difference")


def ridership_daily_series(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute daily mean ridership for the pilot routes and for all other routes."""
    return series.daily_series(_read_total_ridership(spark, data_dir), pilot)


def ridership_tick_dates(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Return every fifteenth date in the pilot routes' time series, for chart tick labels."""
    return series.tick_dates(_read_total_ridership(spark, data_dir), pilot)


def ridership_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean of each route's ridership."""
    return series.weekly_rolling_mean(_load_route_days(spark, data_dir))


def ridership_weekday_effect(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Estimate the fare-free effect by day of the week."""
    return effects.weekday_effect(_load_route_days(spark, data_dir), pilot)


def ridership_weekly_gap(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compute the weekly ridership gap between the pilot routes and the other routes."""
    return effects.weekly_gap(_load_route_days(spark, data_dir), pilot)


def ridership_start_date_sweep(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Estimate the effect for every candidate start date, as a placebo test for the actual one."""
    return effects.start_date_sweep(_load_route_days(spark, data_dir), pilot)


def control_route_matches(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Match each pilot route to the ten control routes with the most similar pre-pilot ridership pattern."""
    return effects.match_control_routes(_load_route_days(spark, data_dir), pilot)


def route_welch_tests(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Test whether each route's daily ridership differs before and after the pilot start."""
    return inference.route_welch_tests(_load_route_days(spark, data_dir), pilot)


def ridership_effect_welch_test(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Test whether the ridership change differs between fare-free routes and other routes."""
    return inference.effect_welch_test(_load_route_periods(spark, data_dir, pilot))


def ridership_permutation_test(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT, seed: int = 0
) -> DataFrame:
    """Estimate how often randomly chosen routes show an effect at least as large as the pilot routes."""
    return inference.effect_permutation_test(
        _load_route_periods(spark, data_dir, pilot), seed
    )


def ridership_fixed_effects(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Estimate the riders gained per fare-free day, controlling for route and date fixed effects."""
    return inference.fixed_effects(_load_route_days(spark, data_dir), pilot)


def route_trend_breaks(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Estimate each route's trend and its level shift at the pilot start."""
    return inference.trend_breaks(_load_route_days(spark, data_dir), pilot)


def ridership_counterfactual(
    spark: SparkSession, data_dir: str, pilot: Pilot = DEFAULT_PILOT
) -> DataFrame:
    """Compare each route's actual ridership since the pilot start with its estimated ridership without the pilot."""
    return inference.counterfactual(_load_route_days(spark, data_dir), pilot)
