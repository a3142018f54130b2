"""Average ridership before and after the pilot start, by route and by route group.

Only `route_periods` scans the counts. All other tables in this module are cheap transformations of its result.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelane.functions.exact import exact_sum, mean_to_cents
from farelane.operators.columns import explode_structs
from farelane.ridership.pilot import AFFECTED, DEFAULT_PILOT, NON_AFFECTED, Pilot


class Category(NamedTuple):
    """A route group in one period, with its output table name and fare-free flag."""

    label: str
    table: str
    route_group: str
    period: str
    is_fare_free: int


# The four categories, in bar chart order.
CATEGORIES = (
    Category("Non-Affected Pre-Free", "non_affected_pre_free", NON_AFFECTED, "pre", 0),
    Category(
        "Non-Affected Post-Free", "non_affected_post_free", NON_AFFECTED, "post", 0
    ),
    Category("Affected Pre-Free", "affected_pre_free", AFFECTED, "pre", 0),
    Category("Affected Post-Free", "affected_post_free", AFFECTED, "post", 1),
)
_GROUP_STATS_COLUMNS = {NON_AFFECTED: "non_affected", AFFECTED: "affected"}


def route_periods(counts: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Compute each period's row count and exact average (to two decimals) per ``route_group`` and route.

    Affected routes are identified by the pilot's route list in the pre-period and by the fare-free flag in the
    post-period. Rows whose flag matches neither group are dropped. Dates are compared as strings. Supports streaming.
    """
    route_group = f"""case when is_fare_free = 0 and not is_pilot then '{NON_AFFECTED}'
                           when is_fare_free = 0 and is_pilot and not is_post then '{AFFECTED}'
                           when is_fare_free = 1 and is_post then '{AFFECTED}' end"""

    def build_aggregates(period: str, condition: str) -> list[Column]:
        riders = F.expr(f"if({condition}, riders, null)")
        average = mean_to_cents(exact_sum(riders), count(riders))
        return [
            F.expr(f"count_if({condition}) as {period}_rows"),
            average.alias(f"{period}_avg"),
        ]

    return (
        counts.withColumns(
            {"is_pilot": pilot.has_route(), "is_post": pilot.has_begun_by_text()}
        )
        .withColumn("route_group", F.expr(route_group))
        .filter("route_group is not null and service_date is not null")
        .groupBy("route_group", "route_id")
        .agg(
            *build_aggregates("pre", "not is_post"),
            *build_aggregates("post", "is_post"),
        )
    )


def category_averages(periods: DataFrame) -> DataFrame:
    """Unpivot the period averages to one row per category and route, omitting combinations with no rows."""

    def category_struct_sql(category: Category) -> str:
        return f"""struct(
            route_group = '{category.route_group}' and {category.period}_rows > 0 as applies,
            '{category.label}' as category,
            route_id,
            double({category.period}_avg) as avg_ridership,
            {category.is_fare_free} as is_fare_free)"""

    return (
        periods.select(explode_structs(map(category_struct_sql, CATEGORIES)))
        .filter("applies")
        .drop("applies")
    )


def split_by_category(averages: DataFrame) -> dict[str, DataFrame]:
    """Split `category_averages` into one DataFrame per category, keyed by table name."""
    return {
        cat.table: averages.filter(col("category") == cat.label).drop("category")
        for cat in CATEGORIES
    }


def exact_route_changes(periods: DataFrame) -> DataFrame:
    """Return the pre and post averages and their difference, as decimals, for routes with rows in both periods."""
    paired = periods.filter("pre_rows > 0 and post_rows > 0")
    return paired.selectExpr(
        "route_group",
        "route_id",
        "pre_avg",
        "post_avg",
        "post_avg - pre_avg as avg_change",
    )


def route_changes(periods: DataFrame) -> DataFrame:
    """Return `exact_route_changes` with the decimal columns cast to double."""
    double_columns = {
        name: col(name).cast("double") for name in ("pre_avg", "post_avg", "avg_change")
    }
    return exact_route_changes(periods).withColumns(double_columns)


def category_means(periods: DataFrame) -> DataFrame:
    """Return the unweighted mean of each category's route averages, for the bar chart."""
    category_structs = (
        f"""struct(
            '{category.label}' as route_type,
            {bar_order} as bar_order,
            {_GROUP_STATS_COLUMNS[category.route_group]}.{category.period}_free as avg_ridership)"""
        for bar_order, category in enumerate(CATEGORIES, 1)
    )
    return _aggregate_group_stats(periods).select(explode_structs(category_structs))


def group_summary(periods: DataFrame) -> DataFrame:
    """Summarize each group. ``difference`` covers all routes, ``mean_route_change`` only those in both periods."""
    group_structs = (
        f"""struct(
            '{route_group}' as route_group,
            {stats_column}.pre_free,
            {stats_column}.post_free,
            {stats_column}.post_free - {stats_column}.pre_free as difference,
            {stats_column}.change as mean_route_change,
            try_divide({stats_column}.change, non_affected.change) as change_ratio)"""
        for route_group, stats_column in _GROUP_STATS_COLUMNS.items()
    )
    return _aggregate_group_stats(periods).select(explode_structs(group_structs))


def effect_ratio(periods: DataFrame) -> DataFrame:
    """Return one row with each group's mean route change and the ratio of affected to non-affected change."""
    return _aggregate_group_stats(periods).selectExpr(
        "affected.n_changes as affected_routes",
        "non_affected.n_changes as non_affected_routes",
        "affected.change as affected_change",
        "non_affected.change as non_affected_change",
        "try_divide(affected.change, non_affected.change) as change_ratio",
    )


def _aggregate_group_stats(periods: DataFrame) -> DataFrame:
    """Aggregate to exactly one row, with a struct of statistics for each route group."""

    def stats_struct_sql(route_group: str) -> str:
        group_filter = f"filter (where route_group = '{route_group}')"

        def mean_sql(expr: str) -> str:
            return f"try_divide(double(sum({expr}) {group_filter}), count({expr}) {group_filter})"

        return f"""struct(
            {mean_sql("pre_avg")} as pre_free,
            {mean_sql("post_avg")} as post_free,
            {mean_sql("post_avg - pre_avg")} as change,
            count(post_avg - pre_avg) {group_filter} as n_changes)"""

    return periods.selectExpr(
        *(
            f"{stats_struct_sql(group)} as {name}"
            for group, name in _GROUP_STATS_COLUMNS.items()
        )
    )
