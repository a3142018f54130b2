"""Detailed analyses of the fare-free effect, based on the output of `farelane.ridership.pilot.route_days`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number, when

from farelane.operators.keyed import join_group_aggregates
from farelane.ridership.pilot import DEFAULT_PILOT, Pilot


def weekday_effect(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Return the mean change of pilot and non-pilot routes, and their difference, per weekday (Monday = 1)."""
    changes = (
        pilot.annotate(days)
        .groupBy(
            "route_id", "is_pilot", expr("weekday(service_date) + 1 as weekday_no")
        )
        .agg(
            expr(
                "avg(riders) filter (where is_post) - avg(riders) filter (where not is_post) as change"
            )
        )
    )
    all_weekdays = days.sparkSession.range(1, 8, numPartitions=1).selectExpr(
        "int(id) as weekday_no"
    )
    return (
        changes.unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("weekday_no")
        .agg(
            expr("avg(change) filter (where is_pilot) as pilot_change"),
            expr("avg(change) filter (where not is_pilot) as other_change"),
        )
        .withColumn("effect", expr("pilot_change - other_change"))
    )


def weekly_gap(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Compare the weekly ridership of pilot and non-pilot routes, indexed to each route's pre-period mean."""

    def mean_index(condition: str) -> Column:
        return expr(
            f"sum(if({condition}, riders / baseline, null)) / sum(if({condition}, n_days, null))"
        )

    def sum_pre_period(column: str) -> Column:
        return F.sum(when(col("week_no") < 0, col(column))).over(
            Window.partitionBy("route_id")
        )

    return (
        pilot.annotate(days)
        .groupBy("route_id", "is_pilot", expr("int(floor(day / 7)) as week_no"))
        .agg(F.sum("riders").alias("riders"), count("*").alias("n_days"))
        .withColumn("baseline", sum_pre_period("riders") / sum_pre_period("n_days"))
        .filter("baseline > 0")
        .groupBy("week_no")
        .agg(
            mean_index("is_pilot").alias("pilot_index"),
            mean_index("not is_pilot").alias("other_index"),
        )
        .withColumn("gap", expr("pilot_index - other_index"))
    )


def start_date_sweep(days: DataFrame, pilot: Pilot = DEFAULT_PILOT) -> DataFrame:
    """Compute the difference-in-differences estimate for every candidate start date.

    Avoids a cross join of routes and dates. A route's pre/post change only updates on the day after an observation,
    so each route-day emits one delta, and a cumulative sum by date adds up the deltas of all routes.
    """
    route_window = Window.partitionBy("route_id")
    cumulative_window = route_window.orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    aggregates = {"sum": F.sum("riders"), "n": count("*")}
    window_columns = {
        f"{name}_so_far": agg.over(cumulative_window)
        for name, agg in aggregates.items()
    }
    window_columns |= {
        f"{name}_in_all": agg.over(route_window) for name, agg in aggregates.items()
    }

    def change_sql(sum_before: str, n_before: str) -> str:
        return f"try_divide(sum_in_all - {sum_before}, n_in_all - {n_before}) - try_divide({sum_before}, {n_before})"

    changes = days.withColumns(
        {"is_pilot": pilot.has_route(), **window_columns}
    ).selectExpr(
        "service_date",
        "is_pilot",
        f"{change_sql('(sum_so_far - riders)', '(n_so_far - 1)')} as until",
        f"{change_sql('sum_so_far', 'n_so_far')} as afterwards",
    )
    deltas = {}
    for group, condition in (("pilot", "is_pilot"), ("other", "not is_pilot")):
        deltas[f"n_{group}"] = (
            f"sum(if({condition}, int(afterwards is not null) - int(until is not null), 0))"
        )
        deltas[f"sum_{group}"] = (
            f"sum(if({condition}, zeroifnull(afterwards) - zeroifnull(until), 0))"
        )
    daily_deltas = changes.groupBy("service_date").agg(
        *(expr(delta).alias(name) for name, delta in deltas.items())
    )

    # An unpartitioned window is safe here: there is one row per date, regardless of the number of routes.
    prior_days_window = Window.orderBy("service_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_deltas.withColumns(
            {
                name: coalesce(F.sum(name).over(prior_days_window), lit(0))
                for name in deltas
            }
        )
        .selectExpr(
            "service_date as start_date",
            "n_pilot",
            "n_other",
            "try_divide(sum_pilot, n_pilot) as pilot_change",
            "try_divide(sum_other, n_other) as other_change",
        )
        .withColumn("effect", expr("pilot_change - other_change"))
    )


def match_control_routes(
    days: DataFrame,
    pilot: Pilot = DEFAULT_PILOT,
    n_matches: int = 10,
    min_days: int = 14,
) -> DataFrame:
    """For each pilot route, return the non-pilot routes with the highest pre-period ridership correlation.

    Each route-day joins only to the pilot routes' rows for that date, so the cost is linear in the number of routes.
    """
    pre_period = pilot.annotate(days).filter("not is_post")
    pilots = pre_period.filter("is_pilot").selectExpr(
        "route_id as pilot_route", "service_date", "riders as x"
    )
    controls = pre_period.filter("not is_pilot").selectExpr(
        "route_id as control_route", "service_date", "riders as y"
    )
    pairs = (
        join_group_aggregates(controls, pilots, "service_date")
        .groupBy("pilot_route", "control_route")
        .agg(
            count("*").alias("n_days"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) as correlation"
            ),
            expr("min(x) < max(x) and min(y) < max(y) as both_vary"),
        )
        .filter(f"both_vary and n_days >= {min_days}")
    )
    rank_window = Window.partitionBy("pilot_route").orderBy(
        F.round("correlation", 9).desc(), "control_route"
    )
    ranked = pairs.withColumn("match_rank", row_number().over(rank_window)).filter(
        f"match_rank <= {n_matches}"
    )
    return ranked.select(
        "pilot_route", "match_rank", "control_route", "n_days", "correlation"
    )
