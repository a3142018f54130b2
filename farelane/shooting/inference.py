"""Statistical tests and models on player-level data."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from farelane.operators.kmeans import with_clusters
from farelane.operators.resampling import bootstrap_mean
from farelane.operators.welch import MIN_REPORTED_P_VALUE, welch_test
from farelane.shooting.seasons import (
    SEASONS,
    SHARES,
    SHOT_TYPES,
    is_early,
    unpivot_shot_types,
    with_shot_types,
)
from farelane.sources.scratch import materialize
from farelane.sources.stored_table import store_tables

logger = logging.getLogger(__name__)

N_STYLES = 5


def position_era_tests(players: DataFrame) -> DataFrame:
    """Run Welch's t-test comparing early and late seasons for each position and shot type."""
    shot_shares = unpivot_shot_types(
        with_shot_types(players.filter(col("season").isin(*SEASONS))), ["season", "pos"]
    )
    return welch_test(
        shot_shares,
        "shot_share",
        is_early(),
        ("early", "late"),
        ["pos", "shot_type"],
        MIN_REPORTED_P_VALUE,
    )


def three_point_intervals(players: DataFrame, seed: int = 0) -> DataFrame:
    """Compute each season's mean three-point share, with its bootstrap standard error and 95% confidence interval."""
    intervals = bootstrap_mean(
        with_shot_types(players), "three_point", by="season", seed=seed
    )
    return intervals.withColumnRenamed("mean", "mean_3p")


def trend_regression(players: DataFrame, break_year: int = 2009) -> DataFrame:
    """Fit a piecewise linear least-squares trend for each shot type, with a breakpoint at ``break_year``.

    The regressors are x, the years since the breakpoint, and h = max(x, 0). All covariances are computed in one pass,
    and the two normal equations are solved in closed form. The solution is unique if the data covers at least three
    distinct years: one on each side of the breakpoint, and a third on either side or at the breakpoint itself.
    """
    year_sql = r"try_cast(regexp_extract(season, r'\A\d{4}', 0) as int)"
    observations = (
        with_shot_types(players)
        .selectExpr("*", f"{year_sql} - {break_year} as x")
        .filter("x is not null")
    )
    shot_moments_sql = ", ".join(
        f"""struct('{shot.chart_label}' as shot_type, avg({shot.column}) as mean_y,
                   covar_pop(x, {shot.column}) as xy, covar_pop(h, {shot.column}) as hy,
                   if(min({shot.column}) < max({shot.column}), var_pop({shot.column}), null) as yy)"""
        for shot in SHOT_TYPES
    )
    has_third_year_sql = "bool_or(x = 0) or max(if(x < 0, x, null)) > min(x) or min(if(x > 0, x, null)) < max(x)"
    moments = observations.withColumn("h", expr("greatest(x, 0)")).selectExpr(
        "count(*) as n_rows",
        "avg(x) as mean_x",
        "avg(h) as mean_h",
        "var_pop(x) as xx",
        "var_pop(h) as hh",
        "covar_pop(x, h) as xh",
        f"min(x) < 0 and max(x) > 0 and ({has_third_year_sql}) as is_determined",
        f"array({shot_moments_sql}) as shots",
    )
    return (
        moments.selectExpr(
            "*",
            "inline(shots)",
            "if(is_determined, xx * hh - xh * xh, null) as determinant",
        )
        .withColumn("slope", expr("(hh * xy - xh * hy) / determinant"))
        .withColumn("slope_change", expr("(xx * hy - xh * xy) / determinant"))
        .selectExpr(
            "shot_type",
            "n_rows",
            f"mean_y - slope * mean_x - slope_change * mean_h as level_{break_year}",
            "slope",
            "slope_change",
            "try_divide(slope * xy + slope_change * hy, yy) as r_squared",
        )
    )


def player_styles(
    players: DataFrame, n_styles: int = N_STYLES, seed: int = 0
) -> DataFrame:
    """Return each player-season's mean shares and k-means cluster as ``style``, ignoring rows with a missing share."""
    features = (
        players.dropna(subset=list(SHARES))
        .groupBy("player_id", "season")
        .agg(*_mean_shares())
    )
    return with_clusters(
        materialize(features, "points"), SHARES, n_styles, seed
    ).withColumnRenamed("cluster", "style")


def style_centres(styles: DataFrame) -> DataFrame:
    """Compute the centroid (mean shares) of each style."""
    return styles.groupBy("style").agg(count("*").alias("n_players"), *_mean_shares())


def style_shares(styles: DataFrame) -> DataFrame:
    """Compute each style's share of players per season."""
    counts = styles.groupBy("season", "style").agg(count("*").alias("n_players"))
    return counts.withColumn(
        "player_share",
        col("n_players") / F.sum("n_players").over(Window.partitionBy("season")),
    )


def report_styles(styles: DataFrame, output_path: str) -> None:
    """Write the ``centres`` and ``season_shares`` tables under ``output_path``, and log the centres."""
    tables = {"centres": style_centres(styles), "season_shares": style_shares(styles)}
    for centre in sorted(
        store_tables(styles.sparkSession, output_path, tables)["centres"]
        .read()
        .collect()
    ):
        logger.info("Centre of %s", centre.asDict())
    logger.info(
        "Stored the centres and each style's share of players per season at %s",
        output_path,
    )


def _mean_shares() -> list[Column]:
    return [avg(share).alias(share) for share in SHARES]
