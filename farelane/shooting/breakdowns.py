"""Season shot mix broken down by team, position and player, and its sensitivity to missing value handling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, inline, lag

from farelane.shooting.seasons import SHARES, shot_means, with_shot_types


def fill_sensitivity(players: DataFrame) -> DataFrame:
    """Compute each share's season mean three ways: zero-filled, excluding missing values, and weighted by minutes."""

    def build_stats_sql(column: str) -> str:
        share = f"nanvl({column}, null)"
        minutes = (
            f"if(minutes_played > 0 and {share} is not null, minutes_played, null)"
        )
        return f"""struct(
            '{column}' as share_column,
            count_if({share} is null) as n_missing,
            avg(zeroifnull({share})) as mean_filled,
            avg({share}) as mean_known,
            sum({share} * {minutes}) / sum({minutes}) as mean_by_minutes)"""

    season_stats = players.groupBy("season").agg(
        array(*(expr(build_stats_sql(column)) for column in SHARES)).alias("shares")
    )
    return season_stats.select("season", inline("shares"))


def mix_by_team_and_position(players: DataFrame) -> DataFrame:
    """Aggregate each season's shot mix by team, by position and overall. ``grain`` identifies the aggregation level."""
    grains_sql = (
        "stack(3, 'team', team, 'pos', pos, 'season', 'all') as (grain, member)"
    )
    grouped = (
        with_shot_types(players)
        .selectExpr("*", grains_sql)
        .groupBy("season", "grain", "member")
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        count_distinct("player_id").alias("n_players"),
        *shot_means(),
    )


def player_shot_mix_changes(players: DataFrame) -> DataFrame:
    """Compute the change in each player's shot mix since their previous season with data."""
    player_window = Window.partitionBy("player_id").orderBy("season")
    change_columns = {
        "short_change": "short_range",
        "mid_change": "mid_range",
        "three_change": "three_point",
    }
    player_seasons = (
        with_shot_types(players).groupBy("player_id", "season").agg(*shot_means())
    )
    return player_seasons.select(
        "player_id",
        "season",
        lag("season").over(player_window).alias("previous_season"),
        *(
            F.round(col(share) - lag(share).over(player_window), 9).alias(name)
            for name, share in change_columns.items()
        ),
    ).filter("previous_season is not null")
