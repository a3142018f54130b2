"""Queries on basketball shot selection."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.columns import fill_with_zero
from farelane.operators.profile import preview, profile_summary
from farelane.shooting import breakdowns, inference, seasons
from farelane.sources.scratch import create_scratch_folder
from farelane.sources.tables import read_table


def _read_player_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_shooting")


def shooting_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each season in a deterministic order."""
    players_df = _read_player_shooting(spark, data_dir)
    return preview(players_df, order=players_df.drop("season").columns, by=["season"])


def shooting_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each season's nulls, duplicate rows and summary statistics before missing values are filled."""
    return profile_summary(_read_player_shooting(spark, data_dir), by=["season"]).drop(
        "n_columns"
    )


def shooting_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shooting data with missing values filled with zero."""
    return fill_with_zero(_read_player_shooting(spark, data_dir))


def season_shot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's mean share of short-range, mid-range and three-point shots."""
    return seasons.season_means(_read_player_shooting(spark, data_dir))


def season_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shot mix of the 2000-2001 and 2023-2024 seasons."""
    return seasons.first_and_last_comparison(season_shot_means(spark, data_dir))


def season_comparison_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shot mix of four seasons, with the change at each step and in total."""
    return seasons.stepwise_comparison(season_shot_means(spark, data_dir))


def shot_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ordered time series per shot type, in long format for charting."""
    return seasons.shot_series(season_shot_means(spark, data_dir))


def three_point_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level and growth of the three-point share before and after 2009."""
    return seasons.three_point_eras(season_shot_means(spark, data_dir))


def three_point_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the three-point share differs between seasons before and after 2009."""
    return seasons.three_point_welch_test(season_shot_means(spark, data_dir))


def shot_fill_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much filling missing shares with zero changes the season means."""
    return breakdowns.fill_sensitivity(_read_player_shooting(spark, data_dir))


def shot_mix_by_team_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's shot mix by team, by position and overall."""
    return breakdowns.mix_by_team_and_position(_read_player_shooting(spark, data_dir))


def player_shot_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in each player's shot mix."""
    return breakdowns.player_shot_mix_changes(_read_player_shooting(spark, data_dir))


def position_era_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the shot share differs before and after 2009, for each position and shot type."""
    return inference.position_era_tests(_read_player_shooting(spark, data_dir))


def three_point_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each season's mean three-point share."""
    return inference.three_point_intervals(_read_player_shooting(spark, data_dir), seed)


def shot_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the yearly trend of each shot type, with a change of slope after 2009."""
    return inference.trend_regression(_read_player_shooting(spark, data_dir))


def player_style_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Cluster player-seasons into five shooting styles and write the centroids and shares under ``output``."""
    styles_df = inference.player_styles(
        _read_player_shooting(spark, data_dir), seed=seed
    )
    inference.report_styles(styles_df, output or create_scratch_folder(spark, "styles"))
    return styles_df


def player_style_shares(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each shooting style's share of players per season, to show which styles grew."""
    return inference.style_shares(
        inference.player_styles(_read_player_shooting(spark, data_dir), seed=seed)
    )
