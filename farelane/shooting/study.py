"""End-to-end shot-mix study pipeline, from season CSV files to the tables used by the report and chart."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.profile import profile_summary
from farelane.shooting import seasons
from farelane.shooting.exports import load_seasons
from farelane.sources.scratch import materialize, scratch_scope
from farelane.sources.stored_table import StoredTable, store_tables


def run_shot_mix_study(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, StoredTable]:
    """Run the study on the files in ``input_dir``, write its tables under ``output_dir`` and return them by name.

    The tables are ``data_check`` (a per-season profile taken before nulls are filled), ``two_season_comparison``,
    ``four_season_comparison`` and ``findings``. Invalid records are written to ``rejected_records``.
    """
    with scratch_scope():
        players = load_seasons(spark, input_dir, f"{output_dir}/rejected_records").drop(
            "file"
        )
        means = materialize(seasons.season_means(players), "season-means")
        tables = {
            "data_check": profile_summary(players, by=["season"]),
            "two_season_comparison": seasons.first_and_last_comparison(means),
            "four_season_comparison": seasons.stepwise_comparison(means),
            "findings": summarize_findings(means),
        }
        return store_tables(spark, output_dir, tables)


def summarize_findings(means: DataFrame) -> DataFrame:
    """Union the per-season shot mix, era statistics and Welch's t-test as ``measure``, ``subject`` and ``figure``."""
    mix = seasons.shot_series(means).selectExpr(
        "shot_type as measure", "season as subject", "shot_share as figure"
    )
    eras = seasons.three_point_eras(means).withColumnRenamed("era", "subject")
    eras = eras.unpivot("subject", ["era_mean", "era_change"], "measure", "figure")
    t_test = seasons.three_point_welch_test(means).selectExpr(
        "'welch' as measure", "t_statistic", "p_value"
    )
    t_test = t_test.unpivot("measure", ["t_statistic", "p_value"], "subject", "figure")
    return mix.unionByName(eras).unionByName(t_test)
