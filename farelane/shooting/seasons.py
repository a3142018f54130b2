"""Per-season shot mix, with comparisons across seasons and eras.

A null share means the player took almost no shots, and is treated as 0. `season_means` is the only aggregation over
the player rows; every other table here is derived from its small result.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from farelane.operators.columns import explode_structs, fill_with_zero
from farelane.operators.welch import welch_test


class ShotType(NamedTuple):
    """A shot distance category: its column name, the SQL expression for its share, and its chart and table labels."""

    column: str
    share: str
    chart_label: str
    table_label: str


# Shot shares by distance (3-10 ft, 10-16 ft, 16 ft to the arc, beyond the arc) and the shot types derived from them.
SHARES = ("pct_3_10", "pct_10_16", "pct_16_3p", "pct_3p")
SHOT_TYPES = (
    ShotType("short_range", "pct_3_10", "Short-Range", "Short-Range Shots"),
    ShotType("mid_range", "pct_10_16 + pct_16_3p", "Mid-Range", "Mid-Range Shots"),
    ShotType("three_point", "pct_3p", "3-Pointer", "Three-Pointers"),
)

# The seasons in the study, before and after 2009.
EARLY_SEASONS = ("1996-97", "2000-2001", "2004-2005", "2008-2009")
LATE_SEASONS = ("2011-2012", "2015-2016", "2020-2021", "2023-2024")
SEASONS = EARLY_SEASONS + LATE_SEASONS
# Each era's seasons, and the start and end seasons for measuring growth. Growth excludes 1996-97 as an outlier.
ERAS = {
    "early": (EARLY_SEASONS, "2000-2001", "2008-2009"),
    "late": (LATE_SEASONS, "2011-2012", "2023-2024"),
}


def with_shot_types(players: DataFrame) -> DataFrame:
    """Fill all missing values with 0 and add a share column for each of the three shot types."""
    return fill_with_zero(players).withColumns(
        {shot.column: expr(shot.share) for shot in SHOT_TYPES}
    )


def shot_means() -> list[Column]:
    """Return aggregate expressions for the mean of each share column added by `with_shot_types`."""
    return [avg(shot.column).alias(shot.column) for shot in SHOT_TYPES]


def unpivot_shot_types(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the three shot type columns into ``shot_type`` and ``shot_share``."""
    shares = [col(shot.column).alias(shot.chart_label) for shot in SHOT_TYPES]
    return df.unpivot(list(id_columns), shares, "shot_type", "shot_share")


def season_means(players: DataFrame) -> DataFrame:
    """Return the row count and mean shot shares per season. Means are not weighted by minutes played."""
    return (
        with_shot_types(players)
        .groupBy("season")
        .agg(count("*").alias("n_rows"), *shot_means())
    )


def compare_seasons(means: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Pivot to one row per shot type and one column per season, with consecutive and total differences.

    Columns are named after each season's start year. With two seasons, the only difference column is ``difference``.
    """
    years = [season[:4] for season in seasons]
    # A global aggregate returns one row even if none of the seasons has data.
    pivoted = means.selectExpr(
        *(
            f"any_value(if(season = '{season}', struct(*), null), true) as mix_{season[:4]}"
            for season in seasons
        )
    )

    def build_row_struct(shot: ShotType) -> str:
        fields = ", ".join(
            f"mix_{year}.{shot.column} as season_{year}" for year in years
        )
        return f"struct('{shot.table_label}' as shot_type, {fields})"

    table = pivoted.select(explode_structs(map(build_row_struct, SHOT_TYPES)))
    total_diff = f"season_{years[-1]} - season_{years[0]}"
    if len(years) == 2:
        return table.selectExpr("*", f"{total_diff} as difference")
    step_exprs = []
    for earlier, later in pairwise(years):
        step_exprs += [
            f"season_{later}",
            f"season_{later} - season_{earlier} as diff_{earlier}_{later}",
        ]
    return table.selectExpr(
        "shot_type",
        f"season_{years[0]}",
        *step_exprs,
        f"{total_diff} as total_difference",
    )


def first_and_last_comparison(means: DataFrame) -> DataFrame:
    """Compare the shot mix of the 2000-2001 and 2023-2024 seasons."""
    return compare_seasons(means, ["2000-2001", "2023-2024"])


def stepwise_comparison(means: DataFrame) -> DataFrame:
    """Compare four seasons from 2000-2001 to 2023-2024 to show when the shot mix changed."""
    return compare_seasons(means, ["2000-2001", "2008-2009", "2015-2016", "2023-2024"])


def shot_series(means: DataFrame) -> DataFrame:
    """Return the chart series: one row per study season and shot type, with a null share for seasons without data."""
    season_spine = means.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(SEASONS)))
    )
    seasons = season_spine.selectExpr("col as season", "pos + 1 as season_order").join(
        means, "season", "left"
    )
    return unpivot_shot_types(seasons, ["season", "season_order"])


def three_point_eras(means: DataFrame) -> DataFrame:
    """Return each era's mean three-point share across its seasons, and the growth of that share."""

    def share_for_seasons(*seasons: str) -> Column:
        return when(col("season").isin(*seasons), col("three_point"))

    era_structs = [
        struct(
            lit(era).alias("era"),
            count(share_for_seasons(*seasons)).cast("int").alias("n_seasons"),
            avg(share_for_seasons(*seasons)).alias("era_mean"),
            (F.max(share_for_seasons(last)) - F.max(share_for_seasons(first))).alias(
                "era_change"
            ),
        )
        for era, (seasons, first, last) in ERAS.items()
    ]
    return means.agg(array(*era_structs).alias("eras")).select(inline("eras"))


def three_point_welch_test(means: DataFrame) -> DataFrame:
    """Run Welch's t-test on the three-point shares of the early versus late seasons."""
    result = welch_test(means, "three_point", is_early(), ("early", "late"))
    return result.selectExpr(
        "int(n_early) as n_early",
        "int(n_late) as n_late",
        "t_statistic",
        "df",
        "p_value",
    )


def is_early() -> Column:
    """Return true for an early ``season``, false for a late one, and null for one outside the study."""
    return when(col("season").isin(*SEASONS), col("season").isin(*EARLY_SEASONS))
