from collections import Counter, defaultdict

import numpy as np
import pytest

from farelane.operators.kmeans import with_clusters
from farelane.operators.resampling import bootstrap_mean
from farelane.plans import shooting
from farelane.shooting import inference
from farelane.shooting.seasons import SHARES
from farelane.sources.stored_table import StoredTable
from farelane.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_cost_of_many_restarts(points: np.ndarray) -> float:
    costs, rng = [], np.random.default_rng(0)
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_bootstrap_intervals_match_normal_approximation(spark, tables):
    shares_by_season = defaultdict(list)
    for row in fetch_sql_rows("shooting_filled", tables):
        shares_by_season[row["season"]].append(row["pct_3p"])
    result = shooting.three_point_bootstrap(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(s, len(v), float(np.mean(v))) for s, v in shares_by_season.items()],
    )
    for season, n_rows, mean, std_error, ci_low, ci_high in result:
        expected_se = np.std(shares_by_season[season]) / np.sqrt(n_rows)
        assert ci_low <= ci_high
        if n_rows >= 30:
            assert std_error == pytest.approx(expected_se, rel=0.15)
            assert (ci_low, ci_high) == pytest.approx(
                (mean - 1.96 * expected_se, mean + 1.96 * expected_se),
                abs=0.6 * expected_se,
            )
    repartitioned_df = read_table(spark, tables, "player_shooting").repartition(7)
    assert_same_rows(inference.three_point_intervals(repartitioned_df), result)


def test_style_clusters_are_near_optimal_kmeans_solution(spark, tables, tmp_path):
    players_df = read_table(spark, tables, "player_shooting")
    styles = shooting.player_style_clusters(
        spark, tables, output=str(tmp_path)
    ).collect()
    expected = (
        players_df.toPandas()
        .dropna(subset=list(SHARES))
        .groupby(["player_id", "season"])[list(SHARES)]
        .mean()
    )
    assert_same_rows(
        [row[:6] for row in styles], expected.reset_index().itertuples(index=False)
    )

    points = np.array([row[2:6] for row in styles])
    labels = np.array([row.style for row in styles])
    centroids = np.array([points[labels == style].mean(axis=0) for style in range(5)])
    assert (
        np.mean(squared_distances(points, centroids).argmin(axis=1) == labels) >= 0.97
    )
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= 1.05 * best_cost_of_many_restarts(points)

    stored_centroids_df = (
        StoredTable(spark, f"{tmp_path}/centres").read().drop("n_players")
    )
    assert_same_rows(
        stored_centroids_df,
        [(style, *centroid) for style, centroid in enumerate(centroids.tolist())],
    )
    season_totals_df = (
        StoredTable(spark, f"{tmp_path}/season_shares")
        .read()
        .groupBy("season")
        .sum("player_share")
    )
    assert_same_rows(season_totals_df, {(row.season, 1.0) for row in styles})
    assert_same_rows(inference.player_styles(players_df.repartition(7)), styles)

    season_counts = Counter(row.season for row in styles)
    season_style_counts = Counter((row.season, row.style) for row in styles)
    expected_shares = [
        (season, style, count, count / season_counts[season])
        for (season, style), count in season_style_counts.items()
    ]
    assert_same_rows(shooting.player_style_shares(spark, tables), expected_shares)


@pytest.mark.parametrize("places", [[0, 1e-9, 2e-9, 3e-9, 1e6], [0, 1, 2], [4]])
def test_kmeans_assigns_one_cluster_per_distinct_point_up_to_k(spark, places):
    points_df = spark.createDataFrame(
        [(float(x), 1.0) for x in places * 3 + places[:1] * 50], "x double, y double"
    )
    clusters = with_clusters(points_df, ["x", "y"], k=5).distinct().collect()
    assert sorted(row.cluster for row in clusters) == list(range(len(places)))


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="did not converge"):
        with_clusters(
            spark.range(100).selectExpr("if(id = 0, 1e9, id) as x"),
            ["x"],
            k=5,
            max_passes=1,
        )


@pytest.mark.parametrize("n_values", [2, 50_000])
def test_bootstrap_std_error_for_low_and_high_cardinality(spark, n_values):
    df = spark.range(50_000).selectExpr("'all' as season", f"id % {n_values} as share")
    expected_se = np.arange(n_values).std() / np.sqrt(50_000)
    assert bootstrap_mean(df, "share", "season").first().std_error == pytest.approx(
        expected_se, rel=0.1
    )


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    assert shooting.player_style_clusters(spark, empty_dir).collect() == []
    assert shooting.three_point_bootstrap(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("years", "is_determined"),
    [
        ([2000, 2004, 2009], False),
        ([2009, 2011, 2015], False),
        ([2000, 2015], False),
        ([2000, 2009, 2015], True),
    ],
)
def test_trend_regression_requires_three_years_spanning_breakpoint(
    spark, years, is_determined
):
    shares = {
        year: 0.3 + 0.01 * (year - 2009) + 0.02 * max(year - 2009, 0) for year in years
    }
    rows = [
        {"player_id": 1, "season": f"{year}-x", "pct_3p": share}
        for year, share in shares.items()
    ]
    fits_df = inference.trend_regression(
        spark.createDataFrame(rows * 2, SCHEMAS["player_shooting"])
    )
    three_point_fit, flat_fit = (
        ((0.3, 0.01, 0.02, 1.0), (0.0, 0.0, 0.0, None))
        if is_determined
        else [(None,) * 4] * 2
    )
    assert_same_rows(
        fits_df.drop("n_rows"),
        [
            ("3-Pointer", *three_point_fit),
            ("Mid-Range", *flat_fit),
            ("Short-Range", *flat_fit),
        ],
    )
