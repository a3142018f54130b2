"""k-means that takes few passes over the data and produces the same clusters regardless of partitioning.

Spark first aggregates the points into a coarse grid with a fixed number of cells. Multiple initializations are tried
cheaply on those cells. The best one seeds Lloyd's algorithm over all points, which then needs one or two iterations.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, count, expr, lit, struct

_MAX_CELLS = 10_000
_N_SEEDINGS = 8
_MAX_ITERATIONS = 100
# Lloyd's algorithm stops once updating the centroids reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 5e-4


def with_clusters(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    max_passes: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Add ``cluster`` (0 to k - 1) to points with finite features. Materialize ``points``, as it is read repeatedly.

    Raises ArithmeticError if the centroids don't converge within ``max_passes`` passes.
    """
    weights, cells = _aggregate_grid_cells(points, features)
    if not len(cells):
        return points.withColumn("cluster", lit(0))
    rng = np.random.default_rng(seed)
    candidates = [
        _fit_weighted_kmeans(cells, weights, k, rng) for _ in range(_N_SEEDINGS)
    ]
    centroids = min(
        candidates,
        key=lambda candidate: weights
        @ _squared_distances(cells, candidate).min(axis=0),
    )

    for _ in range(max_passes):
        assigned = _assign_clusters(points, features, centroids)
        clusters = assigned.groupBy("cluster").agg(
            count("*"), F.sum("distance"), array(*map(avg, features))
        )
        cluster_ids, sizes, costs, means = map(
            np.array, zip(*sorted(clusters.collect()))
        )
        if len(cluster_ids) < k:
            outlier = _find_farthest_point(assigned, features)
            if outlier is None:
                break
            means = np.vstack([means, outlier])
        elif sizes @ ((means - centroids) ** 2).sum(axis=1) <= _TOLERANCE * costs.sum():
            break
        centroids = means
    else:
        raise ArithmeticError(f"The centres did not converge in {max_passes} passes")
    return assigned.drop("distance")


def _aggregate_grid_cells(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point count and mean of each non-empty grid cell. There are at most `_MAX_CELLS` cells."""
    lows, highs = points.select(
        array(*map(F.min, features)), array(*map(F.max, features))
    ).first()
    if lows[0] is None:
        return np.empty(0), np.empty(0)
    n_bins = int(_MAX_CELLS ** (1 / len(features)))
    bin_cols = [
        expr(
            f"least(width_bucket({name}, {low!r}D, {high!r}D, {n_bins}), {n_bins}) as step_of_{name}"
        )
        for name, low, high in zip(features, lows, highs)
    ]
    cells = points.groupBy(*bin_cols).agg(
        count("*").alias("weight"), *(avg(name).alias(name) for name in features)
    )
    cells = cells.toArrow().sort_by(
        [(f"step_of_{name}", "ascending") for name in features]
    )
    return cells["weight"].to_numpy(), np.column_stack(
        [cells[name] for name in features]
    )


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means from one k-means++ initialization and return the centroids."""
    centroids = np.empty((0, cells.shape[1]))
    sampling_weights = weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=0)
    for _ in range(_MAX_ITERATIONS):
        nearest = _squared_distances(cells, centroids).argmin(axis=0)
        member_weights = (nearest == np.unique(nearest)[:, None]) * weights
        centroids, previous = (
            member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    # Sort the centroids so that cluster IDs don't depend on which of several equally good initializations is chosen.
    return centroids[np.lexsort(centroids.round(9).T)]


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((cells - centroid) ** 2).sum(axis=1) for centroid in centroids])


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the squared ``distance`` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    )
    return (
        points.withColumn("_distances", expr(f"array({distances_sql})"))
        .withColumn("distance", array_min("_distances"))
        .withColumn("cluster", expr("int(array_position(_distances, distance)) - 1"))
        .drop("_distances")
    )


def _find_farthest_point(
    assigned: DataFrame, features: Sequence[str]
) -> list[float] | None:
    """Return the point farthest from its centroid among clusters with multiple distinct points, or None."""
    point = array(*features)
    clusters = assigned.groupBy("cluster").agg(
        (F.min(point) != F.max(point)).alias("is_divisible"),
        F.max(struct("distance", point.alias("point"))).alias("farthest"),
    )
    return clusters.filter("is_divisible").select(F.max("farthest")["point"]).first()[0]
